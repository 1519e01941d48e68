"""Match URLs against allowlists and blocklists using a broadcast trie.

The trie is keyed on host labels from right to left, so a rule also matches subdomains. Each host
has a nested trie of path segments. A rule's last segment is matched as a prefix:
``example.org/en/1`` matches ``/en/1`` and ``/en/17.html``. Lookup time depends on the URL length,
not the number of rules. Hosts with identical path rules share one path trie, so a large domain
blocklist uses little more memory than the domain names themselves.
"""

import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from citymetrics.llm.batches import map_column

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 2_000_000
MAX_CHARACTERS = 64_000_000

# Reserved trie keys. These are integers, so they cannot collide with host labels or path segments.
_PATHS, _ENDINGS, _ENDING_LENGTHS = range(3)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Read a rule such as ``block example.org/es/``."""
        verdict, address = line.split(maxsplit=1)
        host, slash, path = address.strip().partition("/")
        return cls(verdict, host, slash + path)


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _build_host_leaf(path_rules: tuple[tuple[str, str], ...]) -> dict:
    """Build a host's leaf node (no subdomains) from its ``(path, verdict)`` pairs."""
    leaf = {}
    for path, verdict in path_rules:
        *segments, last_segment = path.split("/")
        node = leaf
        for key in (_PATHS, *segments):
            node = node.setdefault(key, {})
        node.setdefault(_ENDING_LENGTHS, set()).add(len(last_segment))
        rules_by_prefix = node.setdefault(_ENDINGS, {})
        if last_segment not in rules_by_prefix or verdict == BLOCK:
            rules_by_prefix[last_segment] = (path, verdict)
    return leaf


def build_trie(rules: Iterable[UrlRule]) -> dict:
    rules_by_host = defaultdict(list)
    for rule in rules:
        rules_by_host[rule.host.translate(_LOWER_CASE)].append(
            (rule.path, rule.verdict)
        )

    root = {}
    get_shared_leaf = cache(_build_host_leaf)
    # Insert subdomains before their parent domains so shared leaves are never mutated.
    for host in sorted(rules_by_host, key=len, reverse=True):
        leaf_label, *parent_labels = host.split(".")
        node = root
        leaf = get_shared_leaf(tuple(sorted(rules_by_host[host])))
        for label in reversed(parent_labels):
            node = node.setdefault(label, {})
        node[leaf_label] = node[leaf_label] | leaf if leaf_label in node else leaf
    return root


def _longest_path_match(
    node: dict | None, segments: list[str]
) -> tuple[str, str] | None:
    match = None
    for segment in segments:
        if node is None:
            break
        for length in sorted(node.get(_ENDING_LENGTHS, ())):
            match = node[_ENDINGS].get(segment[:length], match)
        node = node.get(segment)
    return match


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the text and verdict of the matching rule with the longest host, then longest path."""
    match = None
    node = trie
    labels = host.split(".")
    segments = path.split("/")
    for index in reversed(range(len(labels))):
        if (node := node.get(labels[index])) is None:
            break
        if path_match := _longest_path_match(node.get(_PATHS), segments):
            match = ".".join(labels[index:]) + path_match[0], path_match[1]
    return match


def classify_urls(
    pages_df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Match each ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict``.

    The matching rule with the longest host takes precedence, with ties broken by longest path. An
    address on both lists is blocked. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Null URLs and URLs without ``://`` have an empty host and path. Ports and usernames
    are treated as part of the host.

    All rows are preserved, no shuffle is needed, and existing columns with the same names are
    overwritten. To bound the broadcast size, raises ``ValueError`` if the rules exceed `MAX_RULES`
    or `MAX_CHARACTERS`.
    """
    rules = list(islice(rules, MAX_RULES + 1))
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can be broadcast")
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_CHARACTERS:
        raise ValueError(
            f"At most {MAX_CHARACTERS} characters of rules can be broadcast"
        )
    broadcast_trie = pages_df.sparkSession.sparkContext.broadcast(build_trie(rules))

    def match_rule(address: bytes) -> tuple[str | None, str]:
        host, slash, path = address.decode(errors="replace").partition("/")
        return longest_match(broadcast_trie.value, host, slash + path) or (
            None,
            default,
        )

    match_col = map_column(
        concat("host", "path").cast("binary"), _MATCH_TYPE, lambda: match_rule
    )
    return (
        pages_df.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", match_col)
        .withColumns({"rule": col("rule.rule"), "verdict": col("rule.verdict")})
    )
