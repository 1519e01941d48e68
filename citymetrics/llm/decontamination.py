"""Detect benchmark passages in training documents by winnowing, using only Spark SQL functions.

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually
share that minimum, so a text produces about two fingerprints per seven words. Identical windows
have identical fingerprints, so joining documents to benchmark items on fingerprint finds every
shared span that is at least one window long. Each candidate match is then expanded into the windows
it covers, which are verified by exact comparison. See Schleimer, Wilkerson and Aiken, "Winnowing:
Local Algorithms for Document Fingerprinting" (2003).

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. As long as the
benchmark fingerprints are small enough to broadcast, only verified matches are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from citymetrics.llm.joins import match_documents, store, text_key
from citymetrics.operators.spreading import attach

# List each separator: Java regex uses a lookup table for literals but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
WINDOW_WORDS = 10
GRAM_WORDS = 5


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Applying `lower` to ASCII runs is much faster than `translate`."""
    runs = regexp_extract_all(text, lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    lowered = transform(
        runs, lambda run: when(F.ascii(run) < 128, lower(run)).otherwise(run)
    )
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(array_join(lowered, ""))


def _words(column: str) -> Column:
    return regexp_extract_all(
        _lower_ascii(coalesce(column, lit(""))), lit(WORD_PATTERN), 0
    )


def _word_count(column: str) -> Column:
    return regexp_count(coalesce(column, lit("")), lit(WORD_PATTERN)).cast("long")


def _map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` array elements."""
    first_values = F.slice(values, 1, greatest(F.size(values) - (width - 1), lit(0)))
    return transform(
        first_values,
        lambda x, i: combine(x, *(values[i + offset] for offset in range(1, width))),
    )


def _gram_hashes(words: Column, length: int, gram: int) -> Column:
    return _map_sliding_windows(
        words, min(gram, length), lambda *tokens: xxhash64(lit(length), *tokens)
    )


def _winnow(hashed: DataFrame, max_length: int, gram: int) -> DataFrame:
    """Return one row per window that selects a different k-gram than the previous window.

    Ties in ``hashes`` go to the rightmost k-gram, so the number of windows a fingerprint covers is
    at most the number of k-grams per window. Windows are exploded into rows because Spark
    interprets array lambdas instead of generating code for them.
    """
    start = col("start")
    max_offset = greatest(col("length") - gram, lit(0))
    offsets = (
        least(lit(offset), max_offset) for offset in range(max(max_length - gram, 1))
    )
    min_hash = least("entering", *(get("hashes", start + offset) for offset in offsets))
    last_hashes = F.slice("hashes", max_offset + 1, F.size("hashes"))
    return (
        hashed.select("*", posexplode(last_hashes).alias("start", "entering"))
        .filter(
            (start == 0)
            | (col("entering") == min_hash)
            | (get("hashes", start - 1) < min_hash)
        )
        .withColumn("fingerprint", min_hash)
        .drop("hashes", "entering")
    )


def _fingerprints(texts: DataFrame, lengths: Sequence[int], gram: int) -> DataFrame:
    """Return each ``fingerprint`` of ``words`` with its first window's ``length`` and ``start``."""
    words = col("words")
    hash_structs = (
        struct(
            lit(size).alias("length"), _gram_hashes(words, size, gram).alias("hashes")
        )
        for size in lengths
    )
    return _winnow(texts.select("*", inline(array(*hash_structs))), max(lengths), gram)


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``window`` of ``length`` words, with its ``offset``."""
    return (
        df.withColumn("offset", expr("explode(sequence(0, size(words) - length))"))
        .withColumn("window", expr("array_join(slice(words, offset + 1, length), ' ')"))
        .drop("words")
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_size: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return benchmark window occurrences, and a mapping from their ``item_set`` to item IDs.

    A common phrase can appear in a third of all items. To avoid join fan-out, the items containing
    a window are identified by a single hash, so each occurrence is always one row.
    """
    if not 1 <= gram <= window_size:
        raise ValueError("A k-gram must have at least one word, and at most a window's")
    items = store(
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("own_length", least(F.size("words"), lit(window_size)))
        .filter("own_length > 0"),
        "benchmark-items",
    ).rows
    lengths = sorted(
        row[0] for row in items.select("own_length").distinct().collect()
    ) or [window_size]

    item_fingerprints = _fingerprints(items, lengths, gram).filter(
        "length = own_length"
    )
    fingerprint_lookup = store(
        item_fingerprints.select("fingerprint").distinct(), "benchmark-fingerprints", 16
    )
    item_windows = _explode_windows(items.withColumnRenamed("own_length", "length"))
    item_windows = item_windows.select("window", "item_id").distinct()
    window_lookup = store(
        item_windows.groupBy("window").agg(
            bit_xor(xxhash64("item_id")).alias("item_set")
        ),
        "benchmark-windows",
        2 * octet_length("window") + 64,
    )
    set_members = item_windows.join(window_lookup.join_side, "window").select(
        "item_set", "item_id"
    )

    texts = docs.select(
        "doc_id", text_key("text").alias("text_key"), _words("text").alias("words")
    )
    covered_words = expr(f"slice(words, start + 1, 2 * length - least(length, {gram}))")
    candidates = (
        _fingerprints(texts, lengths, gram)
        .withColumn("words", covered_words)
        .join(fingerprint_lookup.join_side, "fingerprint")
    )
    occurrences = (
        _explode_windows(candidates)
        .join(window_lookup.join_side, "window")
        .selectExpr(
            "doc_id", "text_key", "item_set", "start + offset AS start", "length"
        )
    )
    return occurrences, set_members.distinct()


def find_shared_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Find every window of a document's ``text`` that also occurs in a benchmark item's ``text``.

    The result has ``doc_id``, ``text_key``, ``item_id``, and ``start`` and ``length`` in words. An
    item shorter than ``window_size`` words is treated as one window, and an item with no words
    matches nothing. ``gram`` affects only performance. Null texts are treated as empty, and other
    columns are ignored.
    """
    occurrences, set_members = _find_occurrences(docs, benchmark, window_size, gram)
    item_matches = occurrences.join(set_members, "item_set")
    return item_matches.select("doc_id", "text_key", "item_id", "start", "length")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Summarize the `find_shared_windows` matches for each row of ``docs``, including duplicates.

    ``n_hit`` counts how many of the ``n_words`` fall in a shared window. ``spans`` are the maximal
    runs of those words, as positions from ``start`` (inclusive) to ``stop`` (exclusive).
    ``item_ids`` are sorted and distinct; items with a null ID produce matches but are not listed.
    If the benchmark is empty, no document is ``contaminated``.
    """
    boundary_sql = (
        "filter(hit, (word, at) -> NOT get(hit, at + {0}) <=> word + {0})".format
    )
    spans_sql = f"""zip_with({boundary_sql(-1)}, {boundary_sql(1)},
        (head, tail) -> named_struct('start', head, 'stop', tail + 1))"""
    occurrences, set_members = _find_occurrences(docs, benchmark, window_size, gram)
    contaminated = store(
        occurrences.withColumn(
            "word", expr("explode(sequence(start, start + length - 1))")
        )
        .groupBy("text_key")
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            collect_set("item_set").alias("item_sets"),
        )
        .selectExpr(
            "text_key", "size(hit) AS n_hit", "item_sets", f"{spans_sql} AS spans"
        ),
        "contaminated-texts",
    ).rows
    matched_items = (
        contaminated.select("text_key", explode("item_sets").alias("item_set"))
        .join(set_members, "item_set")
        .groupBy("text_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    text_stats = contaminated.join(matched_items, "text_key")
    word_counts = docs.select(
        "doc_id",
        text_key("text").alias("text_key"),
        _word_count("text").alias("n_words"),
    )
    return attach(word_counts, text_stats, ["text_key"], "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop rows whose text shares a window with the benchmark, leaving the columns unchanged."""
    occurrences, _ = _find_occurrences(docs, benchmark, window_size, gram)
    contaminated_keys = occurrences.select("doc_id", "text_key").distinct()
    return match_documents(
        docs, store(contaminated_keys, "contaminated").join_side, "left_anti"
    )
