"""Format conversations for training and compute their loss spans."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from citymetrics.llm.batches import map_column, iter_list_slices
from citymetrics.llm.joins import store
from citymetrics.llm.templates import CompiledTemplate, Escaper
from citymetrics.operators.ordering import with_row_number
from citymetrics.operators.spreading import attach

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_RENDERED_TYPE = pa.struct(
    [("text", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
)
_AUDIT_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema([pa.field("conv_id", pa.int64()), *_AUDIT_TYPE])


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `templates`), its constants, and the control strings to escape in data.

    ``turn_pattern`` parses rendered output back into turns using the named groups ``role`` and
    ``text``. The role defaults to ``user`` when its group does not match.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, str | int] = field(default_factory=dict)

    def compile(self, add_generation_prompt: bool = False) -> CompiledTemplate:
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        return CompiledTemplate(self.template, constants, self.controls)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the original role and text of each turn."""
        for turn in re.finditer(self.turn_pattern, formatted, re.DOTALL):
            role = "user" if turn["role"] is None else Escaper.unescape(turn["role"])
            yield role, Escaper.unescape(turn["text"])


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos -}}
        {% for message in messages -%}
            {% if message.role == 'user' -%}
                [INST] {{ message.text }} [/INST]
            {%- else -%}
                [ROLE] {{ message.role }} [/ROLE] {% if message.role == 'assistant' -%}
                    {% generation %}{{ message.text }}{% endgeneration %}
                {%- else -%}
                    {{ message.text }}
                {%- endif -%}
                {{ eos }}
            {%- endif %}
        {%- endfor -%}
        {% if add_generation_prompt %}[ROLE] assistant [/ROLE] {% endif -%}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    turn_pattern=r"(?:\[INST\]|\[ROLE\] (?P<role>.*?) \[/ROLE\]) (?P<text>.*?)(?: \[/INST\]|</s>)",
    constants={"bos": "<s>", "eos": "</s>"},
)


def _split_conversations(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Group each conversation's ``turns`` into parts of at most ``turns_per_part``.

    Row numbers are computed only for conversations that exceed the limit.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    turns = conversations.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("total"))
    oversized = store(
        turn_counts.where(col("total") > turns_per_part), "long-conversations"
    )

    def aggregate_single_part(df: DataFrame) -> DataFrame:
        parts = df.groupBy("conv_id").agg(sorted_turns)
        return parts.selectExpr(
            "*", "0L AS part", "1L AS n_parts", "size(turns) AS total"
        )

    if not oversized.count:
        return aggregate_single_part(turns)
    turns = attach(turns, oversized.join_side, ["conv_id"], "left")
    multipart = (
        with_row_number(
            turns.where("total IS NOT NULL"), ["conv_id"], sort_cols, "serial"
        )
        .withColumn("part", expr(f"(serial - 1) div {turns_per_part}"))
        .withColumn("n_parts", expr(f"(total - 1) div {turns_per_part} + 1"))
        .groupBy("conv_id", "part", "n_parts", "total")
        .agg(sorted_turns)
    )
    return aggregate_single_part(turns.where("total IS NULL")).unionByName(multipart)


def format_conversations(
    conversations: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    add_generation_prompt: bool = False,
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    The result has ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``. Spans are code
    point offsets into ``text``, from ``start`` (inclusive) to ``stop`` (exclusive). Each
    conversation produces one row unless it exceeds ``turns_per_part`` turns. Longer ones are split
    into parts that concatenate to the full text, so no task collects an unbounded conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ID form one
    conversation. Empty input returns no rows. An invalid template raises before any job starts.
    """
    chat_format.compile(add_generation_prompt)

    def make_renderer() -> Callable[[dict], tuple]:
        render = chat_format.compile(add_generation_prompt).render
        return lambda row: render(
            list(zip(row["role"], row["text"])), row["first"], row["total"]
        )

    offset = f"part * {turns_per_part}"
    part_struct = expr(
        f"struct(turns.role AS role, turns.text AS text, {offset} AS first, total)"
    )
    return (
        _split_conversations(conversations, turns_per_part)
        .withColumn("rendered", map_column(part_struct, _RENDERED_TYPE, make_renderer))
        .select("conv_id", "part", "n_parts", "rendered.*")
    )


def _audit(parts: Iterable[dict], chat_format: ChatFormat) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_format.read_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = Escaper.unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_AUDIT_TYPE.names, values))


def audit_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Compute counts and checksums to reconcile `format_conversations` output with its source.

    The result has one row per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each role and text,
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped loss span text), and
    ``formatted_chars``. Single-part conversations are audited map-side, so only their digests are
    shuffled. SHA-256 is sequential, so all parts of a longer conversation stream through one task.
    """

    def audit_part(part: dict | None) -> dict | None:
        return part and _audit([part], chat_format)

    def finalize_audit(rows: Iterator[dict]) -> dict:
        first = next(rows)
        parts = (row["unread"] for row in chain([first], rows))
        return {
            "conv_id": first["conv_id"],
            **(first["audit"] or _audit(parts, chat_format)),
        }

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_list_slices(batch.to_struct_array())
        )
        conversations = groupby(
            (row for chunk in chunks for row in chunk), itemgetter("conv_id")
        )
        for audits in batched(
            (finalize_audit(rows) for _, rows in conversations), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(audits), _AUDIT_SCHEMA)

    is_unsplit = col("n_parts") == 1
    content = struct("text", "loss_spans")
    return (
        formatted.select(
            "conv_id",
            "part",
            map_column(
                when(is_unsplit, content), _AUDIT_TYPE, lambda: audit_part
            ).alias("audit"),
            when(~is_unsplit, content).alias("unread"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )
