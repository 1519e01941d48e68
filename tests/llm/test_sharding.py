from collections import Counter, defaultdict

import pytest

from citymetrics.llm import joins, queries
from citymetrics.llm.sharding import (
    assign_shards,
    build_directory,
    read_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text

LIMIT = 1000
ROWS = [(n, make_text(n, n % 40)) for n in range(300)]


def weight(text: str | None) -> int:
    return len((text or "").encode()) + 8


def reference_shard_assignments(rows: list, prefix: str = "") -> dict[int, str]:
    if sum(weight(row.text) for row in rows) <= LIMIT:
        return {row.doc_id: f"b{prefix}" for row in rows}
    left, right = (
        reference_shard_assignments(
            [r for r in rows if r.bits.startswith(prefix + bit)], prefix + bit
        )
        for bit in "01"
    )
    return left | right


@pytest.mark.parametrize(("bits_per_pass", "broadcast_bytes"), [(12, 1 << 20), (3, 0)])
def test_splits_only_oversized_buckets(
    spark, monkeypatch, bits_per_pass, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(spark, ROWS)
    hashed_rows = docs.selectExpr(
        "*", "lpad(bin(xxhash64(doc_id, text)), 64, '0') AS bits"
    ).collect()
    assignments_df = assign_shards(
        docs, build_directory(docs, LIMIT, bits_per_pass)
    ).drop("text")
    assert sorted(assignments_df.collect()) == sorted(
        reference_shard_assignments(hashed_rows).items()
    )


def test_shards_respect_size_limit_with_edge_cases_and_duplicates(
    spark, tmp_path, many_partitions
):
    rows = [
        *ROWS[:30],
        *enumerate(EDGE_CASE_TEXTS),
        (9, EDGE_CASE_TEXTS[9]),
        *[(1, "again and again")] * 150,
    ]
    rows += [(None, make_text(n, 30)) for n in range(10)]
    docs = documents(spark, rows, "shard", "hash", "bytes", "depth", "row", "odd.name")
    write_shards(docs, str(tmp_path), LIMIT)

    stored_rows = read_shards(spark, str(tmp_path)).collect()
    sizes_by_shard = defaultdict(list)
    assert Counter(row[:-1] for row in stored_rows) == Counter(
        (*row, *["extra"] * 5) for row in rows
    )
    for row in stored_rows:
        sizes_by_shard[row.shard].append(weight(row.text))
    assert all(
        sum(row_sizes) <= LIMIT or len(row_sizes) == 1
        for row_sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == len(sizes_by_shard)


def test_handles_empty_table(spark, tmp_path):
    write_shards(documents(spark, []), str(tmp_path))
    stored_df = read_shards(spark, str(tmp_path))
    assert (stored_df.columns, stored_df.collect()) == (["doc_id", "text", "shard"], [])


def test_document_shards_query_returns_every_document(spark, data_root):
    rows = queries.document_shards(spark, f"{data_root}/sf0.001").collect()
    assert sorted(row.doc_id for row in rows) == list(range(200))
