import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from citymetrics.llm import queries
from citymetrics.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode,
)
from citymetrics.llm.token_files import (
    read_token_files,
    read_tokens_at,
    write_token_files,
)
from citymetrics.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, make_text


def oracle(tokenizer_name: str):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True

    def tokenize_to_bytes(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    return tokenize_to_bytes


@pytest.mark.parametrize("count", [0, 1, 63, 512, 513, 300_000])
@pytest.mark.parametrize("bits", [1, 16, 32])
def test_codes_support_random_access_and_range_reads(count, bits):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits, count)
    codes = AddressableCodes(encode(values))
    positions = rng.permutation(count)
    assert len(codes) == count
    assert np.array_equal(codes.take(positions), values[positions])
    assert np.array_equal(codes.read(count // 3, count), values[count // 3 :])
    with pytest.raises(IndexError):
        codes.take([count])


def test_encodes_small_values_compactly():
    values = np.array([3] * 9900 + [50_000] * 100)
    assert find_optimal_widths(values) == (2, 14)
    assert len(encode(values)) * 8 < 3.6 * len(values)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_form_contiguous_stream_across_files(
    spark, tmp_path, many_partitions, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-5, "negative"),
        (3, "same id"),
    ]
    rows += [(50, make_text(1, 20))] * 40 + [
        (100 - n, make_text(n, 30)) for n in range(40)
    ]
    output_dir = str(tmp_path / "token files")
    docs = documents(spark, rows, "origin", "start", "file")
    write_token_files(
        docs, output_dir, queries.get_tokenizer_path(name), ids_per_file=500
    )
    # Simulate an orphaned partial file from a failed task.
    (tmp_path / "token files" / "tokens-00000000-000000-lost.dac").write_bytes(b"TOK")

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenize_to_bytes = oracle(name)
    assert Counter((row.doc_id, row.token_ids) for row in stored_rows) == Counter(
        (doc_id, tokenize_to_bytes(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    stream = np.frombuffer(b"".join(row.token_ids for row in stored_rows), "<u4")
    valid_positions = [*range(0, len(stream), 37), len(stream) - 1, 0]
    positions_df = make_df(
        spark,
        [(p,) for p in [*valid_positions, None, -1, len(stream)]],
        "position long",
        "file",
    )
    assert sorted(read_tokens_at(positions_df, output_dir).collect()) == sorted(
        (p, stream[p]) for p in valid_positions
    )


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        queries.get_tokenizer_path("byte_bpe_50k.json"),
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_token_file_index_query_returns_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tokenize_to_bytes = oracle("byte_bpe_50k.json")
    expected, offset = [], 0
    for row in sorted(read_table(spark, data_dir, "documents").collect()):
        token_bytes = tokenize_to_bytes(row.text)
        expected.append(
            (row.doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert sorted(queries.token_file_index(spark, data_dir).collect()) == expected
