import hashlib
import itertools
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from citymetrics.llm import queries, words
from citymetrics.llm.bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from citymetrics.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df


def oracle(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "oracle", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@cache
def vocabulary(name: str = "byte_bpe_50k.tiktoken"):
    ranks = read_ranks(queries.get_tokenizer_path(name))
    return ranks, TreeEncoder(ranks), oracle(ranks)


def encoded(encoder: TreeEncoder, texts: list[str]) -> list[bytes]:
    return encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t \xa0'sthean.,!01é漢🙂", max_size=90), min_size=1, max_size=30
    )
)
def test_tree_encoder_matches_tiktoken(name, texts):
    _, encoder, reference_encode = vocabulary(name)
    assert encoded(encoder, texts) == list(map(reference_encode, texts))


@pytest.mark.parametrize("seed", range(4))
def test_windows_expand_to_cover_cascading_merges(seed):
    # With randomly ordered synthetic ranks, a merge at one boundary can change distant tokens.
    rng = random.Random(seed)
    tokens = [
        bytes(t) for size in (2, 3, 4, 5) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=size)) for size in range(1, 200)]
    texts += ["a" * 301, "ab" * 150 + "a", "b" + "aab" * 100]
    assert encoded(TreeEncoder(ranks), texts) == list(map(oracle(ranks), texts))


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 100)
    _, encoder, reference_encode = vocabulary()
    for text in ("one two, three four", "two five, six seven", "one two"):
        assert encoded(encoder, [text]) == [reference_encode(text)]


def in_two_steps(docs, ranks):
    return decode_ids(encode_texts(docs, ranks), ranks)


@pytest.mark.parametrize("there_and_back", [in_two_steps, round_trip])
def test_edge_case_rows_round_trip(spark, there_and_back):
    ranks, _, reference_encode = vocabulary()
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    docs = documents(spark, rows, "token_ids", "n_tokens", "decoded")
    result = there_and_back(docs, ranks).drop("text").collect()
    assert Counter(map(tuple, result)) == Counter(
        (
            doc_id,
            reference_encode(text),
            len(reference_encode(text)) // 4,
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    ranks, _, reference_encode = vocabulary()
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert encode_texts(docs, ranks).first().token_ids == reference_encode("a�b")


def test_invalid_token_ids_decode_to_null(spark):
    df = make_df(spark, [(None,), (b"\xff" * 4,), (b"\0",)], "token_ids binary")
    decoded = dict(decode_ids(df, vocabulary()[0]).collect())
    assert decoded == {None: b"", b"\xff" * 4: None, b"\0": None}


def test_accepts_empty_table_and_rejects_incomplete_vocabulary(spark):
    ranks = vocabulary()[0]
    assert decode_ids(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    with pytest.raises(ValueError, match="each single byte"):
        encode_texts(documents(spark, []), {b"a": 0})


def test_round_trip_query_hashes_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    reference_encode = vocabulary()[2]
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.bpe_round_trip(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.ids_sha256
            == hashlib.sha256(reference_encode(texts[row.doc_id])).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
