import itertools
import random
from collections import Counter

import numpy as np
import pytest

from citymetrics.llm import joins
from citymetrics.llm.jaccard import JaccardJoin, drop_near_duplicates
from citymetrics.llm.shingles import Similarity, shingle_rarity
from citymetrics.llm.signature_trees import Tile
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text, words


def shingle_set(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> set[tuple[int, int]]:
    shingle_sets = [shingle_set(text, similarity.words) for text in texts]
    return {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= similarity.percent * (len(a) + len(b) - overlap)
    }


def components(num_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = [low if value == high else value for value in component_ids]
    return component_ids


def make_near_duplicates(
    seed: int, length: int, count: int, drifting: bool
) -> list[str]:
    """Return randomly edited copies of a text. With ``drifting``, edits accumulate across copies."""
    rng = random.Random(seed)
    base = words(seed, length)
    texts = []
    for _ in range(count):
        edited = list(base)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(2)] = words(rng.random(), rng.randrange(3))
        texts.append(" ".join(edited))
        base = edited if drifting else base
    return texts


TEXTS = [
    *make_near_duplicates(1, 130, 70, drifting=False),
    *make_near_duplicates(2, 64, 40, drifting=True),
    *make_near_duplicates(3, 8, 15, drifting=True),
    *(f"{make_text(4, 60)} {make_text(100 + n, n)}" for n in range(30)),
    *EDGE_CASE_TEXTS,
    *["X", "x ", "x", "", None, "Ünï", "ünï"],
]


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(), Similarity(1, 35)]
)
def test_similar_sets_share_blocking_key_for_any_rarity(similarity):
    rarity = np.random.default_rng(0).integers(1, 9, 1 << 20)
    shingle_sets = [similarity.shingles((text or "").encode()) for text in TEXTS]
    keys = [
        set(similarity.blocking_keys(shingles, rarity).tolist())
        for shingles in shingle_sets
    ]
    assert all(
        keys[i] & keys[j] for i, j in brute_force_similar_pairs(TEXTS, similarity)
    )


def test_common_passage_does_not_produce_shared_blocking_keys(spark):
    similarity = Similarity()
    texts = [f"{make_text(1, 100)} {make_text(100 + n, 100)}" for n in range(200)]
    rarity = shingle_rarity(documents(spark, list(enumerate(texts))), similarity)
    shingle_sets = [similarity.shingles(text.encode()) for text in texts]
    keys = np.concatenate(
        [similarity.blocking_keys(shingles, rarity) for shingles in shingle_sets]
    )
    assert len(set(keys.tolist())) == len(keys)


def test_signature_trees_prune_most_pairs_without_false_negatives():
    similarity = Similarity(3, 90)
    texts = [
        text
        for seed in range(30)
        for text in make_near_duplicates(seed, 40 + 9 * seed, 20, False)
    ]
    random.Random(0).shuffle(texts)
    tile = Tile([similarity.shingles(text.encode()) for text in texts], similarity)
    tree = tile.tree(np.arange(len(texts)))
    expected_pairs = brute_force_similar_pairs(texts, similarity)
    edges = tile.links(tree, tree, spanning=False)
    assert sorted(tuple(sorted(edge[:2])) for edge in edges) == sorted(expected_pairs)
    assert tile.pairs_compared < len(texts) ** 2 / 6

    spanning_forest = {edge[:2] for edge in tile.links(tree, tree, spanning=True)}
    assert components(len(texts), spanning_forest) == components(
        len(texts), expected_pairs
    )
    assert len(spanning_forest) < len(texts)


@pytest.mark.parametrize(
    ("similarity", "chunk_texts", "broadcast_bytes"),
    [(Similarity(3, 90), 16, 0), (Similarity(), 1024, 1 << 20)],
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, similarity, chunk_texts, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark, list(enumerate(TEXTS)), "text_key", "holder", "set", "group"
    )
    join = JaccardJoin(docs, similarity, chunk_texts)
    expected_pairs = brute_force_similar_pairs(TEXTS, similarity)

    sizes = [len(shingle_set(text, similarity.words)) for text in TEXTS]
    groups = sorted(
        join.groups().select("doc_id", "n_shingles", "component_id").collect()
    )
    assert groups == list(
        zip(itertools.count(), sizes, components(len(TEXTS), expected_pairs))
    )

    canonical_ids = dict(join.copies().collect())
    assert canonical_ids == {
        n: TEXTS.index(text) if sizes[n] else n for n, text in enumerate(TEXTS)
    }
    canonical_pairs = {
        (i, j)
        for i, j in expected_pairs
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    }
    assert sorted(row[:2] for row in join.pairs().collect()) == sorted(canonical_pairs)


def test_keeps_one_row_per_near_duplicate_group(spark):
    # 12 words give 8 shingles and 14 give 10: exactly 80% similarity. 15 give 11: below 80%.
    canonical_rows = [
        (1, make_text(1, 12)),
        (3, make_text(2, 12)),
        (4, make_text(2, 15)),
        (None, "no id"),
        (2, "own"),
    ]
    blank_rows = [(7, None), (7, None), (8, " ")]
    duplicates = [
        (2, make_text(1, 14)),
        (None, make_text(1, 12)),
        (9, make_text(2, 12).upper()),
        *canonical_rows[2:4],
    ]
    docs = documents(
        spark, duplicates + canonical_rows + blank_rows, "text_key", "leads", "count"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        canonical_rows + blank_rows
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
