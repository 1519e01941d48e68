import re
from collections import Counter

import pytest

from citymetrics.llm import joins
from citymetrics.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_shared_windows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, make_text, words

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_tokens), 10)
        windows = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        }
        for i in range(len(doc_tokens) - size + 1 if item_tokens else 0):
            if tuple(doc_tokens[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(doc_tokens),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        frozenset(hit_positions),
        bool(hit_positions),
    )


def reported(row) -> tuple:
    hit_positions = frozenset(
        i for span in row.spans for i in range(span.start, span.stop)
    )
    return (
        row.doc_id,
        row.n_words,
        row.n_hit,
        tuple(row.item_ids),
        hit_positions,
        row.contaminated,
    )


@pytest.mark.parametrize(
    ("gram", "broadcast_bytes"), [(5, 1 << 20), (2, 0), (10, 1 << 20)]
)
def test_winnowing_matches_brute_force(spark, monkeypatch, gram, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # A two-word vocabulary produces repeated windows and frequent hash ties.
    items = [(n, make_text(n, 12 + n, 2)) for n in range(8)]
    items += [
        (8, "X"),
        (9, "they'll say 1234567"),
        (10, "la " * 11),
        (None, make_text(0, 15)),
    ]
    items += [(11, None), (12, "?!"), (13, "ünïcode"), (0, make_text(50, 7)), items[1]]
    rows = [(n, make_text(100 + n, 3 * n, 2)) for n in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS, 40)
    )
    rows += [
        (None, "La, " * 40),
        (60, "la " * 9),
        (5, make_text(50, 8).upper()),
        rows[39],
    ]

    docs = documents(spark, rows, "words", "start", "length", "item_id", "fingerprint")
    report = contamination_report(
        docs, make_df(spark, items, ITEM_SCHEMA, "doc_id", "words"), gram=gram
    )
    expected = Counter(brute_force_contamination(*row, items) for row in rows)
    assert Counter(map(reported, report.collect())) == expected


def test_drops_ten_word_overlap_but_keeps_nine(spark):
    item_words = words(1, 30)
    contaminated = [
        (i, " ".join(["intro", *item_words[i : i + 10]])) for i in range(21)
    ]
    clean = [
        (0, " ".join(item_words[:9])),
        (None, None),
        (7, " ".join([*item_words[:9], "x", *item_words[9:18]])),
    ]
    docs = documents(
        spark, [*contaminated, (None, contaminated[0][1]), *clean], "text_key"
    )
    result = drop_contaminated(
        docs, make_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "extra") for row in clean
    )


def test_repeated_common_phrase_avoids_join_explosion(spark):
    phrase = make_text(1, 12)
    items = [(n, f"{phrase} {make_text(100 + n, 10)}") for n in range(3000)]
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    # Joining every occurrence to every item would produce 1.8 billion rows of matched words.
    docs = documents(spark, [(1, f"{phrase} and " * 20_000), (2, make_text(107, 10))])
    report = contamination_report(docs, benchmark).select("doc_id", "n_hit", "item_ids")
    assert sorted(report.collect()) == [(1, 240_000, list(range(3000))), (2, 10, [7])]

    matches = find_shared_windows(docs.where("doc_id = 2"), benchmark).drop("text_key")
    assert matches.collect() == [(2, 7, 0, 10)]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some text")])
    items = make_df(spark, [(1, "text")], ITEM_SCHEMA)
    assert contamination_report(docs, items.limit(0)).collect() == [
        (1, 2, 0, [], [], False)
    ]
    assert contamination_report(docs.limit(0), items).collect() == []
    assert drop_contaminated(docs.limit(0), items).collect() == []


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    report = contamination_report(
        documents(spark, [(1, "a b")]), make_df(spark, [(1, "a")], ITEM_SCHEMA)
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_word_splitting_and_case_folding_are_ascii_only(spark):
    # Synthetic input: every ASCII character, plus letters that must not be case-folded.
    chars = [*map(chr, range(130)), "Ä", "ä", "İ", "Σ", "\u212a", "\u0301", "🙂"]
    items = [(n, f"A{char}z") for n, char in enumerate([" ", "k", "ä", "İ", "σ", "🙂"])]
    rows = [
        (n, f"{prefix}a{char}Z")
        for n, char in enumerate(chars)
        for prefix in ("", "É ")
    ]
    rows += [(None, None), (None, ""), (0, "é"), rows[1]]
    report = contamination_report(
        documents(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    )
    expected = Counter(brute_force_contamination(*row, items) for row in rows)
    assert Counter(map(reported, report.collect())) == expected


def test_winnowing_uses_codegen_and_avoids_translate(spark, settings):
    # With AQE disabled, the plan marks whole-stage codegen operators with an asterisk.
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = [(1, make_text(1, 20))]
    matches = find_shared_windows(
        documents(spark, rows), make_df(spark, rows, ITEM_SCHEMA)
    )
    plan = matches._jdf.queryExecution().executedPlan().toString()
    winnowing_steps = [step for step in plan.splitlines() if "least(" in step]
    assert winnowing_steps and all(
        re.match(r"[ :+-]*\*", step) for step in winnowing_steps
    )
    assert "translate" not in plan
