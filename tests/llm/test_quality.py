import pytest
from pyspark.sql.functions import desc

from citymetrics.llm import queries
from citymetrics.llm.quality import drop_low_quality, fit_quality_model, with_quality
from citymetrics.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, make_text, words

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int, num_words: int = 80) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "#!# ".join(word.upper() for word in words(seed, num_words, 300))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 4 == 0 else make_text(n, 80, 300))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    rows += [(None, "no id"), (200, None), (201, ""), rows[1]]
    labels += [(None, 1), (200, 0), (201, 0), (2, None), (3, 7), labels[1]]
    return documents(spark, rows, "label", "hash"), make_df(
        spark, labels, LABEL_SCHEMA, "text", "bytes"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_predicts_held_out_labels_with_calibrated_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled_df = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled_df.filter("held_out").collect()
    for label in (0, 1):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.85 * len(is_correct) > 0
    assert sum((row.score - row.quality) ** 2 for row in rows) / len(rows) < 0.04


def test_scores_every_edge_case_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    scored = with_quality(documents(spark, rows, "score", "predicted"), model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert {row.score for row in scored if not row.text} == {0}
    assert len({row.score for row in scored if row.text == "x"}) == 1


def test_filter_uses_full_text_and_preserves_columns(spark, model):
    clean_prefix = make_text(900, 300, 300)
    rows = [
        (1, clean_prefix),
        (2, f"{clean_prefix} {make_corrupted_text(901, 5000)}"),
        (3, make_text(902, 20_000, 300)),
    ]
    filtered_df = drop_low_quality(documents(spark, rows, "score"), model)
    assert sorted(filtered_df.drop("text").collect()) == [(1, "extra"), (3, "extra")]


def test_model_is_independent_of_row_order(training, model):
    docs, labels = training
    assert fit_quality_model(docs.orderBy(desc("text")), labels.repartition(2)) == model


@pytest.mark.parametrize("bounds", [{"sample_rows": 2}, {"sample_bytes": 1500}])
def test_training_sample_respects_size_limits(training, bounds):
    dictionaries = fit_quality_model(*training, **bounds).dictionaries
    assert 0 < len(dictionaries.good) <= 1500 and 0 < len(dictionaries.bad) <= 1500


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = fit_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in with_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [])
    assert (
        with_quality(
            docs, fit_quality_model(docs, make_df(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )
