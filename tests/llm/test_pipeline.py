import pytest

import corpus_pipeline
from citymetrics.sources.scratch import materialize
from citymetrics.sources.tables import read_table
from tests.llm.corpus import documents


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def ids_after_each_stage(spark, docs, data_dir: str) -> list[list[int]]:
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    return ids_by_stage


def test_each_stage_drops_only_its_target_documents(spark, data_dir):
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    long_docs = (
        read_table(spark, data_dir, "documents")
        .join(positive_labels, "doc_id")
        .filter("n_chars > 4000")
    )
    # Reverse the word order so the sample texts contain no benchmark passages.
    texts = [
        " ".join(row.text.split()[::-1]) for row in long_docs.orderBy("doc_id").take(4)
    ]
    passage = read_table(spark, data_dir, "benchmark").orderBy("item_id").first().text
    rows = [
        (None, texts[3]),
        *[(1, texts[0])] * 2,
        (2, texts[1]),
        (3, f"{texts[1]} and so on"),
        (4, f"{texts[2]} {passage}"),
        # Synthetic, deliberately corrupted text.
        (5, "!! ".join(texts[0].upper().split())),
        (6, None),
        (7, ""),
    ]
    docs = documents(spark, rows, "score", "text_key", "token_ids")
    assert ids_after_each_stage(spark, docs, data_dir) == [
        [0, 1, 1, 2, 3, 4],
        [0, 1, 2, 4],
        [0, 1, 2],
        [0, 1, 2],
    ]


def test_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
