"""Tests that retrying a task that failed after writing its output does not change the results."""

from pyspark import TaskContext

from citymetrics.llm import queries, token_files
from tests.llm.corpus import documents, make_text


def test_token_stream_excludes_files_from_failed_attempts(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(doc_id, make_text(doc_id, 30)) for doc_id in range(40)])

    def write_and_read_back(dir_name: str) -> tuple[list, int]:
        output_dir = tmp_path / dir_name
        tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
        token_files.write_token_files(
            docs, str(output_dir), tokenizer_path, ids_per_file=500
        )
        stored_df = token_files.read_token_files(spark, str(output_dir))
        return sorted(stored_df.collect()), len(list(output_dir.glob("*.dac")))

    baseline_rows, baseline_file_count = write_and_read_back("smooth")
    original_write = token_files._write_share

    def write_then_fail(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost for the test")

    monkeypatch.setattr(token_files, "_write_share", write_then_fail)
    retried_rows, retried_file_count = write_and_read_back("retried")
    assert retried_rows == baseline_rows
    assert retried_file_count > baseline_file_count
