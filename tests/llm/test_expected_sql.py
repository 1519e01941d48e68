import duckdb
import pyarrow as pa
import pytest

from citymetrics.llm import expected_sql, queries
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, expected_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, expected_sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, expected_sql.URL_VERDICTS),
    ],
    ids=["contamination", "near duplicates", "urls"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_table(query(spark, data_dir).toArrow(), expected)
