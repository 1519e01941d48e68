"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, *extra_columns: str
) -> DataFrame:
    """Build a 3-partition DataFrame, adding constant ``extra_columns`` to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    literals = [lit("extra").alias(name) for name in extra_columns]
    return spark.createDataFrame(table).select("*", *literals).repartition(3)


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string", *extra_columns)


def words(seed: int, count: int, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_text(seed: int, count: int, vocab_size: int = 100_000) -> str:
    return " ".join(words(seed, count, vocab_size))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x",
    " \t\n\r\x0b\x0c ",
    "It's  what they'LL say:\n\n 1234567 ... ",
    "naïve Ünïcode İ ΣΊΣΥΦΟΣ 漢字 🙂🙂   a b 　 \x1c \x00 \x85 “quoted” end",
    "before <|endoftext|> after",
    "a" * 5001 + " " * 300 + "=-" * 700,
    make_text(0, 30_000),
]
