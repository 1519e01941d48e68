"""Read and write tables as directories of UTF-8 CSV files with headers.

Round trips are lossless, except that empty strings are written like nulls and read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Setting the line separator and both escape options preserves carriage returns and NULs in values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# Multiline CSV files are not splittable, so limit each file to a size that one task can read.
_RECORDS_PER_FILE = 500_000


def write_csv_set(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, preserving column order."""
    df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampFormat=_TIME_FORMAT,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def read_csv_set(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, applying ``schema`` by position. Fail on a missing path or invalid value."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    # Spark does not validate pruned columns, so reference them all in an always-true filter.
    null_count = sum(df[name].isNull().cast("int") for name in df.columns)
    return df.filter(null_count >= 0)
