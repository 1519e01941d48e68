"""Export staging data in the landing CSV format. Each export reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from citymetrics.functions.labels import landing_label
from citymetrics.operators.spreading import run_concurrently, repartition_if_small
from citymetrics.schemas import EXTRACTED_AT, TRAFFIC, VERTICES, WEATHER, RecordLayout
from citymetrics.sources.csv_sets import read_csv_set, write_csv_set


def export_weather(weather: DataFrame, export_dir: str) -> DataFrame:
    _write_export(weather, export_dir, WEATHER)
    return read_weather_export(weather.sparkSession, export_dir)


def export_traffic(
    observations: DataFrame, vertices: DataFrame, export_dir: str
) -> DataFrame:
    spark = observations.sparkSession
    run_concurrently(
        spark,
        lambda: _write_export(observations, export_dir, TRAFFIC),
        lambda: _write_export(vertices, export_dir, VERTICES),
    )
    return read_traffic_export(spark, export_dir)


def read_weather_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the weather export, labelling each row with the name its landing file would have."""
    label = landing_label("city_name", WEATHER.file_kind, EXTRACTED_AT)
    return _read_export(spark, export_dir, WEATHER).select(
        label.alias("landing_label"), "*"
    )


def read_traffic_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported observations, adding both file labels and vertex control totals."""
    totals = (
        _read_export(spark, export_dir, VERTICES)
        .groupBy(col("traffic_data_id").alias("id"))
        .agg(
            count("*").alias("vertex_count"),
            F.sum("latitude").cast("decimal(21,8)").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        )
    )
    return (
        _read_export(spark, export_dir, TRAFFIC)
        .join(totals, "id", "left")
        .select(
            *TRAFFIC.columns,
            landing_label("city", TRAFFIC.file_kind, EXTRACTED_AT).alias("main_label"),
            landing_label("city", VERTICES.file_kind, EXTRACTED_AT).alias(
                "coord_label"
            ),
            zeroifnull("vertex_count").alias("vertex_count"),
            "latitude_sum",
            "longitude_sum",
        )
    )


def _write_export(df: DataFrame, export_dir: str, layout: RecordLayout) -> None:
    write_csv_set(
        repartition_if_small(df.select(*layout.columns)),
        f"{export_dir}/{layout.file_kind}",
    )


def _read_export(
    spark: SparkSession, export_dir: str, layout: RecordLayout
) -> DataFrame:
    return read_csv_set(spark, f"{export_dir}/{layout.file_kind}", layout.schema)
