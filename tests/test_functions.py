import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from citymetrics import schemas
from citymetrics.functions.fitting import cast_to_domain
from citymetrics.functions.geo import format_degrees
from citymetrics.functions.labels import (
    label_time,
    landing_label,
    pair_name,
    traffic_file_kind,
)
from citymetrics.functions.means import rounded_mean, rounded_ratio, truncated_mean
from citymetrics.functions.times import (
    THREE_HOURS,
    floor_time,
    utc,
    utc_date,
    utc_hour,
    week_start,
)
from tests.comparing import to_tuples
from tests.rows import make_df


def aggregate_per_group(spark, sql_type, groups, agg_expr) -> list:
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    results = (
        make_df(spark, f"number int, value {sql_type}", rows)
        .groupBy("number")
        .agg(agg_expr)
    )
    return [result for _, result in sorted(to_tuples(results))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_truncated_mean_truncates_toward_zero_without_rounding_first(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    groups = [
        [-1.25, -1.3],
        [-0.004],
        [0.29, 0.29],
        [None],
        [1] * 30_000 + ["0.999999"],
        [None, 3],
    ]
    means = aggregate_per_group(
        spark, "decimal(18,6)", groups, truncated_mean("value", 2)
    )
    assert means == [Decimal("-1.27"), 0, Decimal("0.29"), None, Decimal("0.99"), 3]


def test_means_match_exact_fractions_across_decimal_range(spark):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randrange(1 - 10**digits, 10**digits)).scaleb(-6)
            for _ in range(rng.randint(1, 9))
        ]
        for digits in range(1, 19)
        for _ in range(10)
    ]
    exact_means = [sum(map(Fraction, values)) / len(values) for values in groups]
    rounding_offsets = [Fraction(1 if mean > 0 else -1, 2) for mean in exact_means]

    truncated = aggregate_per_group(
        spark, "decimal(18,6)", groups, truncated_mean("value", 6)
    )
    rounded = aggregate_per_group(
        spark, "decimal(18,6)", groups, rounded_ratio("sum(value)", "count(value)", 10)
    )

    assert truncated == [Fraction(int(mean * 10**6), 10**6) for mean in exact_means]
    assert rounded == [
        Fraction(int(mean * 10**10 + offset), 10**10)
        for mean, offset in zip(exact_means, rounding_offsets)
    ]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    groups = [[80, 81], [80, 80, 81], [-80, -81], [None]]
    assert aggregate_per_group(spark, "int", groups, rounded_mean("value")) == [
        81,
        80,
        -81,
        None,
    ]


def test_calendar_functions_use_utc(spark):
    times = ["2025-11-02 20:59:59.999999", "2025-11-03 00:00", "1969-12-31 23:59:59.9"]
    results = make_df(spark, "time timestamp", [(time,) for time in times]).select(
        floor_time("time", THREE_HOURS),
        utc_date("time"),
        utc_hour("time"),
        week_start(utc_date("time")),
    )
    assert to_tuples(results) == [
        (utc("2025-11-02 18:00"), date(2025, 11, 2), 20, date(2025, 10, 27)),
        (utc("2025-11-03 00:00"), date(2025, 11, 3), 0, date(2025, 11, 3)),
        (utc("1969-12-31 21:00"), date(1969, 12, 31), 23, date(1969, 12, 29)),
    ]


UUID_TEXT = "00ABCDEF-0000-0000-0000-00000000000a"


@pytest.mark.parametrize(
    ("domain", "fitting", "misfits"),
    [
        (schemas.text(2), {"\U00020bb7é": "\U00020bb7é", " ": " "}, ["abc", "a  "]),
        (
            schemas.INT,
            {"+7": 7, "-0": 0, "-2147483648": -(2**31)},
            ["64.0", " 1", "1\n", "2147483648", "١"],
        ),
        (
            schemas.LATITUDE,
            {
                "-.000000005": Decimal("-1e-8"),
                "5.": 5,
                "1E1": 10,
                "0e99": 0,
                "1e-99999999": 0,
            },
            ["99.999999995", "1e99999999", "NaN", "9,9", "1d", ".", "1 "],
        ),
        (schemas.BOOLEAN, {"tRuE": True, "False": False}, ["1", "yes", "true "]),
        (
            schemas.UUID,
            {UUID_TEXT: UUID_TEXT.lower()},
            [UUID_TEXT[1:], UUID_TEXT.replace("-", "")],
        ),
        (
            schemas.TIMESTAMP,
            {"2025-03-01 00:30:00.5+02:00": utc("2025-02-28 22:30:00.5")},
            [
                "2025-03-01 00:00:00",
                "2025-03-01T00:00:00+00:00",
                "2025-02-29 00:00:00+00:00",
                "2025-03-01 24:00:00+00:00",
                "2025-03-01 00:00:00.1234567+00:00",
            ],
        ),
    ],
)
def test_cast_to_domain_parses_strictly_and_nulls_invalid_values(
    spark, domain, fitting, misfits
):
    expected = {**fitting, **dict.fromkeys([*misfits, "", None])}
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            to_tuples(
                input_df.selectExpr(
                    "text", f"{cast_to_domain('text', domain)} AS value"
                )
            )
        )
        == expected
    )


def test_landing_label_parses_when_city_name_contains_file_kind(spark):
    fetch_df = make_df(
        spark,
        "city string, time timestamp",
        [("A_main_traffic_B", "2025-03-01 00:02:03.9")],
    )
    paths_df = fetch_df.select(
        landing_label("city", "coord_traffic", "time").alias("path")
    )
    parsed_columns = [
        parse("path") for parse in (traffic_file_kind, pair_name, label_time)
    ]
    assert to_tuples(paths_df.select("path", *parsed_columns)) == [
        (
            "A_main_traffic_B_coord_traffic_20250301_000203_UTC.csv",
            "coord_traffic",
            "A_main_traffic_B_*_20250301_000203_UTC.csv",
            utc("2025-03-01 00:02:03"),
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_format_degrees_avoids_scientific_notation(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts = ["0.00000000", "-0.00000001", "-179.50000000", "999.99999999"]
    degrees = make_df(spark, "degrees decimal(11,8)", [(text,) for text in texts])
    assert to_tuples(degrees.select(expr(format_degrees("degrees")))) == [
        (text,) for text in texts
    ]
