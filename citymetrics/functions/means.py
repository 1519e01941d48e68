"""Exact means.

Fact tables store means truncated toward zero, and naive implementations get the last digit wrong:
doubles turn 0.29 into 0.28, ``floor`` turns -1.275 into -1.3, and a decimal ``avg`` is rounded
before it can be truncated. These helpers divide exact decimal sums instead.

Arguments are column names or SQL expressions. The mean is null if there are no values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def _scaled_quotient(total: str, count: str, scale: int) -> str:
    """Return SQL for ``total * 10**scale / count``, truncated toward zero to an integer."""
    scaled = f"({total}) * {10**scale}BD"
    count = f"if(({count}) = 0, NULL, {count})"
    # Decimal division is slow, so use it only as a fallback for totals that overflow 64 bits.
    return f"""coalesce(
        try_cast({scaled} as bigint) div ({count}),
        cast(({scaled} - {scaled} % ({count})) / ({count}) as decimal(24, 0)))"""


def truncated_ratio(total: str, count: str, scale: int) -> Column:
    """Return ``total / count`` truncated toward zero, as ``decimal(18, scale)``."""
    quotient = _scaled_quotient(total, count, scale)
    return expr(f"cast({quotient} * 1e-{scale}BD as decimal(18, {scale}))")


def truncated_mean(column: str, scale: int) -> Column:
    """Aggregate the non-null values to their mean, truncated toward zero."""
    return truncated_ratio(f"sum({column})", f"count({column})", scale)


def partial_mean(column: str) -> list[Column]:
    """Return the partial aggregates ``<column>_sum`` and ``<column>_count`` for `merged_mean`."""
    return [
        F.sum(column).alias(f"{column}_sum"),
        F.count(column).alias(f"{column}_count"),
    ]


def merged_mean(column: str, scale: int) -> Column:
    """Aggregate partial sums and counts to a truncated overall mean, not a mean of means."""
    return truncated_ratio(f"sum({column}_sum)", f"sum({column}_count)", scale)


def rounded_ratio(total: str, count: str, scale: int) -> Column:
    """Return ``total / count`` rounded half away from zero, as ``decimal(12 + scale, scale)``."""
    # Rounding depends only on the first dropped digit, so it is safe to truncate after it.
    quotient = _scaled_quotient(total, count, scale + 1)
    return expr(
        f"cast({quotient} * 1e-{scale + 1}BD as decimal({12 + scale}, {scale}))"
    )


def rounded_mean(column: str) -> Column:
    """Aggregate an integer column to its integer mean, rounded half away from zero."""
    return rounded_ratio(f"sum({column})", f"count({column})", 0).cast("int")
