"""Road condition expressions for traffic observations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_open() -> Column:
    """Return true unless the road is reported closed."""
    return expr("roadclosure IS NOT TRUE")


def is_congested() -> Column:
    """Return true when the current speed is less than half the free-flow speed."""
    return expr("currentspeed * 2 < freeflowspeed")


def speed_ratio() -> Column:
    """Return current / free-flow speed, or null if either is null or free flow is not positive."""
    return expr(
        "if(freeflowspeed > 0, double(currentspeed) / double(freeflowspeed), NULL)"
    )


def closure_count() -> Column:
    """Count the closures in a group, or return null if every closure flag is null."""
    return expr("sum(cast(roadclosure as int))")
