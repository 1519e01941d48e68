"""Strict casts from raw strings to staging column types.

Spark's casts are too lenient for ingestion: they trim whitespace, parse ``yes`` as true and accept
timestamps without an offset. Here a value is valid only if the entire string matches the column's
format. Each cast returns null for both empty and invalid input; `is_cast_failure` distinguishes
the two.

The functions take and return SQL expressions, because a record has dozens of fields and each cast
is also used inside array lambdas.
"""

from citymetrics.schemas import BIGINT, Domain

_INTEGER = r"[+-]?\d+"
_PLAIN_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d+"
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d"

# Larger values are Unix timestamps in milliseconds, not dates after the year 2255.
_MAX_UNIX_SECONDS = 9_000_000_000


def _matches(raw: str, pattern: str) -> str:
    return rf"{raw} rlike r'\A{pattern}\z'"


def cast_to_domain(raw: str, domain: Domain) -> str:
    """Return SQL that strictly casts ``raw`` to the domain's type."""
    cast = f"try_cast({raw} as {domain.sql_type})"
    match domain.kind:
        case "text":
            return f"CASE WHEN length({raw}) BETWEEN 1 AND {domain.max_length} THEN {raw} END"
        case "integer":
            return f"CASE WHEN {_matches(raw, _INTEGER)} THEN {cast} END"
        case "decimal":
            # Rescaling a number such as 1e-99999999 digit by digit would stall the task.
            is_near_zero = f"abs(try_cast({raw} as double)) < 1e-30"
            return f"""CASE
                WHEN {_matches(raw, _PLAIN_DECIMAL)} THEN {cast}
                WHEN {_matches(raw, _PLAIN_DECIMAL + _EXPONENT)}
                THEN if({is_near_zero}, cast(0 as {domain.sql_type}), {cast}) END"""
        case "boolean":
            return (
                f"CASE lower({raw}) WHEN 'true' THEN true WHEN 'false' THEN false END"
            )
        case "uuid":
            return f"CASE WHEN {_matches(raw, _UUID)} THEN lower({raw}) END"
        case "timestamp":
            return f"CASE WHEN {_matches(raw, _TIMESTAMP)} THEN {cast} END"


def unix_seconds(raw: str) -> str:
    """Return SQL that parses ``raw`` as whole Unix seconds in a plausible range, including zero."""
    seconds = f"try_cast({raw} as bigint)"
    in_range = f"{seconds} >= 0 AND {seconds} <= {_MAX_UNIX_SECONDS}"
    return f"CASE WHEN {in_range} THEN {cast_to_domain(raw, BIGINT)} END"


def unix_to_timestamp(seconds: str) -> str:
    """Return SQL that converts Unix seconds to a timestamp. The APIs send 0 for a missing time."""
    return f"CASE WHEN {seconds} != 0 THEN timestamp_seconds({seconds}) END"


def is_cast_failure(raw: str, parsed: str) -> str:
    """Return a SQL predicate that is true when a non-empty string was cast to null."""
    return f"({parsed} IS NULL AND {raw} != '')"


def cast_failure_reason(domain: Domain) -> str:
    return "too_long" if domain.kind == "text" else f"bad_{domain.kind}"
