"""Exact rounding of ratios and means.

Reports show money and percentages rounded half away from zero.  Spark's
decimal division keeps only six fractional digits before ``round`` sees the
value, and a double mean can land a hair under a half cent, so rounding the
quotient can be off by one unit for large counts.  These helpers stay in
integers: with the numerator scaled to units of the last shown place,
``round(n / d) = (2n + d) div (2d)`` for n >= 0 and d > 0, and the sign is
restored afterwards.  Everything is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(
    numerator: Column | str,
    denominator: Column | str,
    places: int = 2,
    scale: int = 0,
    factor: int = 1,
    den_scale: int = 0,
) -> Column:
    """``factor * numerator / denominator`` rounded to ``places``, half away from zero.

    ``numerator`` holds at most ``scale`` decimal places (2 for money) and
    ``denominator`` at most ``den_scale`` (0 for counts).
    NULL when either side is NULL or the denominator is 0.  Returns
    ``decimal(38, places)``, or ``bigint`` when ``places`` is 0.
    """
    num = _as_col(numerator)
    den = _as_col(denominator)
    n = (num * F.lit(10**scale)).cast(_INT) * F.lit(factor * 10 ** (places + den_scale)).cast(_INT)
    d = (den * F.lit(10**den_scale)).cast(_INT) * F.lit(10**scale).cast(_INT)
    q = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    signed = F.when(d != 0, signed)
    if places == 0:
        return signed.cast("bigint")
    unit = F.lit(Decimal(1).scaleb(-places))
    return (signed.cast(_INT) * unit).cast(f"decimal(38,{places})")


def mean_half_up(values: Column | str, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero."""
    v = _as_col(values)
    return ratio_half_up(F.sum(v), F.count(v), places=places, scale=scale)


def percent_half_up(part: Column | str, whole: Column | str, places: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when whole is 0.

    ``part`` and ``whole`` are in the same unit with ``scale`` decimal places.
    """
    return ratio_half_up(part, whole, places=places, scale=scale, factor=100, den_scale=scale)


def money(c: Column | str) -> Column:
    """A money sum at full width: ``decimal(38,2)``."""
    return _as_col(c).cast("decimal(38,2)")


def sql_ratio_half_up(
    num: str, den: str, places: int = 2, scale: int = 0, factor: int = 1, den_scale: int = 0
) -> str:
    """The same rounding as :func:`ratio_half_up`, as DuckDB SQL text.

    Used by the reference queries that check the Spark plans.
    """
    n = f"(CAST(({num}) * {10**scale} AS HUGEINT) * {factor * 10 ** (places + den_scale)})"
    d = f"(CAST(({den}) * {10**den_scale} AS HUGEINT) * {10**scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    if places == 0:
        return f"CAST({signed} AS BIGINT)"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) / {10**places} AS DECIMAL(38,{places}))"


def sql_percent_half_up(part: str, whole: str, places: int = 2, scale: int = 0) -> str:
    """DuckDB SQL text for :func:`percent_half_up`."""
    return sql_ratio_half_up(part, whole, places=places, scale=scale, factor=100, den_scale=scale)
