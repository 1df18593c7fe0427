"""Exact rounded division and means.

Rates and means are computed as exact decimals and rounded once, half away
from zero.  Spark's ``avg`` of an integer is a double (23 of 160 would give
14.37, not 14.38) and its ``avg`` of a decimal rounds at four extra places
first, so both are avoided: sums and counts are divided as decimals whose
quotient keeps at least 15 fractional digits (the multiplier 100 is a
3-digit decimal so the numerator stays narrow), then ``round`` (HALF_UP on
decimals) gives the final scale.

Helpers accept a column name or SQL expression text and return one parsed
expression, so a plan with many measures costs one call per measure to
build; Column arguments are also accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_text(*xs) -> bool:
    return all(isinstance(x, str) for x in xs)


def ratio_sql(num: str, den: str, scale: int, out_type: str | None = None) -> str:
    """SQL text of ``ratio``."""
    q = f"round(try_divide({num}, {den}), {scale})"
    return f"CAST({q} AS {out_type})" if out_type else q


def rate_pct_sql(hits: str, total: str, scale: int = 2, out_type: str = "decimal(7,2)") -> str:
    """SQL text of ``rate_pct``."""
    return ratio_sql(f"CAST({hits} AS DECIMAL(19,0)) * 100BD", f"CAST({total} AS DECIMAL(19,0))", scale, out_type)


def exact_mean_sql(col: str, scale: int = 2, out_type: str | None = None, where: str | None = None) -> str:
    """SQL text of ``exact_mean``."""
    x = f"CASE WHEN {where} THEN {col} END" if where else col
    return ratio_sql(f"sum({x})", f"CAST(count({x}) AS DECIMAL(19,0))", scale, out_type)


def ratio(num: Column | str, den: Column | str, scale: int, out_type: str | None = None) -> Column:
    """round(num / den, scale), exact, half away from zero; NULL when den is 0 or NULL."""
    if _is_text(num, den):
        return F.expr(ratio_sql(num, den, scale, out_type))
    q = F.round(F.try_divide(num, den), scale)
    return q.cast(out_type) if out_type else q


def rate_pct(hits: Column | str, total: Column | str, scale: int = 2, out_type: str = "decimal(7,2)") -> Column:
    """100 * hits / total as an exact percentage; NULL when total is 0 or NULL."""
    if _is_text(hits, total):
        return F.expr(rate_pct_sql(hits, total, scale, out_type))
    return ratio(hits.cast("decimal(19,0)") * F.lit(100).cast("decimal(3,0)"), total.cast("decimal(19,0)"), scale, out_type)


def exact_mean(col: Column | str, scale: int = 2, out_type: str | None = None, where: Column | str | None = None) -> Column:
    """Mean of the non-NULL values, exact, rounded once; NULL when there are none.

    Integers are summed as longs and decimals as decimals, then divided by
    the count of non-NULL values.  ``where`` restricts the rows (a filtered
    mean, e.g. ICU hours over ICU stays only).
    """
    if _is_text(col) and (where is None or isinstance(where, str)):
        return F.expr(exact_mean_sql(col, scale, out_type, where))
    c = F.col(col) if isinstance(col, str) else col
    if where is not None:
        c = F.when(F.expr(where) if isinstance(where, str) else where, c)
    return ratio(F.sum(c), F.count(c).cast("decimal(19,0)"), scale, out_type)


def flag_count_sql(flag: str) -> str:
    return f"CAST(sum(CAST({flag} AS INT)) AS BIGINT)"


def flag_count(flag: Column | str) -> Column:
    """Number of true values; NULL when every value is NULL (sum of 0/1)."""
    if isinstance(flag, str):
        return F.expr(flag_count_sql(flag))
    return F.sum(flag.cast("int")).cast("bigint")
