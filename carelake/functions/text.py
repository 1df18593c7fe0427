"""Text standardisation expressed with Spark's built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of letters/digits, or of anything else (as a SQL string literal).
_RUNS_SQL = "'([\\\\p{L}\\\\p{N}]+|[^\\\\p{L}\\\\p{N}]+)'"


def title_case_sql(col: str) -> str:
    """SQL text of ``title_case`` for ``selectExpr``."""
    return (f"array_join(transform(regexp_extract_all({col}, {_RUNS_SQL}, 1), "
            f"r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2)))), '')")


def title_case(col: str) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Other characters stay, so ``SELF-pay`` becomes ``Self-Pay`` and ``SNF``
    becomes ``Snf``.  Spark's ``initcap`` only starts a word after a space,
    which would give ``Self-pay``; splitting into runs keeps the work inside
    JVM expressions (no Python UDF).  ``col`` is a column name or SQL text.
    """
    return F.expr(title_case_sql(col))


def trim_upper(col: str) -> Column:
    return F.expr(f"upper(trim({col}))")
