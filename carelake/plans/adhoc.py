"""Ad-hoc read-only SQL over the three marts.

The caller's text becomes the definition of a temporary view in a session of
its own, which Spark's parser only accepts for one complete query.  The tables
it names are read from the parsed plan and must all be marts.  This prevents
mistakes; it is not a security boundary.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_MAX_ROWS = 50
MAX_ROWS_LIMIT = 500

class AdhocQueryRefused(ValueError):
    pass


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _relations(plan, own: frozenset[str] = frozenset()) -> set[str]:
    """Tables that a parsed plan reads; ``own`` are the WITH names it may use."""
    if plan.nodeName() == "UnresolvedRelation":
        parts = _items(plan.multipartIdentifier())
        return set() if len(parts) == 1 and parts[0].lower() in own else {".".join(parts)}
    found = set()
    if plan.nodeName() == "UnresolvedWith":
        for definition in _items(plan.cteRelations()):  # each may use those before it
            found |= _relations(definition._2(), own)
            own |= {definition._1().lower()}
    for part in _items(plan.children()) + _items(plan.subqueries()):
        found |= _relations(part, own)
    return found


def tables_named(session: SparkSession, query: str) -> set[str]:
    """Tables a query reads, subqueries included and its own WITH names left out."""
    return _relations(session._jsparkSession.sessionState().sqlParser().parsePlan(query))


def query_marts(spark: SparkSession, mart_paths: dict[str, str], sql: str,
                max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Run one caller-supplied SELECT over the marts, capped at ``max_rows`` (1-500)."""
    if not isinstance(max_rows, int) or not 1 <= max_rows <= MAX_ROWS_LIMIT:
        raise AdhocQueryRefused(f"max_rows must be from 1 to {MAX_ROWS_LIMIT}")
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise AdhocQueryRefused("empty query")
    session = spark.newSession()
    for name, path in mart_paths.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    try:
        session.sql(f"CREATE TEMPORARY VIEW adhoc_query AS {text}")
        others = tables_named(session, text) - set(mart_paths)
    except PySparkException as exc:
        raise AdhocQueryRefused(f"not a single read-only query over the marts: {exc}") from exc
    if others:
        raise AdhocQueryRefused(f"query reads other tables than the marts: {sorted(others)}")
    return session.table("adhoc_query").limit(max_rows)
