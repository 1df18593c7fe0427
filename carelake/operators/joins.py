"""Left joins whose left side has many NULL keys.

A NULL key never matches, but a hash partitioner sends every NULL-key row to
the same partition, so a feed where many admissions lack a patient id would
make one join task hold all of them.  ``left_join_spreading_nulls`` adds a
second join column: empty for rows with a key, and a per-row value (taken
from a unique column) for rows without one.  NULL-key rows then hash across
all partitions and still match nothing, because the right side's second
column is always empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              unique_col: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key (AND extra keys), NULL keys spread out.

    ``unique_col`` is a non-NULL column of ``left`` that differs between rows
    (an id); the output has ``left``'s columns then ``right``'s, without the
    helper columns.
    """
    spread = F.when(F.col(left_key).isNull(), F.concat(F.lit("#"), F.col(unique_col))).otherwise(F.lit(""))
    lk, rk = "_spread_lk", "_spread_rk"
    left2 = left.withColumns({lk: F.coalesce(F.col(left_key), F.lit("")), "_spread_l": spread})
    right2 = right.withColumns({rk: F.col(right_key), "_spread_r": F.lit("")})
    cond = (left2[lk] == right2[rk]) & (left2["_spread_l"] == right2["_spread_r"])
    for k in extra_keys:
        cond = cond & (left2[k] == right2[f"_r_{k}"])
    return left2.join(right2, cond, "left").drop(lk, rk, "_spread_l", "_spread_r")
