"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per_process(model: Broadcast, build: Callable[[dict], object]) -> object:
    """What ``build`` makes from a broadcast dict, made once in each Python worker.

    Spark keeps a broadcast value for as long as the worker process lives, so
    decoded models and their caches serve all tasks of the process.
    """
    state = model.value
    if "_built" not in state:
        state["_built"] = build(state)
    return state["_built"]


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document: crc32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def hex_digest(value: Column) -> Column:
    """SHA-256 in lower-case hex."""
    return F.sha2(value.cast("binary"), 256)
