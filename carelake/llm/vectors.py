"""Near-duplicate vectors.

Vectors of one label are cut into overlapping shards around hubs, a sample of
the vectors. Each shard gets a pruned neighbour graph and every vector of it
is searched for. A link is counted in the first shard that holds both of its
ends, and what goes on from a shard are counts and a tree for each of its
groups, never its links. A sample of vectors is then compared with all others,
and if too few of their links were found, all is done again with more overlap.

Vectors so close to a hub that any two of them must be similar form a bundle.
Only the bundle's hub enters the graphs, so the links within a bundle, however
large, are counted and never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.graph import Graph
from carelake.llm.groups import connected
from carelake.session import stored

SIMILAR = 0.93

# One vector in so many is a hub, up to a fixed number of hubs in all.
PER_HUB, MOST_HUBS = 250, 20_000

# Shards of a vector at first; the share of its links that must be found for a
# vector on average, and the vectors on which that is measured.
OVERLAP, RECALL, AUDITED = 2, 0.95, 2048

_ANGLE = math.acos(SIMILAR)
_BUNDLED = math.cos(_ANGLE / 2) + 1e-7


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(vectors: pa.Array) -> pa.Array:
    """Vectors scaled to length 1; NULL for those that have no direction."""
    out = []
    for vector in vectors.to_pylist():
        own = np.array([math.nan if x is None else x for x in vector or ()], np.float64)
        top = np.abs(own).max(initial=0)
        if top > 0 and np.isfinite(top):
            own = own / top
            out.append(own / np.sqrt(own @ own))
        else:
            out.append(None)
    return pa.array(out, pa.list_(pa.float64()))


def directions(vectors: DataFrame) -> DataFrame:
    """Comparable vectors: (vec_id, part, unit), ``part`` being what two vectors must share."""
    one = vectors.where("vec_id is not null and label is not null").groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("own"))
    unit = F.arrow_udf(_unit, "array<double>").asNondeterministic()
    return (one.select("vec_id", "own.label", unit("own.embedding").alias("unit")).where("unit is not null")
            .select("vec_id", F.concat_ws("/", F.size("unit"), "label").alias("part"), "unit"))


def pick_hubs(rows: DataFrame) -> dict[str, np.ndarray]:
    """Hubs of each part, no two of them within a bundle's reach of each other."""
    order = F.xxhash64("vec_id")
    taken: dict[str, list[np.ndarray]] = {}
    for part, unit in (rows.where(F.pmod(order, F.lit(PER_HUB)) == 0).orderBy(order, "vec_id").limit(MOST_HUBS)
                       .select("part", "unit").collect()):
        own, unit = taken.setdefault(part, []), np.array(unit)
        if not own or (np.stack(own) @ unit).max() < _BUNDLED:
            own.append(unit)
    return {part: np.stack(own) for part, own in taken.items()}


def _smallest_reached(one: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, the smallest one that the links between ``one`` and ``other`` lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, one, low[other])
        np.minimum.at(new, other, low[one])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _link_shard(shard: pa.Table) -> pa.Table:
    """What one shard adds, in rows of three kinds.

    With ``links``, node a has so many links that are counted in this shard.
    With ``sure``, a and b belong to one group. Otherwise a and b are nodes of
    which only some vectors may be similar.
    """
    shard = shard.sort_by("node").combine_chunks()
    ids, sizes, units = shard["node"].to_numpy(), shard["size"].to_numpy(), _matrix(shard["unit"].combine_chunks())
    shards, here = _matrix(shard["shards"].combine_chunks()), shard["shard"][0].as_py()
    reach = np.arccos(np.clip(shard["closeness"].to_numpy(), -1, 1))
    reach[sizes == 1] = 0
    one, other = Graph(units).within(np.cos(_ANGLE + reach + reach.max()) - 1e-5)
    one, other = np.divmod(np.unique(np.minimum(one, other) * len(ids) + np.maximum(one, other)), len(ids))
    cosine, both = np.einsum("id,id->i", units[one], units[other]), reach[one] + reach[other]
    angle = np.arccos(np.clip(cosine, -1, 1))
    sure = np.where(both == 0, cosine >= SIMILAR, angle + both < _ANGLE - 1e-7)
    maybe = ~sure & (both > 0) & (angle - both < _ANGLE + 1e-7)

    low = _smallest_reached(one[sure], other[sure], len(ids))
    joined = np.flatnonzero(low != np.arange(len(ids)))
    first = np.full(len(one), np.iinfo(np.int32).max)
    for column in shards.T:
        shared = (shards[other] == column[one][:, None]).any(1)
        first = np.where(shared, np.minimum(first, column[one]), first)
    a, b = one[sure & (first == here)], other[sure & (first == here)]
    links = np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))
    counted = np.flatnonzero(links)
    return pa.table({
        "a": np.concatenate([ids[counted], ids[low[joined]], ids[one[maybe]]]),
        "b": pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(ids[joined]), pa.array(ids[other[maybe]])]),
        "sure": np.arange(len(counted) + len(joined) + maybe.sum()) < len(counted) + len(joined),
        "links": pa.concat_arrays([pa.array(links[counted].astype(np.int64)),
                                   pa.nulls(len(joined) + int(maybe.sum()), pa.int64())])})


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(np.einsum("id,id->i", _matrix(left), _matrix(right)) >= SIMILAR)


def _linked(rows: DataFrame, hubs: dict[str, np.ndarray], overlap: int) -> DataFrame:
    """Links and groups of all comparable vectors: (vec_id, node, bundled, n_links, component_id).

    ``node`` is the smallest vector of the bundle, or the vector itself, and
    ``bundled`` the number of links within the bundle.
    """
    known = rows.sparkSession.sparkContext.broadcast(hubs)

    def place(parts: pa.Array, units: pa.Array) -> pa.Array:
        """The shards of each vector, the nearest hub first, and how close that is."""
        shards, closeness = [], []
        for part, unit in zip(parts.to_pylist(), units, strict=True):
            own = known.value.get(part)
            if own is None:
                shards.append([0])
                closeness.append(-1.0)
            else:
                cosines = own @ unit.values.to_numpy()
                nearest = np.argsort(-cosines, kind="stable")[:overlap]
                shards.append(nearest.tolist())
                closeness.append(float(cosines[nearest[0]]))
        return pa.StructArray.from_arrays([pa.array(shards, pa.list_(pa.int32())), pa.array(closeness, pa.float64())],
                                          ["shards", "closeness"])

    placed = F.arrow_udf(place, "shards array<int>, closeness double").asNondeterministic()
    placed = rows.select("*", placed("part", "unit").alias("at")).select(
        "*", "at.*", (F.col("at.closeness") >= _BUNDLED).alias("bundled")).drop("at")
    placed = stored(placed.withColumn("bundle", F.expr("if(bundled, shards[0], null)")), "placed-vectors")
    bundles = stored(placed.where("bundled").groupBy("part", "bundle").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size"), F.min("closeness").alias("closeness")), "bundles")
    centres = rows.sparkSession.createDataFrame(
        [(part, i, own.tolist(), np.argsort(-(hubs[part] @ own), kind="stable")[:overlap].tolist())
         for part, all_own in hubs.items() for i, own in enumerate(all_own)],
        "part string, bundle int, unit array<double>, shards array<int>")
    nodes = (placed.where("not bundled").select("part", F.col("vec_id").alias("node"), F.lit(1).cast("long").alias("size"),
                                                "closeness", "unit", "shards")
             .union(bundles.join(centres, ["part", "bundle"])
                    .select("part", "node", "size", "closeness", "unit", "shards")))
    shards = stored(nodes.withColumn("shard", F.explode("shards")).groupBy("part", "shard")
                    .applyInArrow(_link_shard, "a long, b long, sure boolean, links long"), "linked-nodes")

    members = placed.join(bundles.select("part", "bundle", "node", "size"), ["part", "bundle"], "left").select(
        "vec_id", F.coalesce("node", "vec_id").alias("node"), F.coalesce("size", F.lit(1)).alias("size"), "unit")
    members = stored(members, "members")
    # Where only some vectors of two bundles are similar, these are compared one by one.
    left, right = (members.select(F.col("node").alias(side), F.col("vec_id").alias(f"vec_{side}"),
                                  F.col("unit").alias(f"unit_{side}")) for side in "ab")
    single = stored(shards.where("not sure").select("a", "b").distinct().join(left, "a").join(right, "b")
                    .where(F.arrow_udf(_similar, "boolean")("unit_a", "unit_b")), "compared-vectors")
    by_node = shards.where("links is not null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("by_node"))
    by_vector = (single.select(F.explode(F.array("vec_a", "vec_b")).alias("vec_id"))
                 .groupBy("vec_id").agg(F.count("*").alias("by_vector")))
    groups = connected(shards.where("sure and links is null").select("a", "b").union(single.select("a", "b")))
    return (members.join(by_node, "node", "left").join(by_vector, "vec_id", "left")
            .join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("vec_id", "node", (F.col("size") - 1).alias("bundled"),
                    (F.col("size") - 1 + F.coalesce("by_node", F.lit(0)) + F.coalesce("by_vector", F.lit(0)))
                    .alias("n_links"), F.coalesce("component", "node").alias("component_id")))


def recall(rows: DataFrame, found: DataFrame) -> float:
    """Share of a vector's links that were found, on average over a sample compared with all vectors.

    Links within a bundle are known without a search and left out, and a
    bundle is asked for once at most, so large ones don't hide what is missed
    elsewhere. Vectors without other links don't count.
    """
    sample = (found.where("vec_id = node").orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(AUDITED)
              .join(rows, "vec_id").select("vec_id", "part", "unit", "bundled", "n_links").collect())
    asked = {part: ([row.vec_id for row in sample if row.part == part],
                    np.array([row.unit for row in sample if row.part == part])) for part in {row.part for row in sample}}
    known = rows.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sampled vectors and how many of these rows each is similar to, itself included."""
        near = {part: np.zeros(len(ids), np.int64) for part, (ids, _) in known.value.items()}
        for batch in batches:
            for part in near.keys() & set(batch["part"].unique().to_pylist()):
                units = _matrix(batch["unit"].filter(pc.equal(batch["part"], part)))
                for start in range(0, len(units), 1000):
                    near[part] += (units[start:start + 1000] @ known.value[part][1].T >= SIMILAR).sum(0)
        for part, counts in near.items():
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(known.value[part][0], pa.int64()), "n": counts})

    true = {row.vec_id: row.n for row in rows.select("part", "unit").mapInArrow(count, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n")).collect()}
    shares = [(row.n_links - row.bundled) / (true[row.vec_id] - 1 - row.bundled)
              for row in sample if true[row.vec_id] - 1 > row.bundled]
    return sum(shares) / len(shares) if shares else 1.0


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links of every vector of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id.

    Vectors are linked if their labels are equal and their cosine is at least
    ``SIMILAR``; ``component_id`` is the smallest vec_id that links lead to.
    Vectors without label, direction or finite components have no links.
    Vectors of different lengths are never similar. Rows that share an id are
    one vector, the smallest of them.
    """
    rows = stored(directions(vectors), "directions")
    hubs, overlap = pick_hubs(rows), OVERLAP
    most = max((len(own) for own in hubs.values()), default=1)
    while True:
        found = stored(_linked(rows, hubs, overlap), "linked-vectors")
        if overlap >= most or recall(rows, found) >= RECALL:
            break
        overlap *= 2
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
