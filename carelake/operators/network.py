"""Hospital networks from shared patients and patient movements.

Both are iterative graph computations expressed as DataFrame joins and
aggregates; the driver only steers the loop (one scalar per iteration).
Lineage is cut with ``checkpoint()`` into the session's shared checkpoint
folder, so an iteration never recomputes the ones before it and a lost
executor only redoes the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sequences import with_neighbours
from carelake.session import ensure_reliable_checkpoints


def hospital_sharing_components(adm: DataFrame) -> DataFrame:
    """Connected components of hospitals linked by a shared patient.

    Hospital pairs are never enumerated (a patient seen at n hospitals would
    give n^2 pairs): labels flow over the patient-hospital graph instead.
    Each round gives every patient the smallest label of its hospitals and
    every hospital the smallest label of its patients, then shortcuts each
    label to its own label (pointer jumping), so chains collapse in a
    logarithmic number of rounds.  The label converges to the smallest
    hospital_id of the component; rounds go on until no label changes.
    """
    ensure_reliable_checkpoints(adm.sparkSession)
    links = (adm.filter(F.col("patient_id").isNotNull() & F.col("hospital_id").isNotNull())
                .select("patient_id", "hospital_id").distinct())
    labels = links.select("hospital_id").distinct().withColumn("label", F.col("hospital_id"))
    shared = links.join(
        links.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("patient_id"),
        "patient_id").checkpoint()
    labels = labels.checkpoint()
    while True:
        patient_label = shared.join(labels, "hospital_id").groupBy("patient_id").agg(F.min("label").alias("pl"))
        pulled = shared.join(patient_label, "patient_id").groupBy("hospital_id").agg(F.min("pl").alias("pulled"))
        step = (labels.join(pulled, "hospital_id", "left")
                      .select("hospital_id", "label", F.least("label", F.coalesce("pulled", "label")).alias("new")))
        jump = step.select(F.col("hospital_id").alias("_h"), F.col("new").alias("_jump"))
        nxt = (step.join(jump, step.new == jump._h, "left")
                   .select("hospital_id", "label",
                           F.least("new", F.coalesce("_jump", "new")).alias("new"))).checkpoint()
        changed = nxt.filter(F.col("new") < F.col("label")).count()
        labels = nxt.select("hospital_id", F.col("new").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "hospital_id", F.col("label").alias("component_id"), "component_size")


DAMPING = 0.85
# Summed change of all scores at which they count as settled. Every round
# shrinks it at least by the damping factor, so rounds always end.
RANK_TOLERANCE = 1e-9


def transfer_edges(adm: DataFrame) -> DataFrame:
    """Moves between hospitals: consecutive admissions of a patient at different known hospitals."""
    known = adm.filter(F.col("patient_id").isNotNull()).select(
        "admission_id", "patient_id", "admit_date", "hospital_id")
    seq = with_neighbours(known, ["hospital_id"])
    moves = seq.filter(F.col("hospital_id").isNotNull() & F.col("next.hospital_id").isNotNull()
                       & (F.col("hospital_id") != F.col("next.hospital_id")))
    return moves.groupBy(F.col("hospital_id").alias("src"), F.col("next.hospital_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def hospital_transfer_rank(adm: DataFrame, damping: float = DAMPING,
                           tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Weighted PageRank of hospitals over patient moves; scores sum to 1.

    A hospital without out-moves spreads its score evenly over all nodes.
    """
    ensure_reliable_checkpoints(adm.sparkSession)
    edges = transfer_edges(adm).checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    probs = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    nodes = edges.select(F.col("src").alias("hospital_id")).union(
        edges.select(F.col("dst").alias("hospital_id"))).distinct()
    has_out = out_w.select(F.col("src").alias("hospital_id"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "hospital_id", "left").select(
        "hospital_id", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("hospital_id", F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("out_moves"),
                            F.lit(0).cast("bigint").alias("in_moves"))
    ranks = nodes.select("hospital_id", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    while True:
        inflow = (probs.join(ranks.select(F.col("hospital_id").alias("src"), "score"), "src")
                       .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = (ranks.join(inflow, ranks.hospital_id == inflow.dst, "left")
                    .select("hospital_id", "has_out", "score",
                            (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("new"))).checkpoint()
        # One action per round: the change and the next round's dangling mass.
        stats = nxt.agg(F.sum(F.abs(F.col("new") - F.col("score"))).alias("delta"),
                        F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("new"))), F.lit(0.0)).alias("dangling")).first()
        ranks = nxt.select("hospital_id", "has_out", F.col("new").alias("score"))
        dangling = stats["dangling"]
        if stats["delta"] < tolerance:
            break
    outs = edges.groupBy(F.col("src").alias("hospital_id")).agg(F.sum("weight").alias("out_moves"))
    ins = edges.groupBy(F.col("dst").alias("hospital_id")).agg(F.sum("weight").alias("in_moves"))
    return (ranks.join(outs, "hospital_id", "left").join(ins, "hospital_id", "left")
                 .select("hospital_id", "score",
                         F.coalesce("out_moves", F.lit(0)).cast("bigint").alias("out_moves"),
                         F.coalesce("in_moves", F.lit(0)).cast("bigint").alias("in_moves")))
