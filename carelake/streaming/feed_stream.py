"""Streaming loads of the admissions feed.

Feed files land in a folder as headered text and are read by their own headers
(see ``carelake.sources.headed_text``); a file that lacks a column stops the
stream.  ``file_name`` comes from a ``file_name=<name>`` folder when the landing
zone is laid out that way, else from the file itself; ``arrived_at`` is the
file's modification time.  The source's checkpoint records which files were
consumed, so a restarted query continues where it stopped and never applies a
file twice.

The upsert and running-count jobs are two chained streams: the first types
each line and lands it with its position in its file (positions are only
known inside a micro-batch); the second is a streaming aggregation that keeps
the newest line per admission, so late, repeated or out-of-order lines never
replace newer ones.  Each batch hands on the admissions it touched, and their
rows are replaced in a table partitioned by admission
(``carelake.sources.keyed_table``).  Re-running a batch after a failure gives
the same rows, so the result is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.schemas import ADMISSION_VALUE_COLUMNS, ADMISSIONS
from carelake.sources.feed import cast_feed_lines, feed_fields
from carelake.sources.headed_text import text_lines
from carelake.sources.keyed_table import KeyedTable
from carelake.sources.runlog import utc_now
from carelake.sources.store import Store

# Spark skips files this much older than the newest one seen; no feed file is ever too old.
OLDEST_FILE = "36500d"

# Days an admit date may lie before the latest earlier arrival before its line is dropped.
LATENESS_DAYS = 30

PRECEDENCE_FIELDS = [
    T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("file_name", T.StringType()),
    T.StructField("block", T.LongType()), T.StructField("pos", T.LongType()),
]
_ADMISSION_TYPES = {f.name: f.dataType for f in ADMISSIONS.fields}
# A typed feed line with where it came from: arrival, file and position in the file.
POSITIONED_LINES = T.StructType(
    [T.StructField("admission_id", T.StringType())] + PRECEDENCE_FIELDS
    + [T.StructField(c, _ADMISSION_TYPES[c]) for c in ADMISSION_VALUE_COLUMNS])
# What the running counts need of an admission's newest line.
COUNTED_ADMISSIONS = T.StructType([
    T.StructField("admission_id", T.StringType()), T.StructField("hospital_id", T.StringType()),
    T.StructField("admit_month_key", T.StringType()), T.StructField("readmitted", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType())])


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of text lines with the file each is from."""
    reader = spark.readStream.option("maxFileAge", OLDEST_FILE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_lines(reader.text(landing))


def _typed_lines(batch: DataFrame) -> DataFrame:
    """Typed feed lines of a micro-batch; ``line_no`` orders the lines of a file.

    Rows of one file split come out of the scan in file order, so the split's
    start offset plus a per-task increasing id orders a file's lines; the key
    is compared, never counted, so no window has to hold a whole file.
    """
    return cast_feed_lines(feed_fields(batch).withColumn("line_no", F.struct("block", F.col("row").alias("pos"))))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def newest_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The newest of all landed lines of each admission, as a stream that updates them."""
    lines = spark.readStream.schema(POSITIONED_LINES).parquet(lines_dir)
    order = F.struct(*(field.name for field in PRECEDENCE_FIELDS))
    return (lines.groupBy("admission_id").agg(F.max_by(F.struct(*ADMISSION_VALUE_COLUMNS), order).alias("line"))
            .select("admission_id", "line.*"))


def upsert_feed_stream(spark: SparkSession, landing: str, admissions: KeyedTable, checkpoint: str,
                       max_files_per_trigger: int | None = None, once: bool = True):
    """Upsert arriving feed files into the admissions table.

    The winner per admission is the latest by (arrived_at, file_name, position
    in the file) whatever the batch it arrives in; new admissions get the
    batch's time as ``loaded_at``.  Returns both queries.
    """
    lines_dir = f"{checkpoint}/positioned_lines"
    first = position_feed_lines(spark, landing, lines_dir, f"{checkpoint}/lines", max_files_per_trigger, once)

    def fold(batch: DataFrame, batch_id: int) -> None:
        admissions.upsert(batch, utc_now())

    return first, _run(newest_lines(spark, lines_dir), fold, f"{checkpoint}/upsert", once, "update")


def position_feed_lines(spark: SparkSession, landing: str, lines_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True):
    """First stage: land each typed feed line with its file, arrival and position as Parquet.

    A line's position (split offset, then scan order) is only known inside a
    micro-batch, so this stage writes positioned lines per batch; each batch
    goes to its own folder, so a replayed batch overwrites instead of adding.
    Lines without an admission id cannot be keyed and are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = _typed_lines(batch).filter("admission_id IS NOT NULL").select(
            "admission_id", "arrived_at", "file_name", "line_no.block", "line_no.pos", *ADMISSION_VALUE_COLUMNS)
        out.write.mode("overwrite").parquet(f"{lines_dir}/batch={batch_id:010d}")

    return _run(read_feed_stream(spark, landing, max_files_per_trigger), handle, checkpoint, once)


def hospital_month_counts(counted: KeyedTable) -> DataFrame:
    """Admissions and readmissions per hospital and admit month as of the last batch."""
    return counted.read().groupBy("hospital_id", "admit_month_key").agg(
        F.count("*").alias("admissions"), F.count_if("readmitted").alias("readmissions"))


def hospital_month_count_stream(spark: SparkSession, landing: str, counted: KeyedTable, checkpoint: str,
                                max_files_per_trigger: int | None = None, once: bool = True):
    """Keep what counts of each admission (``COUNTED_ADMISSIONS``), absorbing repeats and corrections.

    A correction that moves an admission to another hospital or month replaces
    its row, so both groups change.  Returns both queries.
    """
    lines_dir = f"{checkpoint}/positioned_lines"
    first = position_feed_lines(spark, landing, lines_dir, f"{checkpoint}/lines", max_files_per_trigger, once)
    newest = newest_lines(spark, lines_dir).select(
        "admission_id", "hospital_id", F.date_format("admit_date", "yyyy-MM").alias("admit_month_key"),
        F.col("readmitted_30_days").alias("readmitted"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        counted.upsert(batch, utc_now())

    return first, _run(newest, fold, f"{checkpoint}/counts", once, "update")


def late_drop_stream(spark: SparkSession, landing: str, state: Store, checkpoint: str,
                     lateness_days: int = LATENESS_DAYS, max_files_per_trigger: int | None = None,
                     once: bool = True):
    """Count kept and dropped lines per arrival day with a lateness limit.

    A line is dropped when its admit_date is more than ``lateness_days``
    before the latest arrival date of any file that arrived before its own
    file (by arrived_at, then file_name).  The latest arrival seen is carried
    across batches in the state; dropped lines are counted in their own
    column rather than discarded silently.  Counts, latest arrival and batch
    number are committed together, and a batch that is replayed after a stop
    is not counted again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        known, seen = None, None
        if state.versions("arrival_day_counts"):
            known = state.read("arrival_day_counts")
            seen, last = known.agg(F.max("latest_arrival"), F.max("batch_id")).first()
            if last >= batch_id:
                return
        lines = _typed_lines(batch)
        files = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        before = Window.orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.greatest(F.max(F.to_date("arrived_at")).over(before), F.lit(seen).cast("date"))
        judged = lines.join(files.select("file_name", prior.alias("_limit")), "file_name").withColumn(
            "_dropped", F.coalesce(F.datediff("_limit", "admit_date") > lateness_days, F.lit(False)))
        counts = judged.select(
            F.to_date("arrived_at").alias("arrival_date"), (~F.col("_dropped")).cast("bigint").alias("kept_lines"),
            F.col("_dropped").cast("bigint").alias("dropped_lines"), F.to_date("arrived_at").alias("latest_arrival"))
        # The row without a date keeps the batch number when a batch has no lines.
        mark = spark.createDataFrame([(None, 0, 0, seen)], counts.schema)
        counts = counts.union(mark) if known is None else counts.union(mark).union(known.drop("batch_id"))
        state.write_snapshot("arrival_day_counts", counts.groupBy("arrival_date").agg(
            F.sum("kept_lines").alias("kept_lines"), F.sum("dropped_lines").alias("dropped_lines"),
            F.max("latest_arrival").alias("latest_arrival")).withColumn("batch_id", F.lit(batch_id)))

    return _run(read_feed_stream(spark, landing, max_files_per_trigger), handle, checkpoint, once)


def arrival_day_counts(state: Store) -> DataFrame:
    """Kept and dropped lines per arrival day as of the last batch."""
    return state.read("arrival_day_counts").filter("arrival_date IS NOT NULL").select(
        "arrival_date", "kept_lines", "dropped_lines")
