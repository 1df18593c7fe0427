"""The admissions feed: reading feed files and typing their text fields.

Feed files are headered CSV with every field as text.  Columns are matched
by header name, never by position.  Typing follows the store's rules:

* text columns keep their exact text (empty stays ''; a missing field is NULL);
* numbers and dates are parsed after trimming, empty gives NULL, and text
  that does not parse fails the load (ANSI casts raise);
* the readmission flag is true only for trimmed, lower-cased 'true', '1' or
  'yes'; anything else, empty and missing included, is false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import FEED_COLUMNS
from carelake.sources.headed_text import by_header, named, read_text_lines

# Spellings of a true readmission flag after trimming and lower-casing.
TRUE_WORDS = ("true", "1", "yes")

TYPED_COLUMNS = {
    "admit_date": "date",
    "discharge_date": "date",
    "los_days": "int",
    "total_charges": "decimal(12,2)",
    "icu_hours": "int",
}

LINE_KEYS = ["file_name", "line_no"]
# Order in which lines win for the same admission: latest arrival, then file, then line.
PRECEDENCE = ["arrived_at", "file_name", "line_no"]


def _parsed(c: str, dtype: str) -> Column:
    return F.nullif(F.trim(F.col(c)), F.lit("")).cast(dtype)


def typed_value_columns() -> list[Column]:
    """The 13 admission fields typed from their text."""
    out = []
    for c in FEED_COLUMNS:
        if c in TYPED_COLUMNS:
            out.append(_parsed(c, TYPED_COLUMNS[c]).alias(c))
        elif c == "readmitted_30_days":
            out.append(F.coalesce(F.lower(F.trim(F.col(c))).isin(*TRUE_WORDS), F.lit(False)).alias(c))
        else:
            out.append(F.col(c))
    return out


def cast_feed_lines(lines: DataFrame) -> DataFrame:
    """Type every feed line; line metadata (file, line number, arrival) passes through."""
    meta = [c for c in ("file_name", "line_no", "arrived_at") if c in lines.columns]
    return lines.select(*meta, *typed_value_columns())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop delivery copies: lines equal in (file_name, line_no) are the same line."""
    return lines.dropDuplicates(LINE_KEYS)


def feed_typed_lines(lines: DataFrame) -> DataFrame:
    """Each distinct feed line with typed values; nothing is dropped for dirty content."""
    return cast_feed_lines(distinct_lines(lines)).select(
        "file_name", "line_no", "arrived_at", *FEED_COLUMNS)


def latest_line_per_admission(typed: DataFrame) -> DataFrame:
    """The winning line per admission_id: latest arrived_at, then file_name, then line_no.

    ``max_by`` is a partial aggregate, so an id repeated across many files is
    combined inside each task before the shuffle.  A line without an
    admission_id (a missing field, not the empty id '') cannot be keyed and
    is left out; the quarantine report lists it.
    """
    values = [c for c in FEED_COLUMNS if c != "admission_id"]
    order = F.struct(*[F.col(c) for c in PRECEDENCE])
    rec = F.struct(*[F.col(c) for c in values + PRECEDENCE])
    return (typed.filter(F.col("admission_id").isNotNull()).groupBy("admission_id").agg(F.max_by(rec, order).alias("w"))
                 .select("admission_id", *[F.col(f"w.{c}").alias(c) for c in values + PRECEDENCE]))


def feed_file_name(path: str) -> Column:
    """Name of the file at a path; a folder ``file_name=<name>`` names the files in it."""
    folder = F.regexp_extract(path, "/file_name=([^/]+)/", 1)
    return F.coalesce(F.nullif(folder, F.lit("")), F.url_decode(F.element_at(F.split(path, "/"), -1)))


def feed_fields(lines: DataFrame) -> DataFrame:
    """Lines of feed files as text fields, with their file, its arrival and where they stand in it."""
    return by_header(lines, FEED_COLUMNS).select(
        feed_file_name("file_path").alias("file_name"), "arrived_at", "block", "row",
        *(named(c).alias(c) for c in FEED_COLUMNS))


def read_feed_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headered feed files as text, each by its own header (see ``carelake.sources.headed_text``).

    Adds ``file_name`` and ``arrived_at`` (the file's modification time).
    """
    return feed_fields(read_text_lines(spark, path, multi_line)).drop("block", "row")
