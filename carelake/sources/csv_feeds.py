"""Reading the five delivered CSV feeds with the store's typing rules.

A feed is one headered CSV file or a folder of them.  Columns are matched by
the header of each file.  Typing follows the declared table schema:

* text keeps its exact content; an empty field is '' (not NULL);
* a boolean is true only for trimmed, lower-cased 'true', '1' or 'yes';
  anything else, empty included, is false;
* numbers and dates are parsed after trimming; empty is NULL; text that
  does not parse fails the load (ANSI casts raise);
* a column absent from the file gets its default: false for the teaching
  and readmission flags, 0 ICU hours, NULL otherwise.

``loaded_at`` is never taken from a file: the upsert keeps the first load
time of a stored row and stamps new rows with the run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.schemas import RAW_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from carelake.sources.feed import TRUE_WORDS
from carelake.sources.headed_text import by_header, named, read_text_lines

# Values for columns a feed file does not carry.
ABSENT_DEFAULTS = {
    "teaching_flag": False,
    "readmitted_30_days": False,
    "icu_hours": 0,
}


def _typed(field: T.StructField) -> Column:
    text = named(field.name)
    if isinstance(field.dataType, T.StringType):
        value = F.coalesce(text, F.lit(""))
    elif isinstance(field.dataType, T.BooleanType):
        value = F.coalesce(F.lower(F.trim(text)).isin(*TRUE_WORDS), F.lit(False))
    else:
        value = F.nullif(F.trim(text), F.lit("")).cast(field.dataType)
    default = F.lit(ABSENT_DEFAULTS.get(field.name)).cast(field.dataType)
    return F.when(F.array_contains("names", field.name), value).otherwise(default).alias(field.name)


def read_csv_feed(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read and type one delivered feed of a raw table: a file, or a folder of files with their own headers."""
    lines = by_header(read_text_lines(spark, path, multi_line), [TABLE_KEYS[table]])
    return lines.select(*(_typed(field) for field in TABLE_SCHEMAS[table].fields if field.name != "loaded_at"))


def read_csv_feeds(spark: SparkSession, folder: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """The feeds present in ``folder`` as ``<table>.csv``, typed, keyed by table name."""
    jvm = spark._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    feeds = {}
    for table in RAW_TABLES:
        path = f"{folder.rstrip('/')}/{table}.csv"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            feeds[table] = read_csv_feed(spark, path, table, multi_line)
    return feeds
