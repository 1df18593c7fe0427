"""Delimited text files whose columns are found by each file's own header.

Files of one folder may name their columns in different orders, leave some out
or add others, so they are read as lines of text. The first line of a file
names its fields, and a value is taken from a line by that name. All of this is
done in Spark expressions, on stored files and on the micro-batches of a stream.

Fields are separated by commas and may be quoted, with quotes doubled inside.
An empty field is '', quoted or not. A field that a short line lacks, or that
holds the plain text ``\\N``, is NULL. Blank lines, and lines that repeat the
header, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Plain text that marks NULL in a file.
NULL_TEXT = "\\N"

_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_RECORD = '(?:[^"\r\n]++|"[^"]*+")++'


def split_fields(line: str) -> Column:
    """The fields of a line as an array of texts."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda field: F.when(field == NULL_TEXT, F.lit(None)).when(
        field.rlike('(?s)^".*"$'),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field))


def text_lines(lines: DataFrame) -> DataFrame:
    """Lines of a text source, stored or streamed, with the file each is from."""
    return lines.select("value", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
                        F.col("_metadata.file_block_start").alias("block"))


def read_text_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Lines of a file, or of all files under a folder.

    With ``multi_line``, quoted fields may hold line ends; each file is then
    read in one piece.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if not multi_line:
        return text_lines(reader.text(path))
    return text_lines(reader.option("wholetext", True).text(path)).withColumn(
        "value", F.explode(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0))))


def by_header(lines: DataFrame, required: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Lines with the names and values of their fields: (file_path, arrived_at, block, row, names, fields).

    ``block`` and ``row`` order the lines of a file. A file whose header lacks
    one of the ``required`` columns fails the read, which names both.
    """
    rows = lines.where("value <> ''").withColumn("row", F.monotonically_increasing_id())
    heads = rows.where("block = 0").groupBy("file_path").agg(F.min_by("value", "row").alias("header")).select(
        F.col("file_path").alias("headed"), "header",
        split_fields("header").alias("found")).withColumn(
        "found", F.transform("found", lambda name: F.replace(name, F.lit("\ufeff"), F.lit(""))))
    lacking = F.array_except(F.array(*map(F.lit, required)).cast("array<string>"), "found")
    refused = F.raise_error(F.concat(F.lit("header of "), F.col("headed"), F.lit(" lacks "), F.array_join(lacking, ", ")))
    heads = heads.withColumn("names", F.when(F.size(lacking) == 0, F.col("found")).otherwise(refused.cast("array<string>")))
    return (rows.join(heads, F.col("file_path") == F.col("headed")).where("value <> header")
            .select("file_path", "arrived_at", "block", "row", "names", split_fields("value").alias("fields")))


def named(column: str) -> Column:
    """A line's value of a column; NULL where its file or the line has none."""
    return F.get("fields", F.array_position("names", column).cast("int") - 1)
