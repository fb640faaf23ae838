"""The daily raw archive: every collected line, verbatim, one folder per receipt day.

Lines are archived by the day they were received, never by event time, so late
events land in the day they arrived.  The archive is plain text: a value that
holds a line break spans several lines, and a null value is an empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroute.functions.time import utc_date
from logroute.session import path_exists
from logroute.sources.topics import RAW_LOG_TOPIC, read_folder_topics, write_folder_topics


def archive_lines(messages: DataFrame) -> DataFrame:
    """``dt, seq, line`` for distinct messages: the receipt day and the text."""
    return messages.select(
        utc_date("received_at").alias("dt"), "seq", F.coalesce(F.col("value"), F.lit("")).alias("line")
    )


def write_archive(messages: DataFrame, root: str, partitions: int | None = None) -> None:
    """Write one text folder per receipt day, lines in ``seq`` order.

    Rows are range-partitioned on ``seq`` and sorted within each task, so every
    task writes one contiguous stretch of arrival order and the part files of a
    day, taken in name order, list its lines in ``seq`` order; no day is funnelled
    through a single task.  Days present in ``messages`` replace their folders;
    other days are left alone.
    """
    lines = archive_lines(messages)
    # Without an explicit count the range shuffle uses spark.sql.shuffle.partitions,
    # which adaptive execution coalesces to the data's size.
    ranged = lines.repartitionByRange(partitions, "seq") if partitions else lines.repartitionByRange("seq")
    # Sorted by the folder column first: the file writer then keeps this order
    # instead of re-sorting by day, which would not preserve seq order.
    ordered = ranged.sortWithinPartitions("dt", "seq")
    (
        ordered.select("dt", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .text(root)
    )


def day_report(messages: DataFrame) -> DataFrame:
    """Per receipt day: lines, UTF-8 bytes, first and last seq."""
    lines = messages.select(utc_date("received_at").alias("dt"), "seq", "value")
    return lines.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


# Beside an archive written in batches: the seq and number of text lines of every message.
# Readers of the text skip folders that start with "_".
ORDER = "_order"


def append_batch(messages: DataFrame, root: str) -> None:
    """Adds the messages of one batch (``dt, batch, seq, value``) to the archive.

    A late message lies in its day's folder after messages of later seqs.  Its seq is kept
    beside the text, so that the day can be read in order.  Writing a batch again replaces it.
    """
    # Range partitions on seq keep a day's part files of this batch in seq order when
    # listed by name.
    rows = messages.repartitionByRange("seq").sortWithinPartitions("dt", "batch", "seq")
    line = F.coalesce(F.col("value"), F.lit(""))
    lines = (F.length(line) - F.length(F.replace(line, F.lit("\n"), F.lit(""))) + 1).cast("bigint")
    for columns, form, path in (
        ([line.alias("line")], "text", root),
        (["seq", lines.alias("lines")], "parquet", f"{root}/{ORDER}"),
    ):
        writer = rows.select("dt", "batch", *columns).write.mode("overwrite").partitionBy("dt", "batch")
        writer.option("partitionOverwriteMode", "dynamic").format(form).save(path)


def _lines_before(messages: DataFrame, keys: list[str]) -> DataFrame:
    """``messages`` with the number of lines that those with smaller seqs and the same
    ``keys`` have.  Seqs are counted in blocks, so no task needs to hold all of a day."""
    blocks = [*keys, "_seqs"]
    messages = messages.withColumn("_seqs", F.shiftright("seq", 15))
    earlier = Window.partitionBy(*blocks).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    totals = messages.groupBy(*blocks).agg(F.sum("lines").alias("_block"))
    before = Window.partitionBy(*keys).orderBy("_seqs").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*blocks, F.coalesce(F.sum("_block").over(before), F.lit(0)).alias("_before"))
    inside = messages.withColumn("_inside", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    joined = inside.join(totals, blocks)
    return joined.withColumn("_lines_before", F.col("_before") + F.col("_inside")).drop("_before", "_inside", "_seqs")


def _within(df: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """The archived days ``first`` to ``last``; others are not read."""
    df = df.where(F.col("dt") >= F.lit(first).cast("date")) if first is not None else df
    return df.where(F.col("dt") <= F.lit(last).cast("date")) if last is not None else df


def read_archive(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Archived lines of the receipt days ``first`` to ``last`` with ``line_no``, their
    position in arrival order day by day, and ``day_line``, their position within the day.

    Lines of one file split arrive in order within one task, so a split's lines
    are numbered from the task's running row id; the splits themselves (one row
    each) are put in (day, file, offset) order and their line counts summed to
    give each split's starting number.  Where a day came in several batches, the order kept
    beside the text gives each line its place.  An empty line reads back as a null value.
    """
    files = _within(spark.read.text(root, lineSep="\n"), first, last)
    in_batches = path_exists(spark, f"{root}/{ORDER}")
    df = files.select(
        "dt",
        (F.col("batch") if in_batches else F.lit(0)).alias("batch"),
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = df.groupBy("dt", "batch", "_file", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    in_batch = Window.partitionBy("dt", "batch").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(in_batch), F.lit(0)))
    numbered = df.join(offsets, ["dt", "batch", "_file", "_block"])
    numbered = numbered.withColumn("day_line", F.col("_offset") + F.col("_row") - F.col("_first_row") + 1)
    if in_batches:
        order = _within(spark.read.parquet(f"{root}/{ORDER}"), first, last)
        order = _lines_before(order, ["dt", "batch"]).withColumnRenamed("_lines_before", "_in_batch")
        order = _lines_before(order, ["dt"]).withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), "lines")))
        order = order.select(
            "dt", "batch", (F.col("_in_batch") + F.col("_i")).alias("day_line"), (F.col("_lines_before") + F.col("_i")).alias("_place")
        )
        numbered = numbered.join(order, ["dt", "batch", "day_line"]).withColumn("day_line", F.col("_place"))

    # One row for each day, so no step gathers every split of the archive in one task.
    before = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    days = splits.groupBy("dt").agg(F.sum("_lines").alias("_day_lines"))
    days = days.select("dt", F.coalesce(F.sum("_day_lines").over(before), F.lit(0)).alias("_earlier"))
    return numbered.join(days, "dt").select(
        F.col("dt").cast("string").alias("dt"),
        (F.col("_earlier") + F.col("day_line")).alias("line_no"),
        "day_line",
        F.when(F.col("line") != "", F.col("line")).alias("value"),
    )


def restore_topic(spark: SparkSession, root: str, out: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Publishes the archived lines of the receipt days ``first`` to ``last`` to the raw log
    topic again, unparsed and in order, and returns them."""
    messages = read_archive(spark, root, first, last).select(
        F.lit(RAW_LOG_TOPIC).alias("topic"), "dt", F.col("line_no").alias("seq"), F.col("day_line").alias("line_no"),
        F.coalesce("value", F.lit("")).alias("value"),
    )
    write_folder_topics(messages, out, in_seq_order=True)
    return read_folder_topics(spark, out).select("topic", F.col("dt").cast("string"), "line_no", "value")
