"""Removing line runs that stood in the corpus before.

Every later copy of a repeated run of lines goes, whatever its length; the first one stays. A single
line is a run unless it is blank: blank lines go only as part of a longer run. A long run is covered
by its shortest parts, and each part of a later copy is a later copy itself. So only the shortest
runs are named, by hashes, and compared: single lines, and runs of ``LEAST_LINES`` lines with a blank
one among them. Removed parts that follow each other without a gap make up one run.
Everything is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.text import WORD

#: The shortest repeated run, in lines, that may take blank lines with it.
LEAST_LINES = 2


def named_runs(docs: DataFrame, least: int) -> DataFrame:
    """``docs`` with ``names`` of all runs of ``least`` lines, by where they start; equal runs have
    equal names."""
    docs, length = docs.withColumn("names", F.transform("lines", lambda x: F.xxhash64(x))), 1
    while length < least:
        step = min(length, least - length)  # the two halves of a run may overlap
        left = F.greatest(F.size("names") - step, F.lit(0))
        halves = F.slice("names", 1, left), F.slice("names", step + 1, left)
        docs = docs.withColumn("names", F.zip_with(*halves, lambda a, b: F.xxhash64(a, b)))
        length += step
    return docs


def repeated_runs(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """``doc_id``, ``mark`` and ``runs``: the first line and the line after each run that stood
    earlier in the corpus. ``docs`` has ``doc_id``, ``mark`` (a hash of the text) and ``lines``."""
    row = ["doc_id", "mark"]
    docs = docs.withColumn("filled", F.transform("lines", lambda x: x.rlike(WORD)))
    singles = F.zip_with("lines", "filled", lambda x, filled: F.when(filled, F.xxhash64(x)))
    starts = docs.select(*row, F.posexplode(singles).alias("line", "name"), F.lit(1).alias("length"))
    # Runs without a blank line are covered by their single lines.
    longer = named_runs(docs.where(F.exists("filled", lambda x: ~x)), least_lines)
    blank = F.transform("names", lambda x, i: F.when(F.exists(F.slice("filled", i + 1, least_lines), lambda y: ~y), x))
    longer = longer.select(*row, F.posexplode(blank).alias("line", "name"), F.lit(least_lines).alias("length"))
    starts = starts.unionByName(longer)
    starts = starts.where("name is not null")
    place = F.struct("doc_id", "mark", "line")
    first = starts.groupBy("name", "length").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = starts.join(first, ["name", "length"]).where(place > F.col("first"))
    later = later.select(*row, F.col("line").alias("start"), (F.col("line") + F.col("length")).alias("end"))
    in_row = Window.partitionBy(*row).orderBy("start", "end")
    reached = F.max("end").over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    islands = later.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
    islands = islands.withColumn("run", F.sum("new").over(in_row.rowsBetween(Window.unboundedPreceding, 0)))
    runs = islands.groupBy(*row, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy(*row).agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def without_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """Each row of ``docs`` without its later copies of line runs: ``doc_id``, ``text``, ``n_lines``,
    ``n_removed`` and ``n_runs``.

    A single line counts as a run if it is not blank; runs with blank lines count from
    ``least_lines`` lines on.
    Earlier is what has the smaller doc_id, or stands further up in the same text. Null texts have
    no lines and stay null; a text that loses all lines is empty. Rows that are equal in doc_id and
    text are one document stored twice and are treated alike.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    lines = F.split("text", "\n")
    runs = repeated_runs(rows.where("text is not null").select("doc_id", "mark", lines.alias("lines")), least_lines)
    runs = runs.withColumnsRenamed({"doc_id": "run_id", "mark": "run_mark"}).hint("shuffle_hash")
    found = rows.join(runs, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("mark") == F.col("run_mark")), "left")
    kept = F.filter(lines, lambda x, i: ~F.exists("runs", lambda r: (i >= r["start"]) & (i < r["end"])))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"].cast("int") - r["start"].cast("int"))
    return found.select(
        "doc_id",
        text.alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("runs"), F.lit(0)).alias("n_runs"),
    )
