"""Mixing sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.text import WORD, text_hash

#: A source is repeated at most this often.
MOST_REPEATS = 3
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (1, 2, 3)
#: Hash seeds tried for each source; the one whose draw comes closest to the target is used.
DRAWS = 32
#: Source tables up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``, ``source_size``) per source.

    All sizes are shared by weight. No target passes ``most`` times its source's size; what a
    source cannot take is shared again among the others by weight. The sources that reach their
    limit are those with the least size per weight, so one running sum over the sources finds
    them all at once. Sources rank by code point, null last.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most
    order = [F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What one unit of weight gets if exactly the sources before this one are at their limits.
    unit = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("unit", F.when(unit * F.col("weight") <= limit, unit))
    unit = F.coalesce(F.max("unit").over(whole), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least(unit * F.col("weight"), limit.cast("double")).alias("target"))


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``source`` and ``size`` in words of each row, written once and read back."""
    sized = docs.select("doc_id", text_hash().alias("text_hash"), "source", word_count(F.col("text")).alias("size"))
    return keep_table(sized, "mixing", "sizes")


def repeats(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, draws: int = DRAWS) -> DataFrame:
    """One row per source with its ``rate`` and the hash ``seed`` of its draw.

    The rate is target size over source size. A document is taken floor(rate) times, and once
    more if the hash of its doc_id, its text and the seed falls below the remaining fraction.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets = keep_table(targets, "mixing", "targets")
    drawn = _with_source(sized, targets)
    extra = [F.sum(F.when(_chance(F.lit(k)) < F.col("rate") % 1, F.col("size")).otherwise(0)) for k in range(draws)]
    wanted = F.col("source_size") * (F.col("rate") % 1)
    tried = drawn.groupBy("source").agg(F.array(*extra).alias("extra"))
    best = targets.join(tried, targets["source"].eqNullSafe(tried["source"])).select(
        targets["*"],
        F.array_min(F.transform("extra", lambda x, k: F.struct(F.abs(x - wanted), k.alias("seed"))))["seed"].alias("seed"),
    )
    return keep_table(best, "mixing", "seeds")


def _chance(seed: Column) -> Column:
    """A fixed number in [0, 1) for each doc_id, text and seed."""
    return F.pmod(F.xxhash64(F.col("doc_id"), F.col("text_hash"), seed), F.lit(1 << 32)) / float(1 << 32)


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; the source table is broadcast if it is small."""
    if sources.count() <= BROADCAST_ROWS:
        sources = F.broadcast(sources)
    named = sources.withColumnRenamed("source", "mixed_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("mixed_source"))).drop("mixed_source")


def _copies() -> Column:
    return (F.floor("rate") + F.when(_chance(F.col("seed")) < F.col("rate") % 1, 1).otherwise(0)).cast("int")


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``
    and ``target`` of its source, and ``taken``, its words in the mix with repeats.

    Rows with the same doc_id and text are drawn alike. An empty table gives an empty result.
    """
    sized = sizes(docs)
    return _with_source(sized, repeats(sized, weights, most)).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).cast("long").alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix, with all columns of ``docs``; repeated ones stand in it repeatedly."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", text_hash().alias("text_hash"), "source")
    copies = _with_source(packed, repeats(sizes(docs), weights, most)).withColumn("copies", _copies()).where("copies > 0")
    return copies.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")
