"""Mixing document sources to target weights.

Each source gets a budget of words.  Its documents are put into a random but
repeatable order by hash; running sums of their sizes, computed in blocks of
the hash range, tell which words fall under the budget.  A budget above the
source's size starts the order again: every document once more per epoch.
The order and the sums are plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.llm.running_sums import with_running_sum
from aquasentry.llm.storage import written
from aquasentry.sources.tables import read_table

#: Blocks that the hash range of each source is cut into; a task sorts one block.
BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Ends of words in a text: cut there, a piece is a word with the white space before it.
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source's name by code point, null last."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit("t"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in the order of their keys, the weights in turn, beginning again after the last."""
    place = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))


def targets(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words dealt out by ``weight``, at most ``epochs`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    What a source cannot take goes to the others by weight, so the sources in
    order of size per weight fill up one after another until those left can
    take their full share.
    """
    cap = F.col("source_size") * epochs
    order = Window.orderBy(cap / F.col("weight"), "source_key")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    fair = F.col("weight") * left / F.sum("weight").over(onward)
    # The first source in order that is not full sets the level per weight for all that follow; later rows come out lower.
    level = F.when(fair < cap, fair / F.col("weight"))
    filled = sources.withColumn("_level", level)
    return filled.withColumn("target", F.least(cap, F.coalesce(F.max("_level").over(everything) * F.col("weight"), cap))).drop("_level")


def plan_mix(sized: DataFrame, sources: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``target``, ``source_size`` and ``taken``, the words that the mix takes of each document, repeats counted.

    ``sized`` has ``doc_id``, ``source_key`` and ``size``; ``sources`` has
    ``source_key``, ``source_size`` and ``target``.  Each source's ``taken``
    add up to its target, rounded to whole words: whole documents, and at the
    cut the first words of one.  Equal ids keep a fixed order by size.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    keyed = sized.withColumn("_order", order).withColumn("_block", F.floor((F.col("_order") / 2.0**64 + 0.5) * BLOCKS).cast("int"))
    placed = with_running_sum(keyed, ["source_key"], "_block", [F.col("_order"), F.col("doc_id"), F.col("size")], "size", "_before")
    # The sources reach the documents through the blocks, so that no source is joined in one task.
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS))).alias("_block")
    budgets = sources.select("source_key", "source_size", "target", blocks)
    words = F.round("target").cast("long")
    epochs = F.floor(words / F.nullif(F.col("source_size"), F.lit(0)))
    rest = words - epochs * F.col("source_size") - F.col("_before")
    return (
        placed.join(budgets, ["source_key", "_block"])
        .withColumn("taken", F.when(F.col("size") > 0, epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).otherwise(0).cast("long"))
        .drop("_order", "_block", "_before")
    )


def source_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))


def _planned(docs: DataFrame, weights: tuple[float, ...], share: float, epochs: float, seed: int) -> DataFrame:
    sized = written(docs.select("doc_id", source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size")), "source_mix")
    return plan_mix(sized, targets(cyclic_weights(source_sizes(sized), weights), share, epochs), seed)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents: each as often as the mix takes it, with all its columns.

    ``docs`` has unique ``doc_id``, and ``text`` and ``source``.  Where a
    source's budget ends within a document, that copy ends after the last word
    under the budget.  Documents without words add nothing to a mix of words
    and are left out.
    """
    plan = _planned(docs, weights, share, epochs, seed).where("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_taken") / F.col("_size"))))
    rest = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    cut = F.array_join(F.slice(F.split("text", _WORD_END), 1, F.greatest(rest, F.lit(0))), "")
    mixed = docs.join(plan, "doc_id").withColumn("_copy", copies)
    return mixed.withColumn("text", F.when(rest < F.col("_size"), cut).otherwise(F.col("text"))).select(docs.columns)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document: 150 % of all words, sources weighing 5, 2, 1 in turn, at most twice each."""
    docs = read_table(spark, data_dir, "documents")
    return _planned(docs, (5, 2, 1), 1.5, 2.0, 0).select("doc_id", "size", "source_size", "target", "taken")
