"""How the wording of sources differs, and by which words.

Within each language a source's word frequencies are compared with those of
every other source, and with the language as a whole to name the words it
uses most out of proportion.  Frequencies are whole parts per billion, so the
results are exact and do not depend on the order of additions.

What a word adds depends only on how often the source and the language have
it.  So words are ranked by cells of equal counts, and only the cells that
reach into the report are expanded into words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.llm.batches import slices
from aquasentry.llm.storage import written
from aquasentry.sources.tables import read_table

#: Frequencies are counted in parts of this.
WHOLE = 1_000_000_000
#: A word counts in a language if so many of its documents have it.
LEAST_DOCUMENTS = 3
#: Distinct words that a task counts before it passes them on, and words compared by one task.
HELD_WORDS, BLOCK_WORDS = 1_000_000, 50_000
#: Letters keep their bytes, A-Z as a-z, and so do all bytes beyond ASCII; the rest separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word per language and source, as far as one task sees them."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def batch_of() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(uses, pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()), pa.array([docs[w] for w in uses], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )

    held = 0
    for batch in slices(batches, "text"):
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            words = (text or b"").translate(_LETTERS).split()
            if words:
                uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                held -= len(uses)
                uses.update(words)
                docs.update(set(words))
                held += len(uses)
        if held > HELD_WORDS:
            yield from batch_of()
            counts, held = {}, 0
    yield from batch_of()


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``lang_n``, its occurrences, and ``uses``, those in each source that has it."""
    counted = docs.select("lang", "source", "text").mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Dealt by term once; both groupings then need no further shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs")


def share(count: str, total: str) -> Column:
    """One part more than ``count`` + 1 has of ``total`` plus the number of kept terms."""
    return F.expr(f"1 + CAST({WHOLE} AS DECIMAL(10)) * CAST({count} + 1 AS DECIMAL(19)) div CAST({total} + kept AS DECIMAL(19))")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``share`` for numpy arrays; three digits at a time, so that products fit 64 bits."""
    left, found = counts + 1, np.zeros(counts.shape, dtype=np.int64)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def _compared(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """What a block of one language's terms adds to the divergence of each of its sources from each other one."""
    sources, lang, count = groups["source"].combine_chunks(), groups["lang"], len(groups)
    totals = (pc.add(groups["total"], groups["kept"])).to_numpy()
    sums, step = np.zeros((count, count), dtype=np.int64), max(1, HELD_WORDS // max(count, 1))
    for start in range(0, len(terms) if count else 0, step):
        uses = terms["uses"].slice(start, step).combine_chunks()
        flat = uses.flatten()
        counts = np.zeros((len(uses), count), dtype=np.int64)
        counts[pc.list_parent_indices(uses).to_numpy(), pc.index_in(flat.field("source"), sources).to_numpy()] = flat.field("n").to_numpy()
        p = shares(counts, totals)
        for i in range(count):
            apart = p[:, i : i + 1] - p
            sums[i] += (apart * apart // p).sum(axis=0)
    here, there = np.divmod(np.flatnonzero(~np.eye(count, dtype=bool)), max(count, 1))
    columns = [lang.take(pa.array(here)), sources.take(pa.array(here)), sources.take(pa.array(there)), pa.array(sums[here, there])]
    return pa.table(columns, ["lang", "source", "item", "value"])


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``: how far each source (``item``: each other one of its language) is from the other, over all kept terms."""
    blocks = terms.count() // BLOCK_WORDS + 1
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "uses")
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    added = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(_compared, "lang string, source string, item string, value long")
    return added.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def leading_terms(terms: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each source that it uses most out of proportion to its language."""
    uses = terms.select("lang", "term", "lang_n", F.explode("uses").alias("use")).select("lang", "use.source", "term", "use.n", "lang_n")
    cells = uses.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    p, q = F.col("p"), F.col("q")
    cells = cells.withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total")).where(p > q).withColumn("value", F.expr("(p - q) * (p - q) div q"))
    # Equal values are one place in the ranking; it counts if fewer than ``most`` terms lie before it.
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms")).withColumn("_place", F.row_number().over(group)).where(F.col("_place") <= most)
    before = F.coalesce(F.sum("terms").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("_before", before).where(F.col("_before") < most).select("lang", "source", "value")
    reached = cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value")
    return uses.join(reached, ["lang", "source", "n", "lang_n"]).select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, most: int = 200) -> DataFrame:
    """Rank, for each ``source`` of each ``lang``, the other sources and the source's own leading terms.

    ``part`` is ``pair`` for sources and ``term`` for terms, ``item`` the other
    source or the term, ``value`` the squared difference of the frequencies
    over that of the other side (for sources, summed over all terms), ``rank``
    the place by value, ties by the item's UTF-8 bytes.  Up to ``most`` terms
    are reported, all of which the source has more often than its language.

    Words are runs of letters a-z, A-Z in lower case, and characters beyond
    ASCII; those in fewer than three documents of a language are left out.
    Null ``text``, ``lang`` and ``source`` count as empty, repeated rows each
    time.  A language with one source has no ``pair``; one without words has
    pairs of value 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = written(kept_terms(docs), "source_divergence")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = written(groups, "source_divergence")
    pairs = source_pairs(terms, groups).withColumn("part", F.lit("pair"))
    leading = leading_terms(terms, groups, most).withColumn("part", F.lit("term"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(leading.withColumn("rank", rank).where(F.col("rank") <= most))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording is from the others of its language, and its 200 leading terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))
