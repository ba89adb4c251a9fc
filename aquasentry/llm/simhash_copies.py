"""Groups of documents whose SimHash fingerprints differ in at most three bits.

Two fingerprints that near meet half-way: every fingerprint is sent to all
values that a few flipped bits turn it into, and those that arrive at one value
are near each other.  Fingerprints with an even number of ones go up to two
bits far and odd ones a single bit, for three bits apart always means one of
each kind.  Of any three bits two lie in the same half of the fingerprint, so
only such pairs are flipped.  At most 1,057 fingerprints can reach one value,
however many copies a text has, so no value is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aquasentry.llm.batches import slices
from aquasentry.llm.components import connected_components
from aquasentry.llm.storage import written
from aquasentry.sources.tables import read_table

WIDTH, SEED = 3, 42
RADIUS = 3
#: What a fingerprint is changed by: nothing, one bit, or two bits of one half.
FLIPS = np.array(
    [0] + [1 << i for i in range(64)] + [1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)], dtype=np.uint64
)
FLIPPED = np.bitwise_count(FLIPS)
ODD_FLIPS = np.flatnonzero(FLIPPED == 1)
#: Shingles hashed, and values reached, that a task holds at once.
HELD_SHINGLES, HELD_VALUES = 1 << 16, 1 << 19
#: Values that one task sorts.
TASK_VALUES = 4_000_000


def fingerprint(text: bytes) -> int:
    """The bits set in more than half of the hashes of a text's three-word shingles, repeats included."""
    words = text.lower().split()  # on bytes, both know ASCII only
    shingles = max(len(words) - WIDTH + 1, min(len(words), 1))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, HELD_SHINGLES):
        held = words[start : start + HELD_SHINGLES + WIDTH - 1]
        joined = map(b" ".join, zip(*(held[i:] for i in range(WIDTH)))) if len(words) >= WIDTH else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed number, of each text; 0 for one without words and for null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            found = np.fromiter((fingerprint(t or b"") for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values that each fingerprint reaches, with the place in ``FLIPS`` of the way there."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        odd = np.bitwise_count(prints) % 2 == 1
        for some, ways in ((prints[odd], ODD_FLIPS), (prints[~odd], np.arange(len(FLIPS)))):
            step = HELD_VALUES // len(ways)
            for start in range(0, len(some), step):
                values = some[start : start + step, None] ^ FLIPS[ways]
                way = np.broadcast_to(ways.astype(np.int16), values.shape)
                yield pa.RecordBatch.from_arrays([pa.array(values.ravel().view(np.int64)), pa.array(way.ravel())], ["value", "way"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the fingerprints at each value to the nearest one there; ``batches`` are sorted by value and way."""
    at, nearest, near = None, np.uint64(0), 0
    for batch in batches:
        values, ways = batch.column("value").to_numpy().view(np.uint64), batch.column("way").to_numpy()
        if not len(values):
            continue
        prints, far = values ^ FLIPS[ways], FLIPPED[ways]
        first = np.ones(len(values), dtype=bool)
        first[1:] = values[1:] != values[:-1]
        first[0] = values[0] != at
        # What the last batch ended with stands before the rows of this one.
        leader = np.maximum.accumulate(np.where(first, np.arange(1, len(values) + 1), 0))
        centres, reach = np.append(nearest, prints)[leader], np.append(near, far)[leader]
        at, nearest, near = values[-1], centres[-1], reach[-1]
        linked = (reach + far <= RADIUS) & (centres != prints)
        links = np.unique(np.stack([centres[linked], prints[linked]], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values at most three bits apart.

    Not all such pairs, but chains of links join the same fingerprints.
    """
    kinds = prints.groupBy((F.bit_count("fingerprint") % 2).alias("odd")).count().collect()
    values = sum(r["count"] * (len(ODD_FLIPS) if r.odd else len(FLIPS)) for r in kinds)
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), values // TASK_VALUES)
    # The few bytes per fingerprint lie in few files, but make work for many tasks.
    reached = prints.select("fingerprint").repartition(tasks).mapInArrow(_reached, "value long, way short")
    met = reached.repartition(tasks, "value").sortWithinPartitions("value", "way").mapInArrow(_met, "a long, b long")
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)


def link_copies(docs: DataFrame) -> DataFrame:
    """Each document's ``fingerprint``, in hex, and ``component_id``, the smallest ``doc_id`` that links lead to.

    ``docs`` has ``doc_id`` and ``text``; A-Z count as a-z.  A text of one or two
    words has one shingle, all of them.  Texts without words and null ones have
    the fingerprint 0 and are linked like any other.  Repeated rows stay.
    """
    prints = written(fingerprints(docs), "simhash_copies")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash_copies")
    groups = connected_components(near_fingerprints(distinct))
    named = distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_linked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return link_copies(read_table(spark, data_dir, "documents"))
