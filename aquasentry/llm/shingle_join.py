"""Joining documents whose word n-gram sets are alike, by prefixes of token combinations.

Two sets with a Jaccard similarity of at least t share most of their first
tokens in any order common to all sets.  So only a prefix of each set is
indexed: the rarest tokens first, by counts over all documents, and some more
than the least number, which tells real pairs from documents that only share a
passage.  First each set is linked to the nearest ones in a few of its tokens' buckets, anew in a few rounds; that
joins groups of near copies without listing their pairs.  What is still apart meets
in buckets of single tokens, and of combinations of several where very many
groups share them.  Of buckets with the same sets one is enough; its sets are
compared inside the task by their parities.  Every pair left is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.llm.batches import Words, mix, slices, span_codes, window_starts, words
from aquasentry.llm.components import connected_components
from aquasentry.llm.storage import broadcast_if_few, written
from aquasentry.sources.tables import read_table

#: Counters that token frequencies are kept in; tokens share them by hash, which only blurs the order.
COUNTER_BITS = 17
#: Tokens of a prefix beyond what could differ: so many must two alike sets share.
SHARED = 16
#: Rounds of linking each set to near ones, the buckets that it looks for them in each time, and how many sets it meets there to either side.
NEAR_ROUNDS, NEAR_BUCKETS, NEAR_SETS = 2, 4, 500
#: Bits of their parities that near sets may differ in; about 512 differ between unrelated large sets.
NEAR_BITS = 440
#: A token in the prefixes of more separate groups than this is indexed in combinations.  A set has hundreds of
#: those, which cost about as much as comparing it with so many others for each of its tokens.
RARE_GROUPS = 1_000
#: Sets of one bucket that a task compares with each other; larger buckets are split.
BUCKET_SETS = 10_000
#: 64-bit words of a set's parities: whether it has an odd number of tokens at each place.
PARITY_WORDS = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and the bounds of each text's; fewer words make one shingle."""
    w: Words = words(texts, fold_case=True)
    start = window_starts(w.first, width)
    short = np.flatnonzero((w.counts > 0) & (w.counts < width))
    codes = np.concatenate([span_codes(w.code, start, start + width), span_codes(w.code, w.first[short], w.first[short + 1])])
    text_of = np.concatenate([np.searchsorted(w.first, start, side="right") - 1, short])
    order = np.lexsort((codes, text_of))
    codes, text_of = codes[order], text_of[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text_of[1:] != text_of[:-1])
    return codes[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def _counter(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def token_counts(docs: DataFrame, width: int) -> np.ndarray:
    """In how many sets the tokens of each counter are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(_counter(shingle_sets(batch.column("text"), width)[0]), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])

    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    found = docs.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts[found.counter.to_numpy()] = found.n.to_numpy()
    return counts


def prefixes(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id``, set size ``n``, the set's hash ``key``, and its ``prefix``.

    Sets so small that alike ones are equal have no prefix.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in slices(batches, "text"):
            codes, bounds = shingle_sets(batch.column("text"), width)
            n = np.diff(bounds)
            differing = n - (percent * n + 99) // 100
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(mix(codes ^ np.uint64(1)), out=sums[1:])
            keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64))
            # The nearest other set has one token more.
            size = np.where(n * 100 >= (n + 1) * percent, np.minimum(n, differing + SHARED), 0)
            text_of = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((codes, frequency[_counter(codes)], text_of))
            first = order[np.arange(len(codes)) - np.repeat(bounds[:-1], n) < np.repeat(size, n)]
            ends = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
            prefix = pa.ListArray.from_arrays(ends, pa.array(codes[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(keys.view(np.int64)), prefix], ["doc_id", "n", "key", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, key long, prefix array<long>")


def _must_share(n: Column, percent: int) -> Column:
    """Prefix tokens that a set of ``n`` shares with any set alike, whichever of the two is larger."""
    least = F.ceil(n * percent / 100)
    return F.least(F.lit(SHARED), F.ceil(least * percent / 100))


def needed_sets(sets: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The columns of the sets that ``keys`` names.  Whole sets are large and few are needed; the others stay where they are."""
    return sets.select("key", *columns).join(broadcast_if_few(written(keys.select("key").distinct(), "shingle_join")), "key", "left_semi")


def _with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Add the columns of both sets of each pair (``a``, ``b``)."""
    pairs = written(pairs.select("a", "b"), "shingle_join")
    needed = needed_sets(sets, pairs.select(F.explode(F.array("a", "b")).alias("key")), *columns)
    for side in ("a", "b"):
        pairs = pairs.join(needed.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are alike."""
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    every = F.size("codes_a") + F.size("codes_b") - both
    return _with_sets(pairs, sets, "codes").where(both * 100 >= every * percent).select("a", "b")


def combinations(sets: DataFrame, percent: int) -> DataFrame:
    """Index whole sets (``key``, ``n``, ``component``, ``codes``) by combinations of a few tokens each.

    Tokens are dealt to parts by hash, one part more than alike sets of that
    size can differ in tokens, so two alike sets have a part in common to the
    last token.  Where that part is empty in both, they still share one of
    their ``common`` prefix tokens, which stands for it.  Sizes fall into steps
    as wide as alike sets can differ; a set is indexed for its ``own`` step and
    the next, and two sets meet in the own step of the larger one.
    """
    step = 100 / percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, tokens, parts, own = [], [], [], []
            for i, (codes, common) in enumerate(zip(batch.column("codes"), batch.column("common"))):
                codes, common = (x.values.to_numpy().view(np.uint64) for x in (codes, common))
                first = int(np.floor(np.log(len(codes)) / np.log(step) + 1e-9))
                for size in (first, first + 1):
                    count = int(2 * step ** (size + 1) * (100 - percent) / (100 + percent)) + 2
                    part = (mix(codes ^ np.uint64(3)) % np.uint64(count)).astype(np.int64)
                    sums = np.zeros(count, dtype=np.uint64)
                    np.add.at(sums, part, mix(codes ^ np.uint64(4)))
                    empty = np.bincount(part, minlength=count) == 0
                    filled, empty = np.flatnonzero(~empty), np.flatnonzero(empty)
                    tokens += [mix(sums[filled] + np.uint64(size)), np.tile(mix(common + np.uint64(size)), len(empty))]
                    parts += [filled + 1, -1 - np.repeat(empty, len(common))]
                    at.append(np.full(len(filled) + len(empty) * len(common), i))
                    own.append(np.full(len(at[-1]), size == first))
            rows = pa.array(np.concatenate(at))
            columns = [batch.column(c).take(rows) for c in ("key", "n", "component")]
            columns += [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(parts).astype(np.int32)), pa.array(np.concatenate(own))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "component", "token", "part", "own"])

    return sets.select("key", "n", "component", "codes", "common").mapInArrow(run, "key long, n int, component long, token long, part int, own boolean")


def telling_buckets(index: DataFrame, bucket: list[str], apart: str, *member: str) -> DataFrame:
    """Leave out buckets in which all rows have the same ``apart``, and all but one of those with the same members.

    Tokens of a shared passage mostly are in the same sets, so a few buckets
    tell as much as all.  ``alike`` is how many buckets the one stands for.
    """
    index = written(index, "shingle_join")
    low, high = F.min(apart).alias("least"), F.max(apart).alias("most")
    buckets = index.groupBy(*bucket).agg(low, high, F.bit_xor(F.xxhash64(*member)).alias("members"), F.count("*").alias("size")).where("least < most")
    one = buckets.groupBy("members", "size", "least", "most").agg(F.min(F.struct(*bucket)).alias("one"), F.count("*").alias("alike"))
    return written(index.join(one.select("one.*", "alike"), bucket), "shingle_join")


def met_in_buckets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that share a bucket (``token``, ``part``) and can be alike by their parities.

    The sets of a bucket are compared where they are, so that only such pairs
    leave the task.  A bucket of very many sets is dealt to several tasks, each
    with two slices of it.
    """
    slices_of = F.ceil(F.col("count") / BUCKET_SETS).cast("int")
    large = index.groupBy("token", "part").count().where(F.col("count") > BUCKET_SETS).select("token", "part", slices_of.alias("slices"))
    own_slice = F.pmod(F.xxhash64("key"), F.col("slices")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.struct(F.least(i, F.col("slice")).alias("low"), F.greatest(i, F.col("slice")).alias("high")))
    split = index.join(large, ["token", "part"], "left").na.fill(1, ["slices"]).withColumn("slice", own_slice).withColumn("cell", F.explode(others))
    rows = split.join(sets.select("key", "parity"), "key").select("token", "part", "cell.low", "cell.high", "slice", "key", "n", "component", "own", "alike", "parity")

    def compare(batch: pa.Table) -> pa.RecordBatch:
        bucket, low, high, slice_of, key, n, component, own = (batch[c].to_numpy() for c in ("bucket", "low", "high", "slice", "key", "n", "component", "own"))
        parity = batch["parity"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
        single, stands_for = batch["part"].to_numpy() == 0, batch["alike"].to_numpy()
        found, weights, first, distance = [np.zeros((0, 5), dtype=np.int64)], [np.zeros(0, dtype=np.int64)], np.arange(len(key)), 1
        while len(first):
            first = first[first + distance < len(key)]
            first = first[bucket[first] == bucket[first + distance]]
            i, j = first, first + distance
            # Two slices meet each other here; each slice by itself has a cell of its own.
            meet = (component[i] != component[j]) & (own[i] | own[j]) & ((low[i] == high[i]) | (slice_of[i] != slice_of[j]))
            meet &= (n[i] * percent <= n[j] * 100) & (n[j] * percent <= n[i] * 100)
            i, j = i[meet], j[meet]
            alike = np.bitwise_count(parity[i] ^ parity[j]).sum(axis=1, dtype=np.int64) * (100 + percent) <= (n[i] + n[j]) * (100 - percent)
            i, j = i[alike], j[alike]
            i, j = np.where(key[i] < key[j], i, j), np.where(key[i] < key[j], j, i)
            found.append(np.stack([key[i], key[j], n[i], n[j], single[i]], axis=1))
            weights.append(stands_for[i])
            distance += 1
        pairs, pair_of = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        times = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(times, pair_of, np.concatenate(weights))
        columns = [*pairs.T, times]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["a", "b", "n_a", "n_b", "single", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            ids = np.stack([held[c].to_numpy() for c in ("token", "part", "low", "high")])
            starts = np.append(True, (ids[:, 1:] != ids[:, :-1]).any(axis=0))
            last = int(np.flatnonzero(starts)[-1])
            # The last bucket may go on in the next batch.
            if last:
                yield compare(held.slice(0, last).append_column("bucket", pa.array(np.cumsum(starts)[:last])))
                held = held.slice(last)
        if held is not None and len(held):
            yield compare(held.append_column("bucket", pa.array(np.zeros(len(held), dtype=np.int64))))

    place = ["token", "part", "low", "high"]
    met = rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "a long, b long, n_a long, n_b long, single long, times long")
    rare, least = F.col("single") * F.col("times"), F.least(_must_share(F.col("n_a"), percent), _must_share(F.col("n_b"), percent))
    pairs = met.groupBy("a", "b", "n_a", "n_b").agg(F.sum(rare).alias("rare"), F.min("single").alias("single"))
    # Alike sets share enough tokens that all but one are rare, or two are frequent, or the only one is.
    return pairs.where((F.col("single") == 0) | (F.col("rare") >= least - 1)).select("a", "b")


def nearest_in_buckets(index: DataFrame, percent: int) -> DataFrame:
    """For each set of ``index`` (``token``, ``key``, ``n``, ``component``, ``parity``) the nearest of another group, if one can be alike.

    At most one pair leaves the task per row, however many sets share a bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, key, n, component = (batch.column(c).to_numpy() for c in ("token", "key", "n", "component"))
            parity = batch.column("parity").flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_WORDS)
            least, nearest = np.full(len(key), NEAR_BITS + 1), np.full(len(key), -1)
            first = np.arange(len(key))
            for distance in range(1, NEAR_SETS + 1):
                first = first[first + distance < len(key)]
                first = first[token[first] == token[first + distance]]
                if not len(first):
                    break
                i, j = first, first + distance
                meet = (component[i] != component[j]) & (n[i] * percent <= n[j] * 100) & (n[j] * percent <= n[i] * 100)
                i, j = i[meet], j[meet]
                apart = np.bitwise_count(parity[i] ^ parity[j]).sum(axis=1, dtype=np.int64)
                alike = apart * (100 + percent) <= (n[i] + n[j]) * (100 - percent)
                for one, other in ((i, j), (j, i)):
                    nearer = alike & (apart < least[one])
                    least[one[nearer]], nearest[one[nearer]] = apart[nearer], other[nearer]
            found = np.flatnonzero(nearest >= 0)
            pairs = np.unique(np.sort(np.stack([key[found], key[nearest[found]]], axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in pairs.T], ["a", "b"])

    rows = index.select("token", "key", "n", "component", "parity").repartition("token").sortWithinPartitions("token", F.xxhash64("key", "token"))
    return rows.mapInArrow(run, "a long, b long").distinct()


def _placed(hits: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add each set's ``component`` so far; its own key where nothing links it."""
    if groups is None:
        return hits.withColumn("component", F.col("key"))
    return hits.join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))


def parities(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``PARITY_WORDS`` numbers per set: tokens fall to a bit by hash and flip it."""
    hashes = mix(codes ^ np.uint64(5))
    found = np.zeros((len(bounds) - 1) * PARITY_WORDS, dtype=np.uint64)
    word = np.repeat(np.arange(len(bounds) - 1) * PARITY_WORDS, np.diff(bounds)) + (hashes >> np.uint64(32)).astype(np.int64) % PARITY_WORDS
    np.bitwise_xor.at(found, word, np.uint64(1) << (hashes & np.uint64(63)))
    return found.view(np.int64)


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Whole sets (``key``, ``codes``), and what tells most of them apart, of the documents that ``ids`` (``doc_id``, ``key``) names."""
    texts = docs.select("doc_id", "text").join(broadcast_if_few(ids), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, bounds = shingle_sets(batch.column("text"), width)
            sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(codes.view(np.int64)))
            places = pa.array(np.arange(len(bounds), dtype=np.int32) * PARITY_WORDS)
            parity = pa.ListArray.from_arrays(places, pa.array(parities(codes, bounds)))
            columns = [batch.column("key"), pa.array(np.diff(bounds).astype(np.int32)), sets, parity]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "codes", "parity"])

    return texts.mapInArrow(run, "key long, size int, codes array<long>, parity array<long>")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by alike sets of ``width``-word shingles.

    ``docs`` has unique ``doc_id``, and ``text``; letters A-Z count as a-z.  Two
    documents are linked when their sets have a Jaccard similarity of at least
    ``percent`` / 100.  A text of fewer words has one shingle, all of them; a
    null or blank one has none and is linked with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.
    """
    docs = docs.select("doc_id", "text")
    indexed = written(prefixes(docs, width, percent, token_counts(docs, width)), "shingle_join")
    # Dealt by token once: the window and the removal of repeats need no further shuffle.
    tokens = indexed.select("key", F.col("n").cast("int").alias("n"), F.explode("prefix").alias("token")).repartition("token")
    # Tokens of more than one set lead to candidates; equal sets have one key.
    same = Window.partitionBy("token")
    common = tokens.withColumn("low", F.min("key").over(same)).withColumn("high", F.max("key").over(same)).where("low < high")
    hits = written(common.select("key", "n", "token").distinct(), "shingle_join")
    enough = hits.groupBy("key").agg(F.count("*").alias("hits"), F.first("n").alias("size")).where(F.col("hits") >= _must_share(F.col("size"), percent)).select("key")
    hits = telling_buckets(hits.join(enough, "key"), ["token"], "key", "key")
    ids = indexed.where(F.size("prefix") > 0).join(hits.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    sets = written(_sets_of(docs, written(ids, "shingle_join"), width), "shingle_join")

    # Near copies have most tokens in common, so the same few of them come first in a random order.
    orders = [F.min_by("token", F.xxhash64("token", F.lit(i))) for i in range(NEAR_ROUNDS * NEAR_BUCKETS)]
    marked = written(hits.groupBy("key", "n").agg(F.array(*orders).alias("tokens")).join(sets.select("key", "parity"), "key"), "shingle_join")
    links = groups = None
    for turn in range(NEAR_ROUNDS):
        buckets = F.array_distinct(F.slice("tokens", 1 + turn * NEAR_BUCKETS, NEAR_BUCKETS))
        near = nearest_in_buckets(_placed(marked, groups).withColumn("token", F.explode(buckets)), percent)
        found = verified(near, sets, percent)
        links = written(links.union(found) if links else found, "shingle_join")
        groups = connected_components(links)

    # What is still apart although it shares tokens: compare across groups.
    placed = _placed(hits, groups)
    spread = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.approx_count_distinct("component", 0.2).alias("groups")).where("low < high")
    placed = written(placed.join(spread.select("token", "groups"), "token"), "shingle_join")
    rare = placed.where(F.col("groups") <= RARE_GROUPS).select("key", "n", "component", "token", F.lit(0).alias("part"), F.lit(True).alias("own"), "alike")
    crowded = placed.where(F.col("groups") > RARE_GROUPS).groupBy("key", "n", "component").agg(F.collect_list("token").alias("common"), F.sum("alike").alias("frequent"))
    crowded = written(crowded.where(F.col("frequent") >= F.least(F.lit(2), _must_share(F.col("n"), percent))), "shingle_join")
    combined = telling_buckets(combinations(crowded.join(needed_sets(sets, crowded, "codes"), "key"), percent), ["token", "part"], "component", "key", "own")
    more = written(verified(met_in_buckets(rare.unionByName(combined), sets, percent), sets, percent), "shingle_join")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = indexed.select("doc_id", "n", "key").join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    first = named.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return named.join(first, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def run_linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 % or more."""
    return link_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
