"""The manifest against a tree built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from aquasentry.llm.merkle_manifest import folded, manifest, proof_digest, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and what stands beside each leaf's way up."""
    beside, below = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    beside[leaf] += "".join(leaves[i] for i in run if i != node)
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], beside


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 17, "": 1, "a": 300, "é": 16, "Z": 33, "日": 273}
    rows = [(i * 7 % 1009, source, f"text {i}") for source, n in sizes.items() for i in range(n)]
    rows += [(5, "twice", "same"), (5, "twice", "same"), (None, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = docs.select("doc_id", "source", row_digest("doc_id", "text").alias("leaf"), F.lit(1).alias("also"))
    got = manifest(leaves, carry=("also",)).withColumn("again", folded(F.col("leaf"), F.col("path"))).withColumn("other", folded(F.sha2(F.lit("x"), 256), F.col("path")))
    found = defaultdict(list)
    for r in got.withColumn("proof", proof_digest(F.col("path"))).collect():
        found[r.source].append(r)

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    wanted = defaultdict(list)
    for doc_id, source, text in rows:
        wanted[source].append((doc_id is not None, doc_id or 0, digest(field(doc_id) + field(text))))
    names = sorted(wanted, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(wanted[name])]) for name in names}
    root, beside = tree([trees[name][0] for name in names])
    for name, above in zip(names, beside):
        subroot, below = trees[name]
        want = sorted((leaf, subroot, root, digest(proof + above)) for (*_, leaf), proof in zip(sorted(wanted[name]), below))
        assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found[name]) == want
        assert all(r.again == root and r.other != root and r.also == 1 for r in found[name])


def test_a_single_row_is_its_own_root_and_no_rows_have_none(spark):
    leaves = spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")
    (row,) = manifest(leaves).collect()
    assert (row.root, row.subroot, row.path) == ("ab", "ab", [])
    assert manifest(leaves.limit(0)).count() == 0
