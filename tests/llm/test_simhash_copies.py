"""SimHash groups against fingerprints and pairs worked out one by one."""

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aquasentry.llm.components import connected_components
from aquasentry.llm.simhash_copies import link_copies, near_fingerprints


def components(prints):
    """The smallest key reachable by pairs at most three bits apart, for each key."""
    group = {k: k for k in prints}
    keys = sorted(prints)
    for a in keys:
        for b in keys:
            if b < a and (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_fingerprints_three_bits_apart_are_linked_and_no_others(spark):
    rng = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for distance in [1, 2, 3, 4] * 25:
        start = rng.getrandbits(64)
        prints |= {start, start ^ sum(1 << i for i in rng.sample(range(64), distance))}
    for _ in range(60):  # a dense cluster
        prints.add(sum(1 << i for i in rng.sample(range(12), 4)))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(k,) for k in signed], "fingerprint long")
    links = near_fingerprints(table)
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in signed} == components(signed)


def test_documents_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["Ab", "cd", "é", "日本", "x1", "..."]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one  two\x0b", "a b c", "x " * 70000]
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(1, 300))
        texts += [" ".join(text), " ".join([*text, "more"])]
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")

    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i * 3: fingerprint(t) for i, t in enumerate(texts)}
    groups = components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in link_copies(docs).collect()}
    assert got == {k: (f"{p:016x}", groups[k]) for k, p in prints.items()}
    assert len(set(groups.values())) < len(texts) - 10
    assert link_copies(docs.where(F.lit(False))).count() == 0
