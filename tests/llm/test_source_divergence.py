"""The divergence report against whole-number arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from aquasentry.llm.source_divergence import shares, source_divergence

SCHEMA = "lang string, source string, text string, value string"


def report(rows, most):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= 3]
        sources = {s: c for (at, s), c in uses.items() if at == lang}

        def frequencies(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        p = {s: frequencies(c) for s, c in sources.items()}
        q = frequencies(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][w] - q[w]) ** 2 // q[w]), w.encode()) for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                found += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


def test_report_equals_plain_arithmetic(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdeéЖ" for b in ("", "x", "yy", "Z", "ß")]
    rows = [(None, None, None, "x"), ("", "s", "one-two THREE", "x"), ("xx", "only", "1 2 3", "x"), ("xx", "other", None, "x")]
    for _ in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "é"])
        text = " ".join(rng.choices(words[: rng.randint(1, len(words))], k=rng.randint(0, 12)))
        rows.append((lang, source, text, "x"))
    rows += rows[-5:]
    docs = spark.createDataFrame(rows, SCHEMA)
    for most in (200, 7):
        assert sorted(tuple(r) for r in source_divergence(docs, most).collect()) == report(rows, most)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts():
    counts, totals = np.array([0, 3 * 10**12, 7 * 10**14]), np.array([9, 10**13 + 7, 8 * 10**14 + 1])
    assert shares(counts, totals).tolist() == [1 + 10**9 * (c + 1) // t for c, t in zip(counts.tolist(), totals.tolist())]
