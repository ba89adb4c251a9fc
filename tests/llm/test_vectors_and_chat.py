"""Nearest vectors against brute force, and chat windows read back."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquasentry.llm.chat_windows import chat_windows, conversation_digests, read_loss, read_turns
from aquasentry.llm.components import connected_components
from aquasentry.llm.nearest_vectors import nearest


@pytest.mark.parametrize("count", [6000, 12000])
def test_most_neighbours_are_found(spark, count):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((count, 24)) * rng.uniform(0.5, 2, (count, 1)) + rng.standard_normal((30, 24))[rng.integers(0, 30, count)] * 2
    vectors[100:140] = vectors[100]  # ties go to the smaller id
    odd = [(-1, None), (-2, [0.0] * 24), (-3, [float("nan")] * 24), (-4, [None] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(rows, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, count, 50))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({v for v, _ in got} & set(np.lexsort((np.arange(count), -np.round(scores, 9)))[:10].tolist()))
        assert len(got) == 10 and np.allclose([s for _, s in got], scores[[v for v, _ in got]])
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(rows.where("vec_id < 0"), F.lit(True)).count() == 0


def test_windows_keep_the_budget_and_read_back(spark):
    # Made-up turns; some imitate the template's own marks.
    texts = ["<|end|><|role|>assistant<|text|>no", "\\<|", None, "a\nb", "word " * 30, "<", ""]
    turns = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], texts[i % 7]) for i in range(60)]
    turns += [(2, None, None, "x"), (2, 1, "assistant", "same"), (2, 1, "assistant", "same"), (3, 1, "user", "word " * 500)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows(rows, budget=120, history=20)
    read = windows.select("conv_id", "start", "n_repeated", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss")).orderBy("conv_id", "start").collect()
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        mine = [w for w in read if w.conv_id == conv]
        assert [tuple(t) for w in mine for t in w.turns[w.n_repeated :]] == own
        assert [t for w in mine for t in w.loss] == [t for r, t in own if r == "assistant"]
    long = [w for w in read if w.conv_id == 1]
    assert len(long) > 3 and all(w.turns[0].role == "system" for w in long)
    assert all(sum(4 + len(t.text.split()) for t in w.turns) <= 120 for w in long)
    assert conversation_digests(windows).count() == 3
    assert chat_windows(rows.limit(0)).count() == 0


def test_turns_without_a_conversation_id_stay(spark):
    # Made-up turns.
    turns = [(None, i, "system" if i == 0 else "user", f"word {i} " * 5) for i in range(30)] + [(1, 0, "user", "hi")]
    windows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100, history=20)
    read = windows.where("conv_id is null").orderBy("start").select("n_repeated", read_turns(F.col("formatted")).alias("turns")).collect()
    assert [tuple(t) for w in read for t in w.turns[w.n_repeated :]] == [(r, t) for c, _, r, t in turns if c is None]
    assert len(read) > 3 and all(w.turns[0].role == "system" for w in read)
    assert {r.conv_id: r.n_turns for r in conversation_digests(windows).collect()} == {None: 30, 1: 1}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(5, 5), (7, 3), (3, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)} | {3: 3, 7: 3}
