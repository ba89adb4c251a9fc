"""Text operators against the library they must agree with, brute force, or held-out rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from aquasentry.llm import language_id, language_model, repeated_passages, sentencepiece_bpe, shingle_join, source_mix, word_piece_counts
from aquasentry.llm.fingerprints import fingerprints, likeness, match, with_fingerprints

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioustrnlé", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(60)
    found = [None, "", " \t\n", "!!! 123", "one", "One", "a b c", "a  B\tc", "x " * 300, "x " * 80, "日本 ① ▁ <s>  \x00é🙂", prose(5000)]
    for i in range(40):
        base = prose(rng.randint(5, 200))
        found += [base, base.upper() if i % 5 == 0 else base]
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        found += [" ".join(words), f"{prose(rng.randint(0, 40))} {passage}\n\n{prose(rng.randint(0, 40))} "]
    # Small sets and their next larger ones, by width 4 at 85 % and width 5 at 80 %.
    for n in (8, 9):
        base = prose(n)
        found += [base, f"{base} more", f"before {base}"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "kept" ) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_encoding_equals_the_library_and_decodes(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    coded = sentencepiece_bpe.decode(sentencepiece_bpe.encode(docs, MODEL), MODEL)
    assert coded.columns[:5] == docs.columns
    for row in coded.collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, model.decode(ids))


def test_piece_counts_equal_greedy_matching(docs, texts):
    initial, continuing = ("ab", "a", "x", "one", "s", "t"), ("b", "bc", "e", "a", "tr", "r", "n")

    def greedy(word):
        at = n = 0
        while at < len(word):
            size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in (continuing if at else initial)), None)
            if size is None:
                return None
            at, n = at + size, n + 1
        return n

    for row in word_piece_counts.count_pieces(docs, initial, continuing).collect():
        counts = [greedy(w) for w in split(texts[row.doc_id])]
        unknown = counts.count(None)
        assert (row.n_words, row.n_unknown, row.n_tokens) == (len(counts), unknown, sum(c or 0 for c in counts) + unknown)


def test_words_may_start_with_the_bare_space_mark():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)}
    counter = word_piece_counts.PieceCounter(*word_piece_counts.read_pieces(MODEL))
    for word in ("7", "2024", "3.14", "électricité", "ñandú", "Übung", "机器学习需要大量的数据", "東京都", "hello", "(word)"):
        left, n = "▁" + word, 0
        while left:
            size = next(k for k in range(len(left), 0, -1) if left[:k] in pieces)
            left, n = left[size:], n + 1
        assert counter.count(word) == n, word
    assert counter.count("2024") == 5 and counter.count("7\x00") == word_piece_counts.UNKNOWN


def test_mix_takes_each_source_up_to_its_target(spark, docs, texts):
    sized = docs.select("doc_id", source_mix.source_key(F.col("source")).alias("source_key"), source_mix.word_count(F.col("text")).alias("size"))
    targets = source_mix.targets(source_mix.cyclic_weights(source_mix.source_sizes(sized), (5, 2, 1)), 1.5, 2.0)
    goals = {r.source_key: r for r in targets.collect()}
    assert list(sorted(goals)) == ["ss0", "ss1", "ss2", "t"]
    assert [goals[k].weight for k in sorted(goals)] == [5, 2, 1, 5]
    assert sum(r.target for r in goals.values()) == pytest.approx(1.5 * sum(len(split(t)) for t in texts.values()))
    taken = Counter()
    for row in source_mix.plan_mix(sized, targets).collect():
        assert row.size == len(split(texts[row.doc_id])) and 0 <= row.taken <= 2 * row.size
        taken[row.source_key] += row.taken
    assert all(abs(taken[k] - goals[k].target) <= 0.5 for k in goals)
    words = source_mix.mix(docs).select(F.sum(source_mix.word_count(F.col("text")))).first()[0]
    assert words == sum(taken.values())
    assert source_mix.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(docs, texts, width, percent):
    sets = {}
    for k, t in texts.items():
        w = split(lower(t))
        sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
                elif group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs, width, percent).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_a_word_in_many_groups_links_texts_that_share_no_other(spark):
    rows = [(0, "x")] + [(i, f"x y{i}") for i in range(1, 60)] + [(60, "z"), (61, "y1 z w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs, width=1, percent=50).collect()}
    assert found == {i: 0 for i in range(60)} | {60: 60, 61: 61}


def test_texts_of_one_template_meet_in_few_buckets(spark, monkeypatch):
    shared = " ".join(f"form{i}" for i in range(80))
    rows = [(i, shared + "".join(f" own{i}x{j}" for j in range(20))) for i in range(60)]
    rows.append((60, rows[7][1].replace("own7x3", "changed")))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compare, met = shingle_join.met_in_buckets, []

    def counted(index, *rest):
        met.append(index.count())
        return compare(index, *rest)

    monkeypatch.setattr(shingle_join, "met_in_buckets", counted)
    expected = {i: i for i in range(60)} | {60: 7}
    assert {r.doc_id: r.component_id for r in shingle_join.link_documents(docs, width=1, percent=80).collect()} == expected
    assert met[0] <= 2 * len(rows)
    # The same by combinations of tokens, and without the leaders that link most near copies before.
    monkeypatch.setattr(shingle_join, "RARE_GROUPS", 16)
    monkeypatch.setattr(shingle_join, "NEAR_BITS", -1)
    assert {r.doc_id: r.component_id for r in shingle_join.link_documents(docs, width=1, percent=80).collect()} == expected


def test_a_large_group_of_near_copies_leaves_few_pairs(spark, monkeypatch):
    draw = random.Random(5)
    sets = []
    for i in range(250):
        changed = set(draw.sample(range(200), 12))
        sets.append({f"own{i}x{j}" if j in changed else f"form{j}" for j in range(200)})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    compare, pairs = shingle_join.met_in_buckets, []

    def counted(*args):
        found = compare(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(shingle_join, "met_in_buckets", counted)
    docs = spark.createDataFrame([(i, " ".join(sorted(words))) for i, words in enumerate(sets)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.link_documents(docs, width=1, percent=80).collect()} == dict(enumerate(group))
    assert pairs[0] <= len(sets)


def test_sets_that_are_not_needed_stay_where_they_are(spark, tmp_path):
    spark.range(2000).select(F.col("id").alias("key"), F.array("id").alias("codes")).write.parquet(f"{tmp_path}/sets")
    found = shingle_join.needed_sets(spark.read.parquet(f"{tmp_path}/sets"), spark.range(5, 8).select(F.col("id").alias("key")), "codes")
    assert sorted(tuple(r) for r in found.collect()) == [(i, [i]) for i in (5, 6, 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_whole_sets_go_out_only_for_combinations(spark, monkeypatch):
    # No word is in many groups here, so no set is indexed by combinations.
    docs = spark.createDataFrame([(i, f"a{i // 2} b{i // 2} c{i // 2} d{i // 2} e{i // 2} own{i}") for i in range(40)], "doc_id long, text string")
    combine, sizes = shingle_join.combinations, []

    def counted(sets, percent):
        plan = sets._jdf.queryExecution().optimizedPlan().toString()
        sizes.append((sets.count(), "LeftSemi" in plan))
        return combine(sets, percent)

    monkeypatch.setattr(shingle_join, "combinations", counted)
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs, width=1, percent=70).collect()}
    assert found == {i: i // 2 * 2 for i in range(40)}
    assert sizes == [(0, True)]


def test_repeated_windows_are_removed(docs, texts):
    seen, expected = set(), {}
    for k, t in sorted(texts.items()):
        w = split(t)
        gone, own = [False] * len(w), [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        for i, window in enumerate(own):
            if window in seen:
                gone[i : i + 50] = [True] * 50
        seen.update(own)
        expected[k] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    cleaned = repeated_passages.remove_repeats(docs)
    assert sorted(cleaned.columns) == sorted([*docs.columns, "n_removed"])
    for row in cleaned.collect():
        assert (row.n_words, row.n_removed, split(row.text)) == expected[row.doc_id]
        if not row.n_removed:
            assert row.text == texts[row.doc_id]
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(1)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(2))
    rows = spark.createDataFrame([(a, a), (a, a[:1200] + b[:600]), (a, b), (None, ""), ("é", "e")], "x string, y string")
    made = with_fingerprints(rows, {"x": "fx", "y": "fy"}).select(likeness(F.col("fx"), F.col("fy"))).collect()
    same, edited, other, empty, short = (r[0] for r in made)
    assert (same, empty, short) == (1.0, 1.0, 0.0) and 0.5 < edited < 0.8 and other < 0.05


def test_long_other_texts_are_not_alike_and_short_edits_are():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 9))) for _ in range(20000)]
    a, b = (" ".join(rng.choices(vocabulary, k=300_000)) for _ in range(2))
    short = "the pump stopped at noon"
    long = short + " and nobody noticed" * 20
    prints = fingerprints(pa.array([a, b, short, short[:16] + "ran fine", long, short[::-1]])).to_pylist()
    assert match(prints[0], prints[1]) < 0.01
    assert match(prints[2], prints[3]) > 0.4 and match(prints[2], prints[5]) < 0.1
    assert 0 <= match(prints[2], prints[4]) < 0.1
    assert len(fingerprints(pa.array([], pa.string()))) == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "en"), (-3, "12 !?", "fr")], docs.schema)
    held = language_id.fold(F.col("doc_id")) == 1
    found = language_id.identify(docs.union(odd), language_id.fit(docs.union(odd).where(~held)))
    assert found.where("doc_id < 0 and (lang_pred <> 'und' or score <> 0)").count() == 0
    right = found.where(held & (F.col("doc_id") >= 0)).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    nothing = language_id.fit(docs.limit(0))
    assert language_id.identify(docs.limit(5), nothing).where("lang_pred = 'und'").count() == 5


def test_model_beats_word_frequencies_which_are_exact(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = {r.doc_id: r for r in language_model.run_language_model_scores(spark, sf001).collect()}
    tokens = {r.doc_id: [*split(lower(r.text)), None] for r in docs.collect()}
    counts = Counter(t for k, v in tokens.items() if not rows[k].held_out for t in v)
    total = sum(counts.values())
    for k, v in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in v)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(v), sum(counts[t] > 0 for t in v), total)
        assert rows[k].base_score == pytest.approx(base)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.975 * sum(r.base_score for r in held)


def test_model_is_the_same_for_any_number_of_tasks(docs):
    docs = docs.select("doc_id", "text")
    vocabulary = language_model.count_words(docs).persist()
    corpus = language_model.describe(vocabulary)
    few, many = (language_model.train(docs.repartition(n), corpus) for n in (1, 40))
    assert np.allclose(few.weights, many.weights, atol=1e-3) and np.abs(few.weights).max() > 0.5
    # Without weights, the two choices and a word's share of its cell give the plain frequency of the word.
    classes, inside = few.place[:, :-1]
    both = few.share[0, classes] * few.share[1 + classes, inside]
    assert np.allclose(both, corpus.mass / corpus.mass.sum(), atol=1e-5)
    vocabulary.unpersist()


def test_expected_choices_equal_those_of_each_token():
    draw = np.random.default_rng(7)
    classes, rows = 5, 40
    place = np.stack([np.append(np.arange(25) // 5, 5), np.append(np.arange(25) % 5, 5)])
    share = draw.random((1 + classes, classes)).astype(np.float32)
    model = language_model.Model(np.zeros(0, np.uint64), place, share, rows, np.exp(draw.normal(size=(2 * rows, classes))).astype(np.float32))
    cells, first = draw.integers(0, 25, 3000) // draw.integers(1, 9, 3000), np.array([0, 0, 1, 900, 3000])
    found, expected = np.zeros((2, 2 * rows, classes))
    language_model._add_expected(found, model, cells, first)
    start, _, features = language_model._choices(model, cells, first)
    for row, own in zip(start, features.T):
        odds = share[row].astype(float) * model.weights[own].astype(float).prod(axis=0)
        np.add.at(expected, own, odds / odds.sum())
    assert np.allclose(found, expected, rtol=1e-4)


def test_sums_over_documents_do_not_grow_with_the_number_of_files(spark):
    docs = spark.range(200).select(F.lit("a b c").alias("text")).repartition(100)

    def add(sums, shared, cells, first):
        sums[0, 0] += len(first) - 1
        sums[0, 1] = 1

    sums = language_model._summed(docs, "text", np.zeros(0, np.uint64), (3, 2), None, add)
    assert sums[0, 0] == 200
    assert sums[0, 1] <= language_model.TASKS * spark.sparkContext.defaultParallelism


def test_model_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = language_model.count_words(none)
    corpus = language_model.describe(vocabulary)
    model = language_model.train(none, corpus)
    assert language_model.score(none, vocabulary, corpus, model).count() == 0
    row = language_model.score(spark.createDataFrame([(1, "never seen")], none.schema), vocabulary, corpus, model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, pytest.approx(0), pytest.approx(0))
