"""Document operators against brute-force versions on made-up rows.

The texts are invented for the tests; odd ones (NULL, empty, repeated, very
long, not Latin) are among them."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import backoff_model, benchmark_overlap, byte_pairs, near_duplicates, quality_network, quality_rules, repeats

SCHEMA = "doc_id long, text string, kept string, n_words int"


def sentences(rng, n):
    return " ".join(rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan willow yew été 木".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentences(rng, rng.choice([5, 60, 200])) for _ in range(25)]
    near = [t.replace(t.split()[len(t.split()) // 2], "changed", 1) for t in base[:12]]
    shared = sentences(rng, 70)
    spliced = [sentences(rng, 30) + shared + sentences(rng, 30) for _ in range(4)]
    odd = [None, "", " \n\t", "one", "one two", "A a a a a a a a " * 60, "x" * 5000, sentences(rng, 9000), "<|endoftext|> it's  two\n\n"]
    return base + near + spliced + odd + base[:3] + [None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns that clash with what operators return."""
    session.prepare(spark)
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return session.prepare(spark).createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, empty, width):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, shingle_words=width).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("budget", [near_duplicates.COMPARED, 2])
def test_near_duplicates_of_a_large_group(spark, monkeypatch, budget):
    """A chain of texts that each differ a little from the last, in groups of several blocks."""
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 3000)
    monkeypatch.setattr(near_duplicates, "COMPARED", budget)
    rng, rows = random.Random(8), []
    for group in range(3):
        text = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for i in range(150):
            rows.append((1000 * group + i, " ".join(text)))
            text[rng.randrange(60)] = f"n{i}"
    rows.append((9000, "alone " + sentences(rng, 40)))
    docs = session.prepare(spark).createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, shingle_words=1).collect()}
    assert got == {i: i if i == 9000 else i // 1000 * 1000 for i, _ in rows}


def test_tree_recall_at_the_threshold():
    assert near_duplicates.recall_of(0.8, levels=3) > 0.9999
    assert near_duplicates.recall_of(0.8) > 0.97 and near_duplicates.recall_of(0.9) > 0.999


def test_rows_leave_a_node_once_they_have_met_all_others():
    rng = np.random.default_rng(1)
    copies = rng.integers(0, 255, (1, near_duplicates.SKETCH), np.uint8).repeat(300, 0)
    copies[np.arange(300), rng.integers(0, near_duplicates.SKETCH, 300)] += 1
    others = rng.integers(0, 255, (30, near_duplicates.SKETCH), np.uint8)
    label, met = near_duplicates.search_node(np.concatenate([others[:10], copies, others[10:]]), 40)
    assert met.all() and (label[10:310] == 10).all() and (np.delete(label, slice(10, 310)) == np.r_[0:10, 310:330]).all()
    unlike = rng.integers(0, 255, (2000, near_duplicates.SKETCH), np.uint8)
    label, met = near_duplicates.search_node(unlike, 40)
    assert (label == np.arange(2000)).all() and 0 < met.sum() < 2000


def test_nodes_too_large_to_search_branch_and_then_link(spark):
    import pyarrow as pa

    rng = np.random.default_rng(1)
    sketch = rng.integers(0, 255, (1, near_duplicates.SKETCH), np.uint8).repeat(100, 0)
    rows = pa.RecordBatch.from_arrays([pa.array([7] * 100), pa.array(range(100)), near_duplicates._binary(sketch)], names=["node", "id", "sketch"])
    split = [rows.slice(i, 30) for i in range(0, 100, 30)]
    on = [r for b in near_duplicates._visit_nodes(iter(split), 40, 24, False, searched=24) for r in b.to_pylist()]
    assert sorted(r["a"] for r in on) == list(range(100)) and all(r["b"] is None for r in on)
    linked = {(r["a"], r["b"]) for b in near_duplicates._visit_nodes(iter(split), 40, 24, True, searched=24) for r in b.to_pylist()}
    assert linked == {(i, i + 1) for i in range(99)}


@pytest.mark.parametrize("frequent", [2, repeats.FREQUENT])
def test_repeated_passages(docs, texts, empty, frequent):
    raw, seen, length = [(t or "").encode() for t in texts], Counter(), 200
    for b in raw:
        seen.update(b[i : i + length] for i in range(len(b) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, frequent=frequent).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), int(gone.sum()), runs, kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_interval_expansion_finds_repeated_starts():
    rng = np.random.default_rng(0)
    for _ in range(200):
        length = int(rng.integers(2, 7))
        cuts = [bytes(rng.integers(97, 99, int(rng.integers(length, 14))).astype(np.uint8)) for _ in range(int(rng.integers(1, 8)))]
        starts = np.array([int(rng.integers(1, len(c) - length + 2)) for c in cuts])
        times, seen = rng.integers(1, 3, len(cuts)), Counter()
        for c, s, n in zip(cuts, starts, times):
            for i in range(s):
                seen[c[i : i + length]] += int(n)
        want = [seen[c[i : i + length]] > 1 for c, s in zip(cuts, starts) for i in range(s)]
        assert repeats.repeated_starts(cuts, starts, times, length).tolist() == want


def test_frequent_anchors_are_dealt_out_without_losing_starts():
    start, distance, count = np.array([10, 300]), np.array([170, 20]), np.array([90, 21])
    for frequency in (2, 10_000, 10**9):
        row, s, _, n, part, core, _ = repeats._split(start, distance, count, np.full(2, frequency), 200)
        got = sorted((int(r), p) for r, a, b in zip(row, s, n) for p in range(a, a + b))
        assert got == [(r, p) for r in range(2) for p in range(start[r], start[r] + count[r])]
        assert ((core[0] >= s + n - 1) & (core[1] <= s + 200)).all()


def test_benchmark_overlap(spark, docs, texts, empty):
    find = regex.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = [(1, texts[0]), (2, texts[30]), (10, "one two"), (3, None), (4, "--"), (2, texts[1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap.overlap_report(docs, table).collect()}
    for i, t in enumerate(texts):
        w, hit, found = find((t or "").encode().lower()), set(), set()
        for item, text in items:
            v = find((text or "").encode().lower())
            n = min(10, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if v else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    found.add(item)
                    hit |= set(range(k, k + n))
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(w), len(hit), found)
    assert benchmark_overlap.overlap_report(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_overlap.overlap_report(empty, table).count() == 0


def test_overlap_index_can_be_read_a_few_segments_at_a_time(spark):
    # Made-up texts of 120,000 hexadecimal words each.
    word = lambda n: F.lower(F.hex(F.xxhash64(n, "doc_id")))
    docs = spark.range(20).select(F.col("id").alias("doc_id")).coalesce(1).withColumn("text", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(120_000)), word), " "))
    index = benchmark_overlap.build_index(docs)
    (path,) = index.inputFiles()
    file = pq.ParquetFile(path.removeprefix("file:")).metadata
    largest = max(file.row_group(i).total_byte_size for i in range(file.num_row_groups))
    assert file.num_rows > 5 and largest < 24 << 20


def test_edited_benchmark_text_is_found_by_proximity(spark):
    session.prepare(spark)
    item = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10"
    docs = spark.createDataFrame([(1, "z z " + item.replace("e5", "new word") + " z"), (2, "a1 b2 z z z")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = lambda **k: [r.doc_id for r in benchmark_overlap.overlap_report(docs, items, **k).where("n_hit > 0").collect()]
    assert found() == [] and found(misses=1, slack=1) == [1]


def test_byte_pairs_match_the_public_library(docs, texts, empty):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    for i, t in enumerate(texts):
        assert got[i].token_ids == library.encode_ordinary(t or "") and bytes(got[i].decoded) == (t or "").encode()
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_text_stats(docs, texts):
    got = {r.doc_id: r for r in quality_rules.text_stats(docs).collect()}
    for i, t in enumerate(texts):
        w = (t or "").encode().split()
        seen, inside = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if seen[tuple(w[k : k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        lines = [x for x in (t or "").split("\n") if x.split()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(len(x.decode()) for x in w), len(inside))
        assert (got[i].n_dup_lines, got[i].n_distinct_words) == (len(lines) - len(set(lines)), len(set(w)))


def test_rules_cover_the_bad_rows_and_spare_the_good():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3))
    bad = (x[:, 0] > 0.8) & (x[:, 1] < 0.5) | (x[:, 2] < 0.05)
    rules = quality_rules.learn(x, bad, ["a", "b", "c"])
    hit = np.zeros(len(x), bool)
    for rule in rules:
        hit |= quality_rules._covers([("abc".index(n), s, c) for n, s, c in rule.terms], x)
    assert (hit & bad).sum() > 0.9 * bad.sum() and (hit & ~bad).sum() < 0.02 * (~bad).sum()
    assert quality_rules.learn(x, np.zeros(3000, bool), ["a", "b", "c"]) == []


def katz(texts, order):
    """Word counts, and probability by history and word, of a backoff model held in dictionaries."""
    rows = [[*["<start>"] * (order - 1), *words(t), None] for t in texts]
    runs = [Counter(tuple(r[i - k : i + 1]) for r in rows for i in range(order - 1, len(r))) for k in range(order)]
    factors = [backoff_model.discounts(Counter(c.values())) for c in runs]
    cut = lambda c, factor: c * factor[c] if c < len(factor) else c
    count = Counter({w: c for (w,), c in runs[0].items()})
    n = sum(count.values())
    unknown = 1 - sum(cut(c, factors[0]) for c in count.values()) / (n + 1)
    after = defaultdict(dict)
    for longer in runs[1:]:
        for (*h, w), c in longer.items():
            after[tuple(h)][w] = c

    @cache
    def weight(h):
        total = sum(after[h].values()) + 1
        return (1 - sum(cut(c, factors[len(h)]) for c in after[h].values()) / total) / (1 - sum(probability(h[1:], w) for w in after[h]))

    @cache
    def probability(h, w):
        if not h:
            return cut(count[w], factors[0]) / (n + 1) if w in count else unknown
        if h not in after:
            return probability(h[1:], w)
        return cut(after[h][w], factors[len(h)]) / (sum(after[h].values()) + 1) if w in after[h] else weight(h) * probability(h[1:], w)

    return count, probability


@pytest.mark.parametrize(("share", "order"), [(1e-6, 2), (0.002, 2), (2.0, 2), (1e-6, 3), (0.002, 3), (2.0, 3), (0.002, 4)])
def test_backoff_scores_equal_those_of_a_model_in_dictionaries(spark, docs, texts, share, order):
    """Whichever terms are sent to the tasks: all, some or none."""
    learned = [t for i, t in enumerate(texts) if i % 3]
    count, probability = katz(learned, order)
    start, some = ("<start>",) * (order - 1), (words(texts[1]) * order)[: order - 1]
    for history in (start, tuple(some), ("a",) * (order - 1), ("never seen",) * (order - 1)):
        assert sum(probability(history, w) for w in [*count, "never seen"]) == pytest.approx(1)
    model = backoff_model.train(docs.where("doc_id % 3 != 0").select("text"), share, order)
    n, v = sum(count.values()), len(count)
    assert (model.tokens, model.kinds) == (n, v)
    got = {r.doc_id: r for r in backoff_model.score(docs, model).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = [*words(t), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(w), sum(x in count for x in w))
        assert got[i].base_score == pytest.approx(sum(np.log10((count[x] + 1) / (n + v + 1)) for x in w))
        padded = [*start, *w]
        assert got[i].score == pytest.approx(sum(np.log10(probability(tuple(padded[k : k + order - 1]), x)) for k, x in enumerate(w)))


def test_backoff_model_uses_more_than_one_word_of_history_by_default(spark):
    """What follows ``b`` depends on the word before it."""
    session.prepare(spark)
    texts = spark.createDataFrame([("a b c",), ("x b y",)] * 20, "text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b y")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in backoff_model.score(asked, backoff_model.train(texts)).collect()}
    assert got[1] > got[2] + 1


@pytest.mark.parametrize("order", [3, 4])
def test_backoff_scores_do_not_depend_on_how_a_frequent_word_is_dealt(spark, order):
    """With one task or several for the word, and with its texts read once or twice."""
    session.prepare(spark)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", *"abcdefghij"], [12, *[1] * 10], k=60)) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    learned = F.col("doc_id") % 3 != 0
    models = [backoff_model.train(docs.where(learned).select("text"), order=order, tasks=n) for n in (1, 24)]
    one, several, once = [{r.doc_id: r.score for r in backoff_model.score(docs, m, learned=which).collect()} for m, which in ((models[0], None), (models[1], None), (models[1], learned))]
    assert len(one) == len(texts) and one == pytest.approx(several) and one == pytest.approx(once)


def test_backoff_model_keeps_less_than_its_texts(spark):
    session.prepare(spark)
    rng = random.Random(5)
    texts = [" ".join(f"word{rng.randrange(2000)}" for _ in range(200)) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    kept = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = kept()
    assert backoff_model.score(docs, backoff_model.train(docs.select("text"))).count() == len(texts)
    assert kept() - before < sum(map(len, texts))


def test_untrained_backoff_model_knows_no_token(docs, empty):
    rows = backoff_model.score(docs, backoff_model.train(empty.select("text"))).collect()
    assert rows and all(r.n_known == 0 and np.isfinite(r.score) for r in rows)


def test_network_tells_held_out_junk_from_prose(spark):
    session.prepare(spark)
    rng = random.Random(9)
    rows = [(i, sentences(rng, 80) if i % 2 else (rng.choice("abcdef") + "! ") * 80, i % 2) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    features = quality_network.pooled(docs, quality_network.word_vectors(docs.select("text")))
    network = quality_network.fit(features.where("doc_id < 300"), docs.select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in quality_network.scored(features, network).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(q) for i, _, q in rows[300:]]) > 0.95 and 0 <= got[900] <= 1
    unlabelled = quality_network.fit(features, docs.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality_network.scored(features, unlabelled).collect()} == {0.5}
