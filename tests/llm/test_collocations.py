"""Collocations against a brute-force version on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tripflow import session
from tripflow.llm import collocations


def brute_force(rows, longest, least, best):
    texts, out = defaultdict(list), []
    for text, lang in rows:
        texts["und" if lang is None else lang].append(text or "")
    for lang, group in texts.items():
        count, n = Counter(), 0
        for text in group:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                count.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {
            q[i : i + k] for q, a in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= 50 * count[q[i : i + k]]
        }
        found = []
        for p in candidates.keys() - inside:
            a = count[p]
            score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["new", "York", "city", "of", "the", "été", "木", "a b", "HALL", "x"]
    text = lambda: "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "en", "de", None, ""])) for _ in range(150)]
    return rows + [(None, "en"), ("", "en"), ("...", None), ("new york city " * 700, "en"), ("only", "fr")] + [("of the new york city hall", "en")] * 60


@pytest.mark.parametrize(("longest", "stripe"), [(2, 100_000), (3, 40), (4, 40)])
def test_collocations(spark, monkeypatch, rows, longest, stripe):
    """With a low limit most stripes are cut into parts, which changes nothing."""
    monkeypatch.setattr(collocations, "STRIPE", stripe)
    docs = session.prepare(spark).createDataFrame([(*r, 1, "y") for r in rows], "text string, lang string, n int, word string").repartition(4)
    got = sorted(map(tuple, collocations.collocations(docs, longest=longest, least=4, best=25).collect()))
    assert got == brute_force(rows, longest, 4, 25)


def test_an_empty_table_gives_no_phrases(spark):
    docs = session.prepare(spark).createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).collect() == []
