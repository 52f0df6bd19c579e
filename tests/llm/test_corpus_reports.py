"""Phrase mining, source divergence and exact search against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchbook.llm import divergence, inner_products, phrases


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain_phrases(rows, min_count, top):
    counts, words_in = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            words_in[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6)
                                if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        found, ranked = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, k = min((1000 * a * words_in[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words_in[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["a", "B", "ä", "the", "of", "x1", "日本"]
    gaps = [" ", " ", "  ", "\t", ". ", "\n", ", "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps)
                                                     for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "long " * 5000), ("en", None), ("en", ""), ("zz", "..."), ("yy", "one"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = phrases.mine_phrases(docs.repartition(5), min_count=4, top=40)
    assert sorted(map(tuple, got.collect())) == _plain_phrases(rows, 4, 40)
    assert phrases.mine_phrases(docs.where("false")).isEmpty()


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    rows = [("en", f"w{i % 7} w{i % 5} w{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(phrases, "MAX_FILTER_BITS", 64)
    assert sorted(map(tuple, phrases.mine_phrases(docs, 20).collect())) == _plain_phrases(rows, 20, 2000)


def _plain_audit(rows, min_docs, top):
    pattern = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
    docs = [(lang or "", source or "", re.findall(pattern, _lower(text))) for lang, source, text in rows]

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(w for d in own for w in set(d[2]))
        kept = [w for w in seen if seen[w] >= min_docs]
        counts = defaultdict(Counter)
        for _, source, words in own:
            counts[source].update(words)

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            parts = {"pair": sorted((-sum(gap(p[s][w], p[t][w]) for w in kept), t.encode()) for t in counts if t != s),
                     "term": sorted((-gap(p[s][w], q[w]), w.encode()) for w in kept
                                    if counts[s][w] and p[s][w] > q[w])[:top]}
            out += [(lang, s, part, item.decode(), -value, i)
                    for part, items in parts.items() for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TREE_ROWS", 5)  # cut the tree into pieces
    rng = random.Random(2)
    words = [f"w{chr(97 + i)}" for i in range(14)] + ["É", "Ab", "日本"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", 'd"e', None, "é"]),
             "".join(rng.choice(words[:rng.randint(2, 17)]) + rng.choice([" ", "1", ". ", "\n", "-"])
                     for _ in range(rng.randint(0, 25)))) for _ in range(260)]
    rows += [("en", "zz", None), ("en", "b", ""), ("q", "s", "..."), ("q", None, "one"), ("solo", "x", "word " * 5000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows + rows[:3]],
                                 "lang string, source string, text string, term string, value int")
    got = divergence.audit_sources(docs.repartition(5), min_docs=5, top=6)
    assert sorted(map(tuple, got.collect())) == _plain_audit(rows + rows[:3], 5, 6)
    assert divergence.audit_sources(docs.where("false")).isEmpty()


@pytest.mark.parametrize("scale", [1, 1e5])  # the second makes products that double precision cannot hold
def test_best_matches_equal_brute_force(spark, monkeypatch, scale):
    for name, rows in (("CHUNK_ROWS", 60), ("BLOCK_ROWS", 16), ("HEAD_ROWS", 20)):
        monkeypatch.setattr(inner_products, name, rows)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.choice([.1, 1, 3]) * scale).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(150)] + [rows[50]] * 3
    odd = [(600, None), (650, [float("nan")] * 6), (700, [None] * 6), (None, [1.0] * 6)]
    rows += [(750, [0.0] * 6), (800, []), (850, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, score int")
    whole = sorted({(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows})
    want = []
    for i, v in whole:
        if i % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)[:5]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, inner_products.search(vectors.repartition(3)).collect())) == want
    assert inner_products.search(vectors.where("false")).isEmpty()
