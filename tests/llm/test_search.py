"""Top-k search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import search
from carelake.llm.search import top_k


def brute_force(rows, queries, k):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t in rows if i is not None]
    mean = sum(sum(c.values()) for _, c in held) / len(held)
    df = Counter(w for _, c in held for w in c)
    found = {}
    for q, text in queries:
        scores = []
        for i, c in held:
            s = sum(
                uses * math.log1p((len(held) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                for w, uses in Counter(split(text)).items() if w in c
            )
            if s:
                scores.append((-s, i))
        found[q] = [(i, -s) for s, i in sorted(scores, key=lambda x: (round(x[0], 8), x[1]))[:k]]
    return {q: hits for q, hits in found.items() if hits}


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(900)]
    weights = [1 / (i + 1) for i in range(900)]
    rows = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.choice([4, 40, 200])))) for i in range(700)]
    rows += [(1000, None), (1001, ""), (1002, rows[50][1]), (1003, rows[50][1].upper()), (None, "w1"), (1004, "w1 " * 50_000)]
    df = spark.createDataFrame([(t, i, 0.0) for i, t in rows], "text string, doc_id int, score double").repartition(3)
    got = {}
    for r in top_k(df, df.where("doc_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    want = brute_force(rows, [(i, t) for i, t in rows if i is not None and i % 50 == 0], 10)
    assert set(got) == set(want)
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert [s for _, s in got[q]] == pytest.approx([s for _, s in want[q]])


def test_no_rows(spark):
    df = spark.createDataFrame([(0, "a b"), (0, "a b")], "doc_id long, text string")
    assert [(r.query_id, r.rank, r.doc_id) for r in top_k(df, df).orderBy("rank").collect()] == [(0, 1, 0), (0, 2, 0)]
    assert top_k(df, df.limit(0)).count() == 0 and top_k(df.limit(0), df).count() == 0


def test_a_task_answers_each_query_once_over_its_shards(monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 40)
    texts = [f"w{i % 7} w{i % 11} w{i % 3} common" for i in range(200)]
    shards = list(search._indexed(iter([pa.RecordBatch.from_pydict({"id": list(range(200)), "text": texts})])))
    assert len(shards) == 5
    terms = next(search._terms(iter([pa.RecordBatch.from_pydict({"id": [0], "text": ["w1 w5 common"]})])))["term"].to_numpy()
    run = search._search(np.array([0]), np.array([0, 3]), np.sort(terms.view(np.uint64)), np.ones(3), 4.0, 10)
    (answer,) = run(iter(shards))
    hits = answer["hits"].to_pylist()
    assert [len(h) for h in hits] == [10]
    # two of the three words besides the common one: the most that any text holds
    gains = [sum(texts[i].split().count(w) > 0 for w in ("w1", "w5")) for i in range(200)]
    assert {gains[h["doc_id"]] for h in hits[0]} == {max(gains)}
