"""Toxicity scores: held-out accuracy, interactions, odd rows. Texts are made up for the test."""

import random

import numpy as np

from carelake.llm.toxicity import fit, score


def made_rows(n, seed):
    """Toxic where an insult stands beside a group word; either alone is harmless."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        text = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([5, 30, 120]))]
        text += ["vermin"] * insult + ["Grumblers"] * group
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    return rows


def test_learns_pairs_on_held_out_rows(spark):
    schema = "doc_id long, text string, toxic int"
    model = fit(spark.createDataFrame(made_rows(1500, 1), schema))
    fresh = made_rows(600, 2)
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(fresh, schema), model).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in fresh]) > 0.97


def test_odd_rows(spark):
    schema = "score string, text string, doc_id long, toxic int"
    rows = [("a", None, 1, 0), ("b", "", 2, 1), ("c", "long " * 100_000, 3, 0), ("d", "é", None, None), ("d", "é", None, None)]
    df = spark.createDataFrame(rows, schema)
    got = score(df, fit(df)).collect()
    assert len(got) == 5 and got[0].doc_id == 1 and all(0 <= r.score <= 1 for r in got)
    empty = df.limit(0)
    assert score(empty, fit(empty)).collect() == []
    assert score(df, fit(empty)).first().score == 0.5
