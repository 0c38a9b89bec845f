"""Fingerprints keep close texts close; the search equals comparing all pairs."""

import itertools
import random

from pyspark.sql import functions as F

from carelake.llm.fingerprints import close_pairs, fingerprints, likeness


def test_likeness_follows_shared_words(spark):
    draw = random.Random(2)
    word = lambda: f"w{draw.randrange(5000)}"
    rows = []
    for i in range(60):
        text = [word() for _ in range(300)]
        rows.append((i, " ".join(text), " ".join(text[:270] + [word() for _ in range(30)]), " ".join(word() for _ in range(300))))
    df = fingerprints(spark.createDataFrame(rows, "i int, text string, close string, far string"), "text", "close", "far")
    for r in df.select(likeness(F.col("text"), F.col("close")).alias("close"), likeness(F.col("text"), F.col("far")).alias("far")).collect():
        assert r.close > 0.65 and r.far < 0.5


def test_odd_texts(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), (" \n", 3), ("one", 4), ("ONE ", 5), ("long x " * 200_000, 6), ("long x " * 200_000, 6)], "text string, n int")
    got = [r.text for r in fingerprints(df, "text").orderBy("n").collect()]
    assert got[0] == got[1] == got[2] == "0" * 32 and got[3] == got[4] != got[0] and got[5] == got[6]
    assert fingerprints(df.limit(0), "text").count() == 0


def test_search_finds_all_pairs_in_reach(spark):
    draw = random.Random(4)
    values = {0, (1 << 128) - 1}
    for _ in range(25):
        value = draw.getrandbits(128)
        for _ in range(6):
            values.add(value)
            value ^= sum(1 << b for b in draw.sample(range(128), draw.randrange(5)))
    marks = [f"{v:032x}" for v in values]
    df = spark.createDataFrame([(m, 1) for m in [*marks, marks[0], None]], "fingerprint string, a int")
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    for radius in (0, 3, 6):
        want = [(a, b, apart(a, b)) for a, b in itertools.combinations(sorted(marks), 2) if apart(a, b) <= radius]
        assert sorted(map(tuple, close_pairs(df, radius).collect())) == want
