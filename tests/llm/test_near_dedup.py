"""Near-duplicate groups against all-pairs set comparison."""

import itertools
import random
import re

import pytest

from carelake.llm.near_dedup import near_duplicates


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(found))
        sets.append({tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set())
    label = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            label = [label[i] if x == label[j] else x for x in label]
    smallest = {x: min(r[0] for r, y in zip(rows, label) if x == y) for x in label}
    return sorted((r[0], len(s), smallest[x], r[0] == smallest[x]) for r, s, x in zip(rows, sets, label))


@pytest.mark.parametrize("size", [2, 5])
def test_equals_all_pairs(spark, size):
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = draw.choices(vocabulary, k=draw.choice([3, 12, 60, 400]))
        for _ in range(6):  # copies with more and more replaced words
            rows.append((len(rows), " ".join(text)))
            text = [draw.choice(vocabulary) if draw.random() < 0.015 else w for w in text]
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one  two\n", "éà  ", "x " * 5000, "x " * 4000 + "y"]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    df = spark.createDataFrame([(t, i, "de") for i, t in rows], "text string, doc_id long, node string").repartition(5)
    got = near_duplicates(df, shingle_words=size)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, size, 80)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "A B C D E F")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == [(7, 2, 7, True), (7, 2, 7, True), (9, 2, 7, False), (None, 2, None, True)]
    assert near_duplicates(df.limit(0)).count() == 0
