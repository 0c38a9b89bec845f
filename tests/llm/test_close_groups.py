"""Fingerprints and groups against a plain version that compares all pairs."""

import itertools
import random
import re

import pytest
import xxhash

from carelake.llm import close_groups


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(4, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + n]).encode(), 42) for i in range(len(found) - n + 1)] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest id in reach of every (id, fingerprint)."""
    label = list(range(len(marks)))
    for i, j in itertools.combinations(range(len(marks)), 2):
        if (marks[i][1] ^ marks[j][1]).bit_count() <= 4:
            label = [label[i] if x == label[j] else x for x in label]
    return [min(m[0] for m, y in zip(marks, label) if x == y) for x in label]


def test_equals_all_pairs(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(10):
        text = draw.choices(vocabulary, k=draw.choice([3, 12, 300, 1200]))
        for _ in range(8):  # copies with more and more replaced words
            rows.append((len(rows), " ".join(text)))
            text = [draw.choice(vocabulary) if draw.random() < 0.004 else w for w in text]
    odd = [None, "", " \t\n", "one", "ONE ", "one two", "\none  two", "a b c d", "a B\tc  D\r", "éà ü ß ж", "x " * 5000, "y" * 100_000]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    df = spark.createDataFrame([(t, i, "de") for i, t in rows], "text string, doc_id long, simhash string").repartition(5)
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    expected = sorted((i, f"{m:016x}", least) for (i, m), least in zip(marks, plain_groups(marks)))
    assert sorted(map(tuple, close_groups.close_groups(df).collect())) == expected


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("block", [1 << 15, 40])
def test_links_reach_every_close_fingerprint(spark, monkeypatch, block):
    """Chains and dense clusters, also where one anchor's fingerprints take several blocks."""
    monkeypatch.setattr(close_groups, "BLOCK", block)
    draw = random.Random(block)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(25):  # a chain whose neighbours differ in four or five bits
            values.add(value)
            for bit in draw.sample(range(64), draw.choice([4, 4, 4, 5])):
                value ^= 1 << bit
    center = draw.getrandbits(64)
    values |= {center ^ 1 << i ^ 1 << j for i in range(0, 64, 3) for j in range(i, 64, 5)}
    values = sorted(signed(v) for v in values)
    df = spark.createDataFrame([(v,) for v in values], "simhash long").repartition(3)
    links = close_groups.close_links(df).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in links:
        label[max(root(a), root(b))] = min(root(a), root(b))
    assert [root(v) for v in values] == plain_groups([(v, v & (1 << 64) - 1) for v in values])


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "A B C D E F"), (None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["component_id"]) for r in close_groups.close_groups(df).collect() if r["doc_id"])
    assert got == [(7, 7), (7, 7), (9, 7)]
    assert {r["component_id"] for r in close_groups.close_groups(df).where("doc_id IS NULL").collect()} == {7, None}
    assert close_groups.close_groups(df.limit(0)).count() == 0
