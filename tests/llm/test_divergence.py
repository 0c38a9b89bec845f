"""Differences between sources against plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang in {g[0] for g in counts}:
        kept = sorted(t for t, n in documents[lang].items() if n >= 30)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        q = share(whole)
        for source, c in groups.items():
            p = share(c)
            pairs = [(sum(abs(p[t] - r[t]) for t in kept), s) for s, r in ((s, share(d)) for s, d in groups.items() if s != source)]
            terms = [(p[t] - q[t], t) for t in kept if c[t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[: 50 if part == "term" else None])]
    return sorted(out)


@pytest.mark.parametrize("segment", [1024, 16])
def test_equals_plain_sums(spark, monkeypatch, segment):
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", segment)
    draw = random.Random(segment)
    vocabulary = [f"{a}{b}" for a in ["ka", "Lo", "éß", "ж", "语", "zu"] for b in "abcdefghijklmnopqrst"]
    rows = []
    for lang in ["de", "en", None]:
        for k, source in enumerate(["web", "books", "", None, "Ünder"]):
            for _ in range(30 - 6 * k):
                words = draw.choices(vocabulary[5 * k :], weights=range(1, len(vocabulary) - 5 * k + 1), k=60)
                rows.append((draw.choice([" ", ", ", "1", "\n"]).join(words), lang, source))
    rows += [(None, "de", "empty"), ("", "fr", "a"), ("rare words 12", "fr", "b"), ("alone", "it", "x"), ("ka " * 50_000, "de", "web")]
    rows += rows[:3]
    df = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "n long, text string, lang string, source string, term string").repartition(4)
    got = sorted(map(tuple, divergence.source_divergence(df).collect()))
    assert got == plain(rows)
    assert {r[0] for r in got} == {"", "de", "en", "fr"}


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**14, 3 * 10**15 + 1])
    total = 9 * 10**15 - 3
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (c + 5) // total for c in counts.tolist()]


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(df).count() == 0
