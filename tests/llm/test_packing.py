"""Packing: every token once, gapless sequences, few of them."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.packing import best_two_fit, pack


def test_bins_are_full():
    draw = np.random.default_rng(1)
    for lengths in (draw.integers(1, 2049, 4000), draw.integers(1, 300, 4000), np.array([5]), np.array([], int), np.array([1024] * 7), np.full(9, 2048)):
        owner, offset = best_two_fit(lengths, 2048)
        assert len(owner) == len(lengths)
        for b in set(owner.tolist()):
            spans = sorted((o, o + n) for o, n in zip(offset[owner == b], lengths[owner == b]))
            assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    owner, _ = best_two_fit(lengths := draw.integers(1, 2049, 4000), 2048)
    assert owner.max() + 1 <= 1.02 * -(-lengths.sum() // 2048)


def test_two_pieces_replace_the_smallest():
    owner, _ = best_two_fit(np.array([60, 30, 25, 14]), 100)  # greedy: 60 + 30, gap 10; better: 60 + 25 + 14
    assert owner.tolist() == [0, 1, 0, 0]


def test_pieces_hold_the_ids(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\n ", "long " * 30_000, "x" * 30_000, "<|endoftext|> é 漢字", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c"] + [" ".join(draw.choices(["word", "naïve", "12", "\t"], k=draw.randrange(600))) for _ in range(60)]
    rows = [("z", i if i else None, t) for i, t in enumerate(texts)] + [("z", 9, texts[9])]
    df = spark.createDataFrame(rows, "piece string, doc_id long, text string").repartition(3)
    got = [r.asDict() for r in pack(df).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for _, i, t in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)] if len(ids) > 2048 else [0, len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r.values())[:5] for r in got), key=str) == sorted(want, key=str)
    for sequence in {r["sequence_id"] for r in got}:
        at = 0
        for r in sorted((r for r in got if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert pack(df.limit(0)).count() == 0
