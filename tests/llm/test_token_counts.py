"""Tokens by section against the offsets of a second tokenizer library."""

import os

import pytest
from tokenizers import Tokenizer

from carelake.llm.token_counts import section_tokens

ROWS = [(1, ["a title", "The body, naïve 漢字.", "", "\n end"]), (2, [""]), (3, ["a", None, "b"]), (4, None), (5, []), (6, ["x y " * 50_000, "tail"]), (6, ["x"]), (None, ["n  ", "  n"])]


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_equals_offsets(spark, crossing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, s, "z") for i, s in ROWS], "doc_id long, parts array<string>, section string")
    want = []
    for i, sections in ROWS:
        texts = [s or "" for s in sections or []]
        # Bytes as Latin-1 characters would be other tokens, so compare on places of characters.
        owner = [k for k, s in enumerate(texts) for _ in s + "\n" * (k < len(texts) - 1)]
        counts = [0] * len(texts)
        for a, b in tokenizer.encode("\n".join(texts), add_special_tokens=False).offsets:
            counts[owner[a if crossing == "first" else b - 1]] += 1
        want += [(i, k, n) for k, n in enumerate(counts)]
    got = section_tokens(df, "parts", crossing=crossing).collect()
    assert sorted(((r.doc_id, r.section, r.n_tokens) for r in got), key=str) == sorted(want, key=str)


def test_a_crossing_token_counts_once(spark):
    df = spark.createDataFrame([(1, ["a", " b"])], "doc_id long, parts array<string>")
    total = {c: sum(r.n_tokens for r in section_tokens(df, "parts", separator="", crossing=c).collect()) for c in ("first", "last")}
    assert total == {"first": 2, "last": 2}
    halves = spark.createDataFrame([(1, ["wor", "ld"])], "doc_id long, parts array<string>")
    assert [[r.n_tokens for r in section_tokens(halves, "parts", separator="", crossing=c).collect()] for c in ("first", "last")] == [[1, 0], [0, 1]]
    assert section_tokens(df.limit(0), "parts").count() == 0
