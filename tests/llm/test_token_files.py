"""Token files: exact round trip, random access, positions over all documents."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.token_files import pack_codes, read_tokens, token_at, unpack_codes, write_tokens


def test_codes_round_trip_and_random_access():
    draw = np.random.default_rng(1)
    for ids in (draw.integers(0, 60_000, 5000), draw.integers(0, 1 << 32, 3000), np.array([0]), np.array([255, 256]), np.zeros(0, int), np.full(1500, 70_000)):
        levels = pack_codes(ids.astype(np.uint32))
        assert (unpack_codes(levels) == ids).all()
        assert [token_at(levels, i) for i in range(0, len(ids), 37)] == ids[::37].tolist()


def test_files_hold_every_document(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {5: "b c", 1: None, 9: "", 3: "naïve 漢字 <|endoftext|>\n x<|endoftext|>", 12: "word " * 300_000, 40: "x y" * 70, 2: " "}
    df = spark.createDataFrame([(t, i, 0) for i, t in texts.items()], "text string, doc_id long, part int").repartition(3)
    write_tokens(df, str(tmp_path / "t"))
    want, start = [], 0
    for i in sorted(texts):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_tokens(spark, str(tmp_path / "t")).collect())) == want


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    df = spark.createDataFrame([(None, "a b"), (4, "c"), (4, "c")], "doc_id long, text string")
    write_tokens(df, str(tmp_path / "t"))
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in read_tokens(spark, str(tmp_path / "t")).collect() if r.doc_id) == [(4, 3, 2), (4, 5, 2)]
    write_tokens(df.limit(0), str(tmp_path / "e"))
    assert read_tokens(spark, str(tmp_path / "e")).count() == 0
