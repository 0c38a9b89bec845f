"""SentencePiece ids and decoded texts against the library on whole texts."""

import os
import random

from sentencepiece import SentencePieceProcessor

from carelake.llm.pieces import encode_pieces


def test_equals_the_library(spark):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(5)
    odd = [None, "", " ", "   ", "a", " a", "a ", "  a   b  ", "\n a\t\n", "▁a ▁ b▁", "<s> </s> <unk>", "ﬁ Å 漢字 🎉", "é́  x", "word " * 60_000, "x" * 20_000, "\x00 a\x00b"]
    texts = odd + ["".join(draw.choices("ab \n▁é漢🎉<s>.,0", k=draw.randrange(80))) for _ in range(300)] * 2
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for r in encode_pieces(df).collect():
        ids = model.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), ",".join(map(str, ids)), model.decode(ids)), repr(texts[r.doc_id])
    assert encode_pieces(df.limit(0)).count() == 0
