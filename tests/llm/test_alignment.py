"""Aligned tokens against a plain version with the tokenizers' own libraries."""

import os
import tracemalloc
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carelake.llm import alignment

BYTE_OF = {chr(c): b for b, c in zip(
    [b for b in range(256) if chr(b).isprintable() and b not in (32, 160)] + [b for b in range(256) if not (chr(b).isprintable() and b not in (32, 160))],
    [b for b in range(256) if chr(b).isprintable() and b not in (32, 160)] + list(range(256, 400)),
)}


def plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, held = [], Counter()
    for doc_id, text in rows:
        text = text or ""
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(BYTE_OF[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, ends = [a[i][0]], [b[j][0]], [len(a[i][1]), len(b[j][1])]
            i, j = i + 1, j + 1
            while ends[0] != ends[1]:
                if ends[0] < ends[1]:
                    left.append(a[i][0])
                    ends[0], i = ends[0] + len(a[i][1]), i + 1
                else:
                    right.append(b[j][0])
                    ends[1], j = ends[1] + len(b[j][1]), j + 1
            groups.append((left, right))
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        found.append((doc_id, len(a), len(b), len(groups), links, sha256(text.encode()).hexdigest() if text else ""))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return sorted(
        (doc_id, n_a, n_b, n, sum(links.values()), sum(t for k, t in links.items() if held[k] == most[k[0]]), sum(t * held[k] for k, t in links.items()), digest)
        for doc_id, n_a, n_b, n, links, digest in found
    )


@pytest.mark.parametrize("chunk", [1 << 25, 300])
def test_equals_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    texts = [
        None, "", " ", "  two  spaces ", "One plain sentence, with 1234 numbers.", "one plain sentence", "Straße übergrößen наука 语言 🙂🙂",
        "a<|endoftext|>b </s><s> <unk>", "tab\tand\nline\r\n\n  end", "marker ▁ inside", "▁", " no-break wide", "aaaa" * 3000,
        "unbelievable internationalization " * 400, "x", "\x00null", "é combining", "<0x41> A", "ab12cd" * 50,
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (50, texts[5])]
    df = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, chunk int").repartition(3)
    assert sorted(map(tuple, alignment.align_tokens(df).collect())) == plain(rows)


def test_no_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id string, text string")
    assert [r["n_groups"] for r in alignment.align_tokens(df).collect()] == [2, 2]
    assert alignment.align_tokens(df.limit(0)).count() == 0


def test_waiting_documents_take_little_memory():
    folder = os.environ["TOKENIZER_DIR"]
    table = alignment._piece_words(f"{folder}/piece_bpe_32k.model")
    # made up for the test: the same few words in ever new order
    texts = [" ".join(f"word{(i * j) % 97} and" for j in range(400)) + " " for i in range(400)]
    alignment.encode("a", folder)
    ((_, cuts, data),) = alignment.slices(pa.array(texts[:200], pa.large_string()))
    chunk = alignment.Chunk(0)
    chunk.add(pa.array(range(200)), texts[:200], cuts, data, folder, table)
    ((_, cuts, data),) = alignment.slices(pa.array(texts[200:], pa.large_string()))
    tracemalloc.start()
    chunk.add(pa.array(range(200)), texts[200:], cuts, data, folder, table)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < len(data)
