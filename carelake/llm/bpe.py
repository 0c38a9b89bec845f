"""Byte-level BPE token ids of whole texts.

The vocabulary is read as ranks from ``byte_bpe_50k.tiktoken`` in the tokenizer
folder: the ids of ``byte_bpe_50k.json``, several times faster.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The one special token of the vocabulary.
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or else what the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def _encoding(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL), sizes


def encode(text: str, folder: str, special: bool = False) -> np.ndarray:
    """Ids of one text, unsigned 32-bit.

    The name of a special token inside the text is ordinary text or, with ``special``,
    that token, as the tokenizer's own library has it by default.
    """
    allowed = set(SPECIAL) if special else set()
    return np.asarray(_encoding(folder)[0].encode_to_numpy(text, allowed_special=allowed, disallowed_special=()), np.uint32)


def byte_lengths(ids: np.ndarray, folder: str) -> np.ndarray:
    """How many bytes of the text each token covers."""
    return _encoding(folder)[1][ids]
