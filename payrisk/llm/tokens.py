"""Byte-level BPE encoding of whole texts, for the operators that count or pack tokens."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How this vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it.  It takes a run as one piece, but for a last character that a word follows.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"([{SPACE}]{{1000,}}(?![^{SPACE}]))")
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR and must exist on every worker."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file.  Its ids are those of the JSON file of the same vocabulary.

    The JSON file, beside the rank file, names the added tokens such as the end-of-text marker.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _one_piece(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same merges for a text that is one piece."""
    return tiktoken.Encoding("one_piece", pat_str=r"(?s:.+)", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; none for a null.  An added token in the text is one id.

    Long runs of white space are encoded apart, with the same ids: the pattern would
    need a stack as deep as they are long.
    """
    if not text:
        return np.zeros(0, np.uint32)
    if not LONG_SPACE.search(text):
        return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
    ids = []
    added = "|".join(map(re.escape, encoding.special_tokens_set))
    for part in re.split(f"({added})", text) if added else [text]:
        for i, piece in enumerate(LONG_SPACE.split(part)):
            ids += _one_piece(encoding).encode_ordinary(piece) if i % 2 else encoding.encode(piece, allowed_special="all")
    return np.array(ids, np.uint32)
