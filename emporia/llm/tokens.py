"""Byte-level BPE ids, computed by a fast encoder built from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space or other characters so long that the fast encoder's pattern engine could give up.
LONG_RUN = re.compile(r"\s{5000}|\S{50000}")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def encoders(path: str):
    """The tokenizer itself, its fast equivalent and a pattern of the special tokens it knows, loaded once per process."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer.from_file(path), fast, re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text, as the tokenizer gives them: the string of a special token is that token."""
    exact, fast, special = encoders(path)
    if special.search(text) or LONG_RUN.search(text):
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)
    return fast.encode_to_numpy(text, disallowed_special=())


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
