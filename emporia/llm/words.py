"""Vectorized words and word hashes of Arrow text columns.

Words are maximal runs of bytes that are no ASCII white space (or of another
class of bytes), so multi-byte characters stay whole.  Every function takes a batch of texts as one byte
buffer with document offsets and works on whole arrays; nothing loops per word.
A text of any length is processed completely, in blocks of about a megabyte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
#: One random 64-bit value per byte, and the odd base of the polynomial word hash.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: Classes of bytes: a word is a run of one class, class 0 separates.  Bytes of non-ASCII characters count as letters.
PLAIN = np.ones(256, np.uint8)
PLAIN[[9, 10, 11, 12, 13, 32]] = 0
_letter = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LETTERS = _letter.astype(np.uint8)
LETTERS_AND_MARKS = np.where(_letter, 1, 2 * PLAIN).astype(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch: byte spans, 64-bit hashes, and each document's first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its document offsets; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, kept between calls."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of one class; a document's border ends a run."""
    kind = classes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    inside = kind > 0
    return np.flatnonzero(inside & edge[:-1]), np.flatnonzero(inside & edge[1:]) + 1


def words_of(texts: pa.Array, lower: bool = False, classes: np.ndarray = PLAIN) -> Words:
    """Words and their hashes; ``lower`` reads A-Z as a-z.  Equal words have equal hashes in every task."""
    data, offsets = buffers(texts)
    starts, ends = word_spans(data, offsets, classes)
    return Words(starts, ends, span_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans ascend and none is empty."""
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        size = int(ends[stop - 1] - base)
        power, inverse = powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base: base + size]] * power[:size], out=sums[1:])
        s, e = starts[at:stop] - base, ends[at:stop] - base
        hashes[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return mix(hashes)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` neighbouring words, over the whole batch: ``len(hashes) - n + 1`` values."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k: k + count]
    return mix(total)


#: Set elements keep this many bits, so that document number and element sort as one integer.
SET_BITS = 48


def distinct_per_document(owner: np.ndarray, value: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``SET_BITS``-bit values of every document, ascending, and each document's first one."""
    if documents >= 1 << (64 - SET_BITS):
        raise ValueError(f"at most {(1 << (64 - SET_BITS)) - 1} documents in a batch")
    shift = np.uint64(SET_BITS)
    packed = np.sort((owner.astype(np.uint64) << shift) | value)
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    packed = packed[new]
    first = np.searchsorted(packed, np.arange(documents + 1, dtype=np.uint64) << shift)
    return packed & np.uint64((1 << SET_BITS) - 1), first


def shingle_sets(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of every document, as ``SET_BITS``-bit hashes, and each document's first one.

    A document with fewer than ``n`` words has its whole word sequence as one
    shingle; one without words has none.
    """
    size = np.diff(words.first)
    documents = words.document()
    all_runs = runs(words.hashes, n)
    full = documents[: len(all_runs)] == documents[n - 1:][: len(all_runs)]
    owner, value = documents[: len(all_runs)][full], all_runs[full]
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        own = size[short].astype(np.uint64)
        for k in range(n - 1):
            has = size[short] > k
            own[has] = own[has] * np.uint64(BASE) + words.hashes[words.first[short[has]] + k]
        owner, value = np.concatenate([owner, short]), np.concatenate([value, mix(own)])
    return distinct_per_document(owner, value >> np.uint64(64 - SET_BITS), len(size))
