"""Token counts under a unigram vocabulary, shared along a trie of words.

A word's best segmentation extends the best segmentations of its prefixes.
Words are inserted in a trie whose nodes keep the best score and token count of
the prefix they stand for, so a prefix that many words share is solved once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.features import sums
from emporia.llm.storage import text_slices
from emporia.llm.tokens import tokenizer_file
from emporia.llm.words import buffers, words_of

WORD_START = "▁"
#: A task starts a new trie beyond this many nodes, and solves longer words outside of it.
MOST_NODES = 1_000_000
LONGEST_SHARED = 64


@cache
def vocabulary(path: str) -> dict[str, float]:
    """Log probability of every piece.

    The vocabulary file ranks its pieces by frequency; by Zipf's law the
    probability of rank r is in proportion to 1 / (r + 2.7).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / (r + 2.7) for r in range(len(pieces))))
    return {p: -math.log(r + 2.7) - total for r, p in enumerate(pieces)}


class PrefixTrie:
    """Best score and token count of every prefix seen so far."""

    def __init__(self, pieces: dict[str, float]):
        self.endings: dict[str, float | None] = {p[k:]: None for p in pieces for k in range(1, len(p))} | pieces
        self.byte_score = min(pieces.values()) - 2
        self.clear()

    def clear(self) -> None:
        """Forget all prefixes."""
        self.root, self.nodes = (0.0, 0, {}), 1

    def solve(self, word: str, end: int, path: list[tuple]) -> tuple[float, int]:
        """Best score and fewest tokens of ``word[:end]``, given those of the shorter prefixes.

        A character that no piece covers takes one token per byte.  Pieces that end
        here are tried from the shortest on, until no piece has such an ending.
        """
        before = path[end - 1]
        n = len(word[end - 1].encode("utf-8", "surrogatepass"))
        best, count = before[0] + n * self.byte_score, before[1] + n
        for start in range(end - 1, -1, -1):
            ending = word[start:end]
            if ending not in self.endings:
                break
            value = self.endings[ending]
            if value is not None:
                score, tokens = path[start][0] + value, path[start][1] + 1
                if score > best or (score == best and tokens < count):
                    best, count = score, tokens
        return best, count

    def count(self, word: str) -> int:
        """Tokens in the best segmentation of a word."""
        path = [self.root]
        for end in range(1, len(word) + 1):
            if end > LONGEST_SHARED:
                path.append(self.solve(word, end, path))
                continue
            node = path[-1][2].get(word[end - 1])
            if node is None:
                node = (*self.solve(word, end, path), {})
                path[-1][2][word[end - 1]] = node
                self.nodes += 1
            path.append(node)
        return path[-1][1]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text, null counting as empty.

    Each task solves the distinct words of its texts once and adds their counts
    up per document, so nothing is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(vocabulary(model_file))
        known: dict[int, int] = {}
        for batch in text_slices(batches):
            words = words_of(batch.column(1))
            data = buffers(batch.column(1))[0]
            distinct, place, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            tokens = np.zeros(len(distinct))
            if trie.nodes > MOST_NODES:
                trie.clear()
                known.clear()
            for k, (key, at) in enumerate(zip(distinct.tolist(), place.tolist(), strict=True)):
                found = known.get(key)
                if found is None:
                    word = data[words.starts[at]: words.ends[at]].tobytes().decode("utf-8", "replace")
                    found = known[key] = trie.count(WORD_START + word)
                tokens[k] = found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first)), pa.array(sums(tokens[back], words.first).astype(np.int64))],
                ["doc_id", "n_words", "n_tokens"])

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def run_count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens of every document under the vocabulary ``piece_bpe_32k``."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
