"""Tokenising many texts by tokenising each of their distinct words once.

Byte-pair encoding never joins characters across white space, so the ids of a
text are the ids of its words in order. Arrow splits the texts and finds the
distinct words of a batch; the tokenizer sees only those.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids are remembered, the length from which they aren't, and words that are encoded in one call.
KEPT_WORDS, LONGEST_KEPT, AT_ONCE = 400_000, 50, 1_000


def flat_take(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists number ``rows`` of ``values`` cut at ``bounds``; also gives where each begins."""
    sizes = np.diff(bounds)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(bounds[:-1][rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class WordEncoder:
    """Encodes lists of words through ``encode`` (words to lists of ids) and keeps the most recent ids for later batches."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep: int = KEPT_WORDS) -> None:
        self.encode, self.keep, self.known = encode, keep, {}

    def _packed(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words, four bytes each: lists of numbers would take several times the memory."""
        lots = (words[k : k + AT_ONCE] for k in range(0, len(words), AT_ONCE))
        return {w: array("I", ids).tobytes() for lot in lots for w, ids in zip(lot, self.encode(lot))}

    def __call__(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of words, and where each text's ids begin, with the total last."""
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        fresh = self._packed([w for w in distinct if w not in self.known])
        ids = [fresh[w] if w in fresh else self.known[w] for w in distinct]
        if len(self.known) + len(fresh) > self.keep:
            # Words of this batch are the likeliest to come again.
            self.known = {w: i for w, i in zip(distinct, ids) if w in self.known} if len(distinct) <= self.keep else {}
        if len(fresh) <= self.keep:
            self.known |= {w: i for w, i in fresh.items() if len(w) < LONGEST_KEPT}
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        tokens, ends = flat_take(np.frombuffer(b"".join(ids), np.uint32), bounds, flat.indices.to_numpy())
        return tokens, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


def split_at_spaces(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts, " ")
