"""Byte-level BPE encoding and decoding of whole texts with the tokenizers library.

A vocabulary comes as ranks of byte strings. The library's BPE model works on
characters, so every byte stands for one printable character; the merges
follow from the ranks. Texts are cut by the split pattern, every piece is encoded by itself, and pieces that
recur are encoded once. Decoding joins the bytes of all ids before it reads
characters, so a character split over several tokens comes back whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from contrail.llm.text_hashes import slices
from contrail.llm.word_pieces import WordEncoder, flat_take

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = "\x01"
_BLANK = r"\x1c-\x1f\x{85}\p{Z}"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable Latin-1, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


_TO_CHARACTERS = str.maketrans(dict(enumerate(byte_characters())))


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class ByteBpe:
    """Encodes texts to ids, and ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        merges = sorted((rank, ranks[t[:k]], ranks[t[k:]], t[:k], t[k:]) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        named = {token: as_characters(token) for token in ranks}
        self.model = models.BPE({named[t]: rank for t, rank in ranks.items()}, [(named[a], named[b]) for *_, a, b in merges], ignore_merges=True)
        self.split = regex.compile(pattern)
        self.words = WordEncoder(self._encode)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def _encode(self, words: list[str]) -> list[list[int]]:
        tokenize, split = self.model.tokenize, self.split.findall
        return [[t.id for piece in split(w) for t in tokenize(as_characters(piece.encode()))] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin, with the total last.

        The split pattern never matches across the end of a run of other characters where white space
        follows, so texts are cut there first; a text that holds the mark of a cut stays in one piece.
        """
        marked = pc.match_substring(texts, _CUT)
        cut = pc.replace_substring_regex(texts, rf"([^\s\v{_BLANK}])(\s)", rf"\1{_CUT}\2")
        if pc.any(marked).as_py():
            whole = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
            lists = [w if m else c for w, m, c in zip(whole.to_pylist(), marked.to_pylist(), pc.split_pattern(cut, _CUT).to_pylist())]
            return self.words(pa.array(lists, pa.list_(pa.string())))
        return self.words(pc.split_pattern(cut, _CUT))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, given as ids and where each text's ids begin, and where each text's bytes begin."""
        data, ends = flat_take(self.bytes, self.bounds, ids)
        return data, ends[bounds]


def _ranks(docs: DataFrame, path: str):
    """The lines of a rank file, read by Spark; a vocabulary is a few MB."""
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read().splitlines())


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add ``name``, the ids of the whole text; none for a NULL or empty text. Rows stay."""
    lines = _ranks(docs, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(lines.value))
        for texts in batches:
            texts = texts.fill_null("")
            parts = []
            for first, last in slices(texts):
                ids, bounds = bpe.encode(texts.slice(first, last - first))
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(name, encode(text))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``, the bytes that the ids stand for; none where the ids are NULL. Rows stay."""
    lines = _ranks(docs, ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(lines.value))
        for lists in batches:
            lists = pc.coalesce(lists, pa.scalar([], lists.type))
            starts = lists.offsets.to_numpy()
            out = []
            for a in range(0, len(lists), 500):
                own = starts[a : a + 501]
                data, ends = bpe.decode(lists.values.to_numpy()[own[0] : own[-1]], own - own[0])
                raw = data.tobytes()
                out += [raw[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.array(out, pa.binary())

    return docs.withColumn(name, decode(ids))
