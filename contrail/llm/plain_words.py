"""Encoding words of plain letters and punctuation by their parts, each with the BPE model itself."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer

from contrail.llm.byte_bpe import as_characters

#: Parts of words whose ids a task remembers.
KEPT_PARTS = 200_000

#: Letters that have one lower-case form and don't combine, and punctuation without the apostrophe.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"


def use_one_thread() -> None:
    """Spark keeps all cores busy, so threads that the tokenizers library starts would only wait for each other."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def by_parts(tokenizer: Tokenizer, full: Callable[[list[str]], list[list[int]]], special: Sequence[str] = ()) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words for a tokenizer that lower-cases them and cuts them into letters and marks.

    Line ends within words only part them. Words with other characters, and those that hold a ``special`` string in any case, are left to ``full``.
    """
    plain, parts = re.compile(f"[{_LETTERS}{_MARKS}\n]+"), re.compile(f"[{_LETTERS}]+|[{_MARKS}]+")
    held = re.compile("|".join(re.escape(s.lower()) for s in special) or r"(?!)")
    model, known = tokenizer.model, {}

    def part(p: str) -> list[int]:
        if (ids := known.get(p)) is None:
            if len(known) > KEPT_PARTS:
                known.clear()
            # Plain ASCII characters stand for themselves in the vocabulary.
            ids = known[p] = [t.id for t in model.tokenize(p if p.isascii() else as_characters(p.encode()))]
        return ids

    def ids_of(w: str) -> list[int] | None:
        if special and held.search(w.lower()):
            return None
        if w.isascii() and w.isalpha():
            return part(w.lower())
        if not plain.fullmatch(w):
            return None
        first, *rest = parts.findall(w.lower()) or [""]
        return sum(map(part, rest), part(first)) if first else []

    def encode(words: list[str]) -> list[list[int]]:
        out = [ids_of(w) for w in words]
        hard = iter(full([w for w, ids in zip(words, out) if ids is None]))
        return [next(hard) if ids is None else ids for ids in out]

    return encode
