"""Hashed character n-grams of texts, for linear models of fixed size."""

from __future__ import annotations

import numpy as np

SLOTS = 1 << 15
_MULTIPLY = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def character_ngrams(text: str, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the runs of 1 to ``longest`` characters of the lower-cased text, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    slots = []
    value = np.zeros(len(codes), np.uint32)
    for n in range(1, longest + 1):
        if len(codes) < n:
            break
        value = (value[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(_MULTIPLY[(n - 1) % 3])
        value = value ^ (value >> np.uint32(15))
        slots.append((value & np.uint32(SLOTS - 1)).astype(np.uint16))
    if not slots:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counts = np.bincount(np.concatenate(slots), minlength=SLOTS)
    used = np.flatnonzero(counts)
    return used, counts[used]
