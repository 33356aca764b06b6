"""Words and word shingles of UTF-8 texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < size:
        factors = np.full(max(4096, 2 * size), base, np.uint64)
        factors[0] = 1
        held = _powers[base] = np.cumprod(factors)
    return held[:size]


def mixed(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    out = hashes ^ np.uint64(seed * _FACTOR % 2**64)
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; several times as fast as numpy's unique, which hashes integers first."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def normal_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; fewer words give one hash of them all, no words none."""
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    text = np.frombuffer(b" ".join(words), np.uint8)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * _power(_FACTOR, len(text)))])
    spaces = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], spaces + 1])[: len(words) - size + 1]
    ends = np.concatenate([spaces, [len(text)]])[size - 1 :]
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(text))[starts])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` hashes, in order."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _power(_FACTOR, len(hashes)))])
    runs = len(hashes) - size + 1
    return mixed((sums[size:] - sums[:runs]) * _power(_INVERSE, runs))
