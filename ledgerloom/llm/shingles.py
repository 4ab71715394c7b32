"""Distinct word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 5
STEP = 3 << 20  # bytes for which powers stay in memory; longer texts work out their own
SPREAD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x81DADEF4BC2DD44D)


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * SPREAD)


def powers(size: int) -> tuple[np.ndarray, np.uint64]:
    """SPREAD ** i modulo 2 ** 64 for i under ``size``, and the inverse of the last."""
    up = np.full(size, SPREAD)
    up[0] = 1
    return np.cumprod(up), np.uint64(pow(int(SPREAD), 1 - size, 1 << 64))


usual_powers = lru_cache(1)(powers)


def word_hashes(many: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the number of words of each text; A to Z count as lower case, and words
    end at ASCII white space."""
    raw = [t.encode().lower() for t in many]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    up, last = usual_powers(STEP) if len(data) <= STEP else powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTES[data], up[: len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    space = SPACE[data]
    edges = np.diff(space.astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    hashes = mix((sums[ends] - sums[starts]) * (up[len(up) - 1 - starts] * last) + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(many: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, side by side, and how many each text has.

    A text of fewer than WIDTH words has its whole sequence as its only shingle; one without words
    has none.
    """
    words, sizes = word_hashes(many)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(many)), sizes)
    at = np.arange(len(words))
    left = np.minimum(ends[owner] - at, WIDTH)  # words of the shingle that begins here
    begins = (left == WIDTH) | (at == (ends - sizes)[owner])
    code = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        inside = at[left > k]
        code[inside] = mix(code[inside] * SPREAD + words[inside + k] + np.uint64(k + 1))
    code, owner = code[begins], owner[begins]
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.bincount(owner[new], minlength=len(many))
