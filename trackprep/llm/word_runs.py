"""Hashes of runs of words."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
_SPACELESS = re.compile(
    "([฀-໿က-႟ក-៿々-〇぀-ヿ㐀-鿿豈-﫿"
    "\U00020000-\U0003ffff])"
)


def spaced(text: str) -> str:
    """``text`` with spaces around each character of scripts without spaces, so that it splits into words."""
    return text if text.isascii() else _SPACELESS.sub(r" \1 ", text)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, given as unsigned 64-bit numbers."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for n in range(size):
        out = (out + words[n : n + len(out)]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


def word_hashes(texts: Iterable[str | None]) -> list[np.ndarray]:
    """A hash of each word of each text, in lower case as far as ASCII goes: a polynomial of its bytes."""
    data = [(text or "").encode().lower() + b" " for text in texts]
    ends = np.cumsum([len(text) for text in data])
    data = np.frombuffer(b"".join(data), np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in ends]
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    firsts = np.cumsum(lengths) - lengths
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    words = np.add.reduceat(powers[place] * (letters + np.uint64(1)), firsts)
    return np.split(words, np.searchsorted(starts, ends[:-1]))


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words, in lower case as far as ASCII
    goes.  A text with fewer words gives one run of them all, one without words none."""
    sets = []
    for words in word_hashes(texts):
        found = np.sort(run_hashes(words, min(size, len(words)))) if len(words) else words
        fresh = np.ones(len(found), bool)
        np.not_equal(found[1:], found[:-1], out=fresh[1:])
        sets.append(found[fresh])
    return sets
