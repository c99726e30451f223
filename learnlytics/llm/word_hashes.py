"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import itertools

import numpy as np
from pandas.util import hash_array


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split()


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(hashes, bounds, words): the words of text i are ``words[bounds[i]:bounds[i + 1]]``."""
    each = [split_words(t) for t in texts]
    words = list(itertools.chain.from_iterable(each))
    held = np.empty(len(words), object)
    held[:] = words
    return hash_array(held, categorize=False), np.cumsum([0, *map(len, each)]), words
