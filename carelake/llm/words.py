"""Words of many texts at once, as 64-bit numbers.

A word is a run of letters and digits; every character outside ASCII counts
as a letter, and A-Z equal a-z. Texts are worked on as one array of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # on texts with A-Z in lower case

# The byte a character counts as; 0 between words.
_FOLDED = np.array([b if chr(b).isdigit() or chr(b).islower() or b > 127 else b + 32 if chr(b).isupper() else 0
                    for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes of text worked on together.
AT_ONCE = 500_000


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _MIX
    return (numbers ^ (numbers >> np.uint64(32))) * _MIX ^ (numbers >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, as far as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(max(n, AT_ONCE), base, np.uint64)])
                                for base in (_BASE, _BACK))
        return cls.up, cls.down


def by_size(texts: list, most: int = AT_ONCE) -> Iterator[list]:
    """``texts`` in groups of about ``most`` characters or bytes; a longer text is its own group."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def word_numbers(texts: list[bytes], letters: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word of all texts in order, and where each text's words end.

    ``letters`` has the byte that each byte counts as, 0 for those between words.
    """
    held = letters[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(held > 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.reach(len(held) + 1)
    sums = np.cumsum(held * up[:len(held)])
    numbers = mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return numbers, np.searchsorted(starts, text_ends, "right")


def grams(numbers: np.ndarray, size: int) -> np.ndarray:
    """The number of every run of ``size`` consecutive words, also across texts."""
    count = max(len(numbers) - size + 1, 0)
    out = np.full(count, np.uint64(size), np.uint64)
    for i in range(size):
        out = out * _BASE + numbers[i:i + count]
    return mixed(out)


def gram_bounds(ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) run of ``size`` words within each text."""
    starts = np.r_[0, ends[:-1]]
    return starts, np.maximum(ends - size + 1, starts)
