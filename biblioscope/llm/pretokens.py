"""Cutting texts into the pre-tokens of byte-level BPE vocabularies.

A pre-token is an optional space with letters, numbers or other characters, or
white space, or an apostrophe with a short ending.  The split works on the
character classes of a whole batch at once instead of matching a regular
expression text by text.
"""

from __future__ import annotations

import numpy as np
import regex

OTHER, LETTER, NUMBER, BLANK = range(4)
#: Letters that may follow an apostrophe at the start of a pre-token and then belong to it.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


def character_classes() -> np.ndarray:
    """Class of every code point, as the split pattern's ``\\p{L}``, ``\\p{N}`` and ``\\s`` see it."""
    classes = np.zeros(0x110000, np.uint8)
    plain = "".join(map(chr, range(0xD800)))
    upper = "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for text, first in ((plain, 0), (upper, 0xE000)):
            for run in regex.finditer(pattern, text):
                classes[first + run.start() : first + run.end()] = kind
    return classes


def split_texts(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, the pre-tokens' first bytes, and the index of each text's first pre-token.

    `classes` is the table from `character_classes`.
    """
    data = b"".join(texts)
    points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
    places = np.cumsum(widths) - widths
    text_starts = np.cumsum([0, *map(len, texts)])
    size = len(points)
    first = np.zeros(size + 1, bool)  # of a text
    first[np.searchsorted(places, text_starts)] = True
    first[size] = True
    kind = classes[points]
    start = first.copy()
    start[1:size] |= kind[1:] != kind[:-1]

    # The last blank before other text stands apart; a plain space joins what follows it.
    follows = np.flatnonzero(start[1:size] & ~first[1:size] & (kind[:-1] == BLANK)) + 1
    start[follows - 1] = True
    start[follows[points[follows - 1] == 0x20]] = False

    # An apostrophe that starts a pre-token takes a short ending with it.
    marks = np.flatnonzero(start[:size] & (points == ord("'")))
    padded = np.append(points, np.zeros(3, np.uint32))
    inside = np.append(first, np.ones(3, bool))
    one = np.isin(padded[marks + 1], [ord(x) for x in SHORT_ENDINGS]) & ~inside[marks + 1]
    two = np.zeros(len(marks), bool)
    for a, b in LONG_ENDINGS:
        two |= (padded[marks + 1] == ord(a)) & (padded[marks + 2] == ord(b))
    two &= ~inside[marks + 1] & ~inside[marks + 2]
    start[marks[one | two] + 1] = False
    start[marks[one] + 2] = True
    start[marks[two] + 3] = True

    starts = places[np.flatnonzero(start[:size])]
    return np.frombuffer(data, np.uint8), starts, np.searchsorted(starts, text_starts)
