"""Vectorised word finding and hashing over UTF-8 bytes.

Texts of a batch are laid end to end in one byte array, and every step below
works on that array at once, so no Python object is made per word.  Hashes are
64 bits wide and depend on the word alone, never on its place or its batch, so
hashes from different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; bounds the working arrays whatever the text length.
SEGMENT_BYTES = 1 << 20
#: Text bytes that a batch from `text_batches` holds, unless one text is longer.
BATCH_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Congruent to 3 modulo 8, so differences of its powers keep most of their bits.
_BASE = (int(_random.integers(1, 2**60)) << 3) + 3
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

#: What ends a word: ASCII white space; and what ends a term: all of ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_IN_TERMS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least `length` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, SEGMENT_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors)
        if length <= SEGMENT_BYTES + 1:
            _powers[base] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each byte span ``data[starts[i]:ends[i]]``; spans are sorted and don't overlap.

    With `fold_case`, A-Z count as a-z.
    """
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = int(starts[low])
        high = max(low + 1, int(np.searchsorted(ends, origin + SEGMENT_BYTES, "right")))
        part = data[origin : int(ends[high - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        first, last = starts[low:high] - origin, ends[low:high] - origin
        hashes[low:high] = (sums[last] - sums[first]) * _power_table(pow(_BASE, -1, 2**64), len(part) + 1)[first]
        low = high
    return mix(hashes)


def word_spans(data: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that `breaks` doesn't mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


class WordBatch:
    """The words of several texts: `hashes` in order, those of text i at ``bounds[i]:bounds[i + 1]``.

    A-Z count as a-z.  `breaks` is SPACE or NOT_IN_TERMS; with `prefix`, only so many first bytes count.
    """

    def __init__(self, texts: list[bytes], breaks: np.ndarray = SPACE, prefix: int | None = None) -> None:
        data = np.frombuffer(b" ".join(texts), np.uint8)
        starts, ends = word_spans(data, breaks)
        if prefix:
            ends = np.minimum(ends, starts + prefix)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(starts, offsets)
        self.hashes = span_hashes(data, starts, ends, fold_case=True)

    def owners(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches of about `size` text bytes, with the texts as UTF-8; null counts as empty."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
            part = batch.slice(low, high - low)
            yield part, part.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()
            low = high
