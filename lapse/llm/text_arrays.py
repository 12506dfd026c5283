"""Words of many texts as flat numpy arrays over their shared UTF-8 bytes.

Arrow hands a Spark task its texts as one byte buffer with offsets.  The
functions here find and hash words in that buffer without creating a Python
string per word, which keeps the per-word cost at a few nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, so that the arrays
# made for a slice stay small; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

ASCII_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Every ASCII byte that is no letter; bytes above 127 belong to letters.
ASCII_NON_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Hashes are polynomials in this odd base modulo 2**64, over random byte values.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for exponents below ``n``.

    Tables for slices of the usual size are kept; those for longer texts are made anew.
    """
    if len(_powers["up"]) >= n:
        return _powers["up"], _powers["down"]
    made = []
    for base in (_BASE, _INVERSE):
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= SLICE_BYTES + 1:
        _powers["up"], _powers["down"] = made
    return made[0], made[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """Texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Spans:
    """Byte ranges in a ``Texts``, in order, with the text each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def texts_of(column: pa.Array, unicode_lower: bool = False) -> Texts:
    """The texts of an Arrow string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if unicode_lower:
        column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    which = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(which)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def find_words(texts: Texts, separators: bytes = ASCII_SPACE) -> Spans:
    """Maximal runs of bytes that are no separators, none reaching over a text's end."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = table[texts.data]
    before = np.concatenate([[False], inside[:-1]])
    before[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before)
    # A word ends where the next byte is a separator or another text begins.
    after = inside.copy()
    after[texts.offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return Spans(starts, ends, np.searchsorted(texts.offsets, starts, side="right") - 1)


class SpanHasher:
    """64-bit hashes of any byte ranges of a ``Texts``; equal bytes have equal hashes."""

    def __init__(self, texts: Texts):
        up, self._down = _power_tables(len(texts.data) + 1)
        self._sums = np.zeros(len(texts.data) + 1, np.uint64)
        values = _BYTE_VALUES[texts.data]
        values *= up[: len(values)]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def hash_text(text: str) -> int:
    """The hash that ``SpanHasher`` gives to this text."""
    data = np.frombuffer(text.encode(), np.uint8)
    texts = Texts(data, np.array([0, len(data)]))
    return int(SpanHasher(texts)(np.array([0]), np.array([len(data)]))[0])


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    if len(keys):
        same[1:-1] = keys[order][1:] == keys[order][:-1]
    many, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    many[order] = same[1:] | same[:-1]
    again[order] = same[:-1]
    return many, again
