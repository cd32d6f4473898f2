"""Words, word hashes and shingle sets of whole texts, computed with numpy.

A word is a run of characters other than space and U+0009 to U+000D.  All of
these separators are single bytes in UTF-8, so the functions work on bytes,
on many texts at a time.  Hashes depend on nothing but the words, so every
task of every run computes the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
WORD_BYTES = re.compile(WORD.encode())
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bytes of text handled together; a longer text is handled alone.
TOGETHER = 1 << 20

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD1342543DE82EF95,
     0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], dtype=np.uint64)


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one mapping of 64-bit values; seeds give different orders."""
    x = values * _ODD[seed % 8]
    x ^= x >> np.uint64(32)
    x *= _ODD[(seed + 1) % 8]
    x ^= x >> np.uint64(29)
    return x


class Words:
    """All words of many texts: where they lie in ``joined``, their hashes and each text's ``counts``.

    ``in_word`` says for each byte whether it belongs to words; line feeds never do.
    """

    def __init__(self, texts: list[bytes], in_word: np.ndarray = _IN_WORD):
        self.joined = b"\n" + b"\n".join(texts) + b"\n" + bytes(8)
        self.bytes = np.frombuffer(self.joined, dtype=np.uint8)[:-8]
        self.bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.inside = in_word[self.bytes]
        edges = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))

    def hashes(self) -> np.ndarray:
        left = self.ends - self.starts
        windows = np.ndarray((len(self.bytes),), "<u8", self.joined, strides=(1,))
        hashes = left.astype(np.uint64)
        hashes = scramble(hashes + (windows[self.starts] & _FIRST_BYTES[np.minimum(left, 8)]))
        rest, at = np.flatnonzero(left > 8), 8
        while len(rest):
            more = windows[self.starts[rest] + at] & _FIRST_BYTES[np.minimum(left[rest] - at, 8)]
            hashes[rest] = scramble(hashes[rest] + more, 1)
            at += 8
            rest = rest[left[rest] > at]
        return hashes

    def per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """Each text's number of bytes for which ``of_bytes`` is true."""
        sums = np.r_[0, np.cumsum(of_bytes)]
        return sums[self.bounds[1:] - 1] - sums[self.bounds[:-1]]


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's runs of ``width`` words, with repeats, and their number for each text.

    A text with fewer words is one run; one without words has none.
    """
    found = Words([t.translate(LOWER_ASCII) for t in texts])
    words, counts = found.hashes(), found.counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = max(len(words) - width + 1, 0)
    runs = np.full(total, width, dtype=np.uint64)
    for k in range(width):
        runs += words[k : k + total] * _ODD[k % 8]
        if k % 8 == 7:
            runs = scramble(runs)
    runs = scramble(runs, 2)
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short) or total != sizes.sum():
        offsets = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(firsts - offsets, sizes)
        runs = np.append(runs, np.zeros(width, dtype=np.uint64))[np.minimum(at, total)]
        for i in short:
            alone = np.array([counts[i]], dtype=np.uint64)
            for word in words[firsts[i] : firsts[i] + counts[i]]:
                alone = scramble(alone + word, 3)
            runs[offsets[i]] = alone[0]
    return runs, sizes


def distinct(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and their number."""
    ends = np.cumsum(sizes)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        values[start:end].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - sizes)[sizes > 0]] = True
    kept = np.r_[0, np.cumsum(keep)]
    return values[keep], kept[ends] - kept[ends - sizes]


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def text_batches(
    batches: Iterator[pa.RecordBatch], name: str, together: int = TOGETHER
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``together`` bytes of text, and their texts."""
    for batch in batches:
        texts = column_bytes(batch, name)
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= together or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
