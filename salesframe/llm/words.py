"""Words of whole columns of texts, found in their UTF-8 bytes at once.

All signs that separate words are ASCII, so no byte of a longer character is
taken for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
PART_BYTES = 8 << 20  # of text handled at a time, a longer text alone; bounds a task's memory


@dataclass
class Words:
    """All words of some texts, one after another."""

    data: np.ndarray  # their bytes, with one space after each word
    ends: np.ndarray  # where in ``data`` each word's space stands
    per_text: np.ndarray  # how many belong to each text
    piece: np.ndarray  # a number that words share if no cut lies between them

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends

    def strings(self) -> pa.Array:
        """Each word with the space after it."""
        offsets = np.concatenate([[0], self.ends + 1]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.ends), pa.py_buffer(offsets), pa.py_buffer(self.data))


def words_of(texts: pa.Array, spaces: bytes = SPACES, cuts: bytes = b"") -> Words:
    """The words of ``texts`` with A to Z in lower case. ``spaces`` and ``cuts``
    separate words; a cut, or the end of a text, also ends a piece. Null is empty."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), end, nothing)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    raw = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    letters = np.arange(256, dtype=np.uint8)
    letters[ord("A"):ord("Z") + 1] += 32
    letters[list(spaces + cuts + b"\n")] = 32
    data = letters[raw]
    between = data == 32
    stops = np.flatnonzero(between[1:] & ~between[:-1]) + 1  # the first sign after each word
    keep = ~between
    keep[stops] = True
    cutting = np.zeros(256, bool)
    cutting[list(cuts)] = True
    marks = np.flatnonzero(cutting[raw]) if cuts else np.empty(0, np.int64)
    text = np.searchsorted(offsets[1:] - offsets[0], stops, side="right")
    data = data[keep]
    return Words(data, np.flatnonzero(data == 32), np.bincount(text, minlength=len(texts)),
                 np.searchsorted(marks, stops) + text)


def in_parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``size`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield texts[a:b]
