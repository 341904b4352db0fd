"""Texts as independent zstandard frames that can be read from any position.

A framed text is a list of frames, each a complete zstandard frame of at most a
fixed number of code points, with the number of code points up to its end. Any
part of the text is reached by decompressing only the frames that it begins and
ends in; whole frames can be moved or joined without decompressing them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import zstandard

UNITS_PER_FRAME = 1 << 16


class Framed(NamedTuple):
    """Frames of a text, and the code points from its start to the end of each frame."""

    frames: list[bytes]
    ends: list[int]

    @property
    def units(self) -> int:
        return self.ends[-1] if self.ends else 0


class FrameCodec:
    """Makes, cuts, joins and reads framed texts. One per task: it holds the compression buffers."""

    def __init__(self, units_per_frame: int = UNITS_PER_FRAME, level: int = 3):
        self.size = units_per_frame
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def store(self, text: str) -> Framed:
        starts = range(0, len(text), self.size)
        return Framed([self.compress(text[a : a + self.size].encode()) for a in starts], [min(a + self.size, len(text)) for a in starts])

    def part(self, text: Framed, start: int, end: int) -> Framed:
        """The code points from ``start`` to ``end``: whole frames as they are, cut ones compressed anew."""
        frames, ends = [], []
        k = bisect_right(text.ends, start)
        while start < end:
            first, last = text.ends[k - 1] if k else 0, text.ends[k]
            stop = min(end, last)
            whole = start == first and stop == last
            frames.append(text.frames[k] if whole else self.compress(self._frame(text, k)[start - first : stop - first].encode()))
            ends.append(stop - start + (ends[-1] if ends else 0))
            start, k = stop, k + 1
        return Framed(frames, ends)

    @staticmethod
    def joined(*texts: Framed) -> Framed:
        frames, ends, before = [], [], 0
        for text in texts:
            frames += text.frames
            ends += [before + x for x in text.ends]
            before += text.units
        return Framed(frames, ends)

    def read(self, text: Framed, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The code points from ``start`` to ``end`` in order, one frame at a time."""
        end = text.units if end is None else end
        k = bisect_right(text.ends, start)
        while start < end:
            first, stop = text.ends[k - 1] if k else 0, min(end, text.ends[k])
            yield self._frame(text, k)[start - first : stop - first]
            start, k = stop, k + 1

    def places(self, text: Framed, signs: tuple[str, ...]) -> dict[str, int]:
        """Where each of the ``signs`` that the text contains occurs first, also across the ends of frames."""
        found, before, position = {}, "", 0
        overlap = max(map(len, signs)) - 1
        for piece in self.read(text):
            piece = before + piece
            for sign in signs:
                if sign not in found and (k := piece.find(sign)) >= 0:
                    found[sign] = position + k
            before = piece[-overlap:] if overlap else ""
            position += len(piece) - len(before)
        return found

    def _frame(self, text: Framed, k: int) -> str:
        return self.decompress(text.frames[k]).decode()
