"""64-bit hashes of words and word sequences, computed with numpy in Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Words remembered by a task; hashing starts afresh beyond it, with the same results.
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """Hash of each word, computed once per task and word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word) >> 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)).view(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * MULTIPLIER
    return x ^ (x >> np.uint64(32))


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Hash of two runs of words in a row, from the hashes of each."""
    out = (first * MULTIPLIER + then) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; the whole sequence as one run if it is shorter, none if it is empty."""
    width = min(width, len(hashes))
    if width < 2:
        return hashes
    half = windows(hashes, width // 2)
    count = len(hashes) - width + 1
    out = joined(half[:count], half[width // 2 : width // 2 + count])
    return joined(out, hashes[width - 1 :]) if width % 2 else out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: Bits of an 8-byte number that its first 0 to 8 bytes fill.
FILLED = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
LONG_WORD = 64


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of ``text.split()``, eight bytes of all words at a time. They differ from those of ``WordHashes``."""
    word = ~SPACES[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    out = mix(lengths.astype(np.uint64))
    if len(out):
        for done in range(0, min(int(lengths.max()), LONG_WORD), 8):
            rest = np.flatnonzero(lengths > done) if done else slice(None)
            out[rest] = mix(out[rest] ^ (eights[starts[rest] + done] & FILLED[np.minimum(lengths[rest] - done, 8)]))
    for k in np.flatnonzero(lengths > LONG_WORD):
        out[k] = xxhash.xxh3_64_intdigest(text[starts[k] : starts[k] + lengths[k]])
    return out >> np.uint64(1)
