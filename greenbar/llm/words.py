"""Words: runs of characters other than ASCII white space, as columns and as arrays in tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from greenbar.llm.arrays import (
    get_element_indices,
    mix64,
    counts_to_offsets,
    get_utf8_buffers,
)

WHITE_SPACE = r"\x20\x09-\x0D"

# Any odd number has an inverse modulo 2**64, which lets a sum of its powers be shifted back.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Return the array of a text's words; a null text has none."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+"), 0
    )


class Words:
    """The words of several texts, numbered straight through.

    ``starts`` and ``ends`` are their positions in ``data``. Text ``i`` has ``counts[i]`` words,
    beginning with number ``first[i]``, and its bytes begin at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = get_utf8_buffers(texts)
        blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        edge = np.ones(len(blank) + 1, bool)
        edge[1:-1] = blank[1:] != blank[:-1]
        edge[self.offsets] = True
        self.starts = np.flatnonzero(edge[:-1] & ~blank)
        self.ends = np.flatnonzero(edge[1:] & ~blank) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, which is read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        word, block = get_element_indices(n_blocks)
        at = self.starts[word] + 8 * block
        n_left = self.ends[word] - at
        blocks = mix64(eight_from[at] & _BYTE_MASKS[np.minimum(n_left, 8)])
        sums = np.cumsum(mix64(blocks + n_left.view(np.uint64)))
        return np.diff(sums[counts_to_offsets(n_blocks)[1:] - 1], prepend=np.uint64(0))


class RollingHash:
    """Hashes any run of consecutive words in constant time, wherever it stands."""

    def __init__(self, words: Words) -> None:
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(len(hashes), _BASE_INVERSE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the hashes of the words from each ``start`` up to, but without, its ``stop``."""
        return mix64((self._sums[stop] - self._sums[start]) * self._inverses[start])
