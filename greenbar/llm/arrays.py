"""Array helpers for the work inside tasks. They handle many rows in each call."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# A look-up in a ``Memo`` passes over all that it holds, so its users take larger slices.
CACHE_SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 48 << 20


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> list[slice]:
    """Divide rows into runs that hold at most ``n_bytes`` of text beside their first row."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that none ends inside one of its small groups."""
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last = int(find_run_starts(rows[key].to_numpy())[-1])
        held = [rows[last:]]
        if last:
            yield rows[:last]
    yield from held


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the texts, end to end, and the offsets between them. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    """List each text's parts between rising byte positions, which must include all ``offsets``."""
    bounds = pa.py_buffer(cuts.astype(np.int32))
    parts = pa.StringArray.from_buffers(len(cuts) - 1, bounds, pa.py_buffer(data))
    return pa.ListArray.from_arrays(np.searchsorted(cuts, offsets), parts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return where lists of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_element_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths, return each element's list and its place in that list."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def build_list_array(row: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Gather ``values`` into a list for each of ``n_rows``, by their rising ``row`` numbers."""
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(n_rows + 1)), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Put arrays of one length side by side as the fields of a struct."""
    return pa.record_batch(fields).to_struct_array()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the positions at which any of the ``keys`` changes, the first one included."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the constants of the SplitMix64 generator."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


class TextLookup:
    """Numbers for a fixed set of short texts, in a hash table that lasts from call to call.

    A text is found by its length and its two ends, and then compared in full. Of texts that agree
    in these only the first is held, so the caller needs a way for those that are not found.
    Look-ups are fastest if the texts that are asked for most come first.
    """

    def __init__(self, texts: pa.ChunkedArray, numbers: pa.ChunkedArray) -> None:
        texts = texts.combine_chunks().cast(pa.string())
        hashes = pd.Index(self._hashes(texts))
        first = np.flatnonzero(~hashes.duplicated())
        self._index = hashes[first]
        self._texts = pa.concat_arrays([pa.array([""]), texts.take(first)])
        self._numbers = np.insert(numbers.to_numpy()[first], 0, 0)

    def look_up(self, texts: pa.Array) -> np.ndarray:
        """Return each text's number, or 0 if it is not held. No text may be null."""
        place = self._index.get_indexer(self._hashes(texts)) + 1
        is_held = pc.equal(self._texts.take(place), texts).to_numpy(
            zero_copy_only=False
        )
        return self._numbers[place] * is_held

    @staticmethod
    def _hashes(texts: pa.Array) -> np.ndarray:
        data, offsets = get_utf8_buffers(texts)
        eight_before = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
        lengths = np.diff(offsets).view(np.uint64)
        foreign_bits = 64 - 8 * np.minimum(lengths, 8)
        head = eight_before[offsets[:-1] + 8] << foreign_bits
        tail = eight_before[offsets[1:]] >> foreign_bits
        return mix64(head + lengths) ^ tail


class ArrayCache:
    """Remembers the results of a costly function of arrays, in about ``max_bytes`` of memory.

    When it is full it forgets the half that it learnt last, since frequent keys turn up early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def look_up(self, keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct keys, and which of them belongs to each key."""
        encoded = keys.dictionary_encode()
        distinct = encoded.dictionary
        known = self._learn(distinct[:0]) if self._known is None else self._known
        if known.nbytes > self._max_bytes:
            known = known[: len(known) // 2]
        asked = pc.index_in(known["key"], distinct)
        place = np.full(len(distinct), -1)
        place[asked.drop_null().to_numpy()] = np.flatnonzero(asked.is_valid())
        new = np.flatnonzero(place < 0)
        place[new] = len(known) + np.arange(len(new))
        self._known = pa.concat_batches([known, self._learn(distinct.take(new))])
        return self._known["result"].take(place), encoded.indices.to_numpy()

    def joined(self, keys: pa.ListArray) -> pa.ListArray:
        """Look up lists of keys whose results are lists, and join the results of each list."""
        results, which = self.look_up(keys.flatten())
        found = results.take(which)
        first_keys = counts_to_offsets(keys.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(found.offsets.take(first_keys), found.values)

    def _learn(self, keys: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "result": self._compute(keys)})
