"""Executor-side word shingling: similarity sketches, LSH banding and exact Jaccard checks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from greenbar.llm.arrays import (
    get_element_indices,
    mix64,
    counts_to_offsets,
    build_struct_array,
    find_run_starts,
)
from greenbar.llm.words import RollingHash, Words

_EMPTY = np.iinfo(np.uint64).max
# Hash bits per sketch value. The round number is stored above them, so earlier rounds sort first.
_VALUE_BITS = 48
# When few shingles remain active, rounds are batched up to this many samples per step.
_SAMPLES_PER_STEP = 50_000


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hash ``values`` with a ``doc`` index.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = Words(pc.ascii_lower(texts))
        n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        doc_idx, shingle_idx = get_element_indices(n_shingles)
        start = words.first[doc_idx] + shingle_idx
        stop = np.minimum(start + width, words.first[doc_idx + 1])
        values = RollingHash(words).between(start, stop)
        for low, high in pairwise(counts_to_offsets(n_shingles).tolist()):
            values[low:high].sort()
        distinct = find_run_starts(doc_idx, values)
        self.doc = doc_idx[distinct]
        self.values = values[distinct]
        self.sizes = np.bincount(self.doc, minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def __getitem__(self, doc_idx: int) -> np.ndarray:
        return self.values[self.offsets[doc_idx] : self.offsets[doc_idx + 1]]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set; equal sets have equal digests."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.doc, self.values)
        np.add.at(sums[1], self.doc, mix64(self.values))
        return pa.array([pair.tobytes() for pair in sums.T], pa.binary())

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return the fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one per row.

        Each of the first ``n_bins`` rounds hashes every shingle to a random bin, and a bin keeps
        the minimum from the earliest round that hits it. Each later round assigns all shingles to
        one bin, so every bin is eventually filled. A set stops as soon as its bins are full, which
        takes one round for a long text. Two sketches match in a bin with probability equal to the
        sets' Jaccard similarity, and the number of matching bins satisfies Chernoff bounds.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY, np.uint64)
        doc_idx = self.doc
        values = self.values
        next_round = 0
        while len(doc_idx):
            n_rounds = min(
                max(_SAMPLES_PER_STEP // len(doc_idx), 1), 2 * n_bins - next_round
            )
            rounds = np.arange(next_round, next_round + n_rounds, dtype=np.uint64)[
                :, None
            ]
            hashes = mix64(values ^ mix64(rounds))
            bins = np.where(
                rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds - n_bins
            )
            ranks = rounds << _VALUE_BITS | mix64(hashes) >> 64 - _VALUE_BITS
            flat_idx = doc_idx * n_bins + bins.view(np.int64)
            np.minimum.at(sketches.ravel(), flat_idx.ravel(), ranks.ravel())
            active = (sketches == _EMPTY).any(axis=1)[doc_idx]
            doc_idx = doc_idx[active]
            values = values[active]
            next_round = next_round + n_rounds
        return sketches


def describe_sets(
    texts: pa.Array, width: int, n_bands: int, band_rows: int
) -> pa.StructArray:
    """Return each text's ``n_shingles``, shingle set ``digest`` and per-band LSH ``buckets``."""
    sets = ShingleSets(texts, width)
    n_bins = n_bands * band_rows
    bin_hashes = mix64(sets.sketches(n_bins) ^ mix64(np.arange(n_bins)))
    buckets = bin_hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
    buckets = pa.ListArray.from_arrays(np.arange(len(texts) + 1) * n_bands, buckets)
    return build_struct_array(
        n_shingles=sets.sizes, digest=sets.digests(), buckets=buckets
    )


def list_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes."""
    sets = ShingleSets(texts, width)
    return pa.ListArray.from_arrays(sets.offsets, sets.values.view(np.int64))


def are_similar(
    texts: pa.Array, others: pa.Array, width: int, percent: int
) -> pa.Array:
    """Check whether each pair's exact Jaccard similarity is at least ``percent`` percent.

    A text that appears in several pairs is shingled only once.
    """
    encoded = pa.concat_arrays([texts, others]).dictionary_encode()
    sets = ShingleSets(encoded.dictionary, width)
    left, right = np.split(encoded.indices.to_numpy(), 2)
    overlaps = (
        np.intersect1d(sets[a], sets[b], assume_unique=True)
        for a, b in zip(left, right)
    )
    n_common = np.fromiter(map(len, overlaps), np.int64)
    return pa.array(
        100 * n_common >= percent * (sets.sizes[left] + sets.sizes[right] - n_common)
    )
