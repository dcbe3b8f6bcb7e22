"""Cosine comparisons of bounded sets of vectors inside tasks, in double precision."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from greenbar.llm.arrays import find_run_starts

_PATH_BITS = 62


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Return finite, non-zero vectors of one length as the rows of a matrix, scaled to length 1."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def iter_key_batches(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each ``key`` of a sorted partition, ``max_rows`` or fewer at a time."""
    held = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        bounds = pairwise([*find_run_starts(rows[key].to_numpy()).tolist(), len(rows)])
        starts = [start for low, high in bounds for start in range(low, high, max_rows)]
        yield from (rows[start:stop] for start, stop in pairwise(starts))
        held = [rows[starts[-1] :]]
    yield from held


def compute_tree_paths(vectors: pa.Array, n_trees: int, seed: int) -> pa.ListArray:
    """Return, per tree, the sides of its random hyperplanes on which a vector lies, as a number."""
    paths = np.zeros((len(vectors), n_trees), np.int64)
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        units = to_unit_matrix(vectors.take(rows))
        for tree in range(n_trees):
            planes = np.random.default_rng([seed, tree]).standard_normal(
                (length, _PATH_BITS)
            )
            paths[rows, tree] = (units @ planes > 0) @ (1 << np.arange(_PATH_BITS))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * n_trees, paths.ravel()
    )


def find_neighbour_candidates(
    meeting: pa.RecordBatch, threshold: float, n_neighbours: int, max_neighbours: int
) -> pa.RecordBatch:
    """Compare the vectors of a meeting, and return what each ``node`` learns of an ``other``.

    It is offered its nearest ``n_neighbours`` and its links, up to ``max_neighbours``, if their
    ``cosine`` beats its ``floor``. Rows without a cosine tie together what links connect here, so
    a link counts even if the lists at both its ends are full.
    """
    nodes = meeting["node"].to_numpy()
    units = to_unit_matrix(meeting["vector"])
    cosines = units @ units.T
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= threshold
    n_offered = np.minimum(
        np.clip(is_link.sum(axis=1), n_neighbours, max_neighbours), len(nodes)
    )
    nearest = np.argsort(-cosines, axis=1)[:, : n_offered.max()]
    nearness = np.take_along_axis(cosines, nearest, axis=1)
    is_offered = np.arange(nearest.shape[1]) < n_offered[:, None]
    row, rank = np.nonzero(
        is_offered & (nearness > meeting["floor"].to_numpy()[:, None])
    )

    tied, root = _spanning_edges(is_link)
    cosine = np.concatenate([nearness[row, rank], np.full(len(tied), np.nan)])
    return pa.record_batch(
        {
            "node": nodes[np.concatenate([row, tied])],
            "other": nodes[np.concatenate([nearest[row, rank], root])],
            "cosine": pa.array(cosine, from_pandas=True),
        }
    )


def count_links(
    queries: pa.RecordBatch, targets: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Return each query ``node`` that is linked with ``targets`` other than itself.

    ``n_vectors`` is their number, and ``n_links`` the sum of their ``weight``.
    """
    is_link = (
        to_unit_matrix(queries["vector"]) @ to_unit_matrix(targets["vector"]).T
        >= threshold
    )
    is_link &= queries["node"].to_numpy()[:, None] != targets["node"].to_numpy()
    linked = np.flatnonzero(is_link.any(axis=1))
    return pa.record_batch(
        {
            "node": queries["node"].take(linked),
            "n_vectors": is_link[linked].sum(axis=1),
            "n_links": is_link[linked] @ targets["weight"].to_numpy(),
        }
    )


def within_reach(balls: pa.RecordBatch, points: pa.RecordBatch) -> pa.RecordBatch:
    """Pair balls with each ``node`` of another component that lies in them.

    A ball holds the vectors whose cosine to its ``centre`` is at least its ``reach``.
    """
    cosines = to_unit_matrix(balls["centre"]) @ to_unit_matrix(points["vector"]).T
    is_outsider = (
        balls["component"].to_numpy()[:, None] != points["component"].to_numpy()
    )
    ball, point = np.nonzero(
        is_outsider & (cosines >= balls["reach"].to_numpy()[:, None])
    )
    found = balls.select(["component", "is_core"]).take(ball)
    return found.append_column("node", points["node"].take(point))


def _spanning_edges(is_link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each linked row with the first row of its component."""
    a, b = np.nonzero(is_link)
    rows = np.arange(len(is_link))
    root = rows.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, a, root[b])
        root = root[root]
    return rows[root != rows], root[root != rows]
