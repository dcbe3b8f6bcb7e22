"""Executor-side helpers for the graph operators. Each works on a bounded chunk of one partition."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's batches into chunks of ``n_rows``; the last may be shorter."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= n_rows:
            combined = pa.concat_batches(buffer)
            yield combined[:n_rows]
            buffer = [combined[n_rows:]]
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def chunk_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each ``node`` in the edges ``a``-``b`` to the ``root`` of its component in this chunk.

    The root is the node with the lowest priority hash (``lot_a`` or ``lot_b``), so overlapping
    chunks tend to choose the same root.
    """
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priorities[codes] = np.concatenate([edges["lot_a"], edges["lot_b"]])
    priority_order = np.argsort(priorities)
    a, b = np.split(np.argsort(priority_order)[codes], 2)
    parent = np.arange(len(priorities))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def resolve_chunk_pointers(pointers: pa.RecordBatch, chunk_idx: int) -> pa.RecordBatch:
    """Resolve each ``node`` to the last ``target`` reachable within its ``scope`` in this chunk.

    Pointer jumping covers the longest possible path, so any path left unresolved leads to a cycle.
    """
    n_rows = len(pointers)
    scopes = (
        pointers["scope"].dictionary_encode().indices.to_numpy().astype(np.int64) << 32
    )
    endpoints = pa.concat_arrays(
        [pointers["node"], pointers["target"]]
    ).dictionary_encode()
    nodes, targets = (
        pa.array(scopes + codes) for codes in np.split(endpoints.indices.to_numpy(), 2)
    )
    next_idx = np.array(pc.index_in(targets, nodes).fill_null(-1))
    last_idx = np.arange(n_rows)
    hops = np.ones(n_rows, dtype=np.int64)
    for _ in range(n_rows.bit_length()):
        unresolved = np.flatnonzero(next_idx >= 0)
        successors = next_idx[unresolved]
        hops[unresolved] += hops[successors]
        last_idx[unresolved] = last_idx[successors]
        next_idx[unresolved] = next_idx[successors]
    return pa.record_batch(
        {
            "scope": pointers["scope"],
            "node": pointers["node"],
            "target": pointers["target"].take(last_idx),
            "hops": hops,
            "in_loop": next_idx >= 0,
            "chunk": np.full(n_rows, chunk_idx),
        }
    )
