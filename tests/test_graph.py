"""Tests for connected components and pointer resolution.

Small chunk sizes force nearly all of the work to cross partition boundaries.
"""

import random
from itertools import pairwise

import pytest

from greenbar.operators.graph import CHUNK_ROWS, connected_components, resolve_pointers
from tests.support import assert_same_rows, brute_force_components, create_df


@pytest.mark.parametrize("chunk_rows", [6, CHUNK_ROWS])
def test_connected_components_handles_chain_star_and_isolated_nodes(
    scattered, chunk_rows
):
    rng = random.Random(5)
    nodes = [f"n{number}" for number in rng.sample(range(9000), 900)]
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], neighbor) for neighbor in nodes[400:700]),
        *(tuple(rng.sample(nodes[700:880], 2)) for _ in range(100)),
        *((node, node) for node in nodes[880:]),
        ("𠮷", "～"),
        ("x\x00a", "x\x00a"),
        ("x\x00b", "x\x00b"),
    ]
    df = create_df(scattered, "a string, b string", edges * 2)
    assert_same_rows(
        connected_components(df, "a", "b", chunk_rows), brute_force_components(edges)
    )


@pytest.mark.parametrize("chunk_rows", [9, CHUNK_ROWS])
def test_resolve_pointers_handles_long_chains_fan_in_and_cycles(scattered, chunk_rows):
    rng = random.Random(6)
    scopes = {
        "chain": dict(pairwise(range(200))),
        "loop": {n: (n + 1) % 37 for n in range(37)}
        | {n: n - 1 for n in range(37, 60)},
        "swap": {1: 2, 2: 1, 3: 4},
        "fan": dict.fromkeys(range(2, 80), 1) | {1: 0},
        "random": {n: rng.randrange(130) for n in range(120)},
        "x\x00a": {1: 2},
        "x\x00b": {2: 3},
    }

    def resolve_chain(pointers, node):
        for hops in range(1, len(pointers) + 1):
            node = pointers[node]
            if node not in pointers:
                return str(node), hops, False
        return None, None, True

    rows = [
        (scope, str(src), str(dst))
        for scope, pointers in scopes.items()
        for src, dst in pointers.items()
    ]
    df = create_df(scattered, "s string, old string, new string", rows)
    expected = [
        (scope, str(src), *resolve_chain(pointers, src))
        for scope, pointers in scopes.items()
        for src in pointers
    ]
    assert_same_rows(resolve_pointers(df, "s", "old", "new", chunk_rows), expected)
