import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from greenbar.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n, bits):
    axes = [F.shiftright("id", bits * axis) % (1 << bits) for axis in range(n)]
    cells = sorted(
        collect_rows(
            spark.range(1 << n * bits).select(hilbert_index(axes, bits), *axes)
        )
    )
    assert [cell[0] for cell in cells] == list(range(1 << n * bits))
    assert {
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) for a, b in pairwise(cells)
    } == {1}


@pytest.mark.parametrize("weight", [None, "n_chars"])
def test_shards_are_balanced_and_contiguous_with_nulls_and_skew(scattered, weight):
    rng = random.Random(1)
    rows = [
        (
            n,
            "",
            rng.choice(["en", "de", None]),
            None,
            rng.choice([None, rng.randint(1, 90)]),
        )
        for n in range(700)
    ]
    rows += [(None, None, "en", None, 40)] * 400
    docs_df = create_documents_df(scattered, rows)
    sharded_df = assign_shards(
        docs_df, ["lang", "source", "n_chars", "count"], 7, weight, ["doc_id"]
    )
    assert_same_rows(sharded_df.select(docs_df.columns[:5]), rows)

    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))
    shards = [[row for row in sorted_rows if row.shard == shard] for shard in range(7)]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    sizes = [
        sum(row.n_chars or 1 if weight else 1 for row in shard) for shard in shards
    ]
    assert all(abs(size - sum(sizes) / 7) < (90 if weight else 1) for size in sizes)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "exp(id % 64) AS x", "printf('site-%02d', id div 64) AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 16)
    bounds_df = shard_bounds(sharded_df, ["x", "y"])
    assert bounds_df.filter("exp(20) BETWEEN x.min AND x.max").count() == 4
    assert bounds_df.filter("'site-40' BETWEEN y.min AND y.max").count() == 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=5").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(256)]
