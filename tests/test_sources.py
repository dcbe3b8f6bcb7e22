"""Tests for readers and writers: byte-exact output, ordering, and failure and rerun handling."""

import random
import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from greenbar.functions.layout import Field, Layout
from greenbar.sources import files, parquet, records, stored, text
from greenbar.sources.stored import KeyedTable, LookupTable, PartitionedTable
from greenbar.sources.tables import ADDRESS_MASTER
from greenbar.workspace import get_checkpoint_dir
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    read_output_bytes,
    read_output_lines,
    create_df,
    collect_rows,
    list_visible_entries,
)

LAYOUT = Layout(Field("n", 1, 3, "zero_filled"), Field("name", 5, 4), length=10)
DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


def failing(df):
    """Return a DataFrame with the schema of ``df`` that raises an error when evaluated."""
    return df.repartition(2).filter(
        F.assert_true(F.rand() < 0, "made to fail").isNull()
    )


def test_rerun_overwrites_output_and_archives_previous_version(spark, tmp_path):
    path = str(tmp_path / "out")
    parquet.sink_parquet(spark.range(3), path)
    parquet.sink_parquet(spark.range(5, 6), path)
    assert collect_rows(parquet.scan_parquet(spark, path, ["id"])) == [(5,)]
    (archived_path,) = (tmp_path / files.SUPERSEDED / "out").iterdir()
    assert pq.read_table(archived_path).num_rows == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    parquet.sink_parquet(spark.range(3), str(tmp_path / "old"))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="made to fail"):
            parquet.sink_parquet(failing(spark.range(9)), str(tmp_path / name))
    assert [entry.name for entry in tmp_path.iterdir()] == ["old"]
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3


def test_no_outputs_are_published_if_any_write_fails(spark, tmp_path):
    writers = {
        "bad": lambda path: parquet.sink_parquet(failing(spark.range(9)), path),
        "good": lambda path: parquet.sink_parquet(spark.range(9), path),
    }
    with pytest.raises(Exception, match="made to fail"):
        files.publish_outputs(spark, str(tmp_path), writers)
    assert list(tmp_path.iterdir()) == []


def test_only_specified_date_partitions_are_overwritten(spark, tmp_path):
    root = str(tmp_path / "days")
    schema = "v int, day date"
    parquet.sink_date_partitions(
        create_df(spark, schema, [(0, day) for day in DAYS]), root, "day"
    )
    parquet.sink_date_partitions(
        create_df(spark, schema, [(1, day) for day in DAYS[:2]]), root, "day", DAYS[1:]
    )
    assert_same_rows(spark.read.parquet(root), [(0, DAYS[0]), (1, DAYS[1])])
    # Add a corrupt Parquet file to verify that other partitions are not read.
    (tmp_path / "days" / "day=2024-03-01" / "part-9.parquet").write_bytes(b"broken")
    assert collect_rows(parquet.scan_partition(spark, root, day=DAYS[1])) == [
        (1, DAYS[1])
    ]


def test_missing_record_numbers_are_assigned_in_file_order(spark, tmp_path):
    for name, keys in {"b": [3, 4], "a": [2, 1]}.items():
        pq.write_table(
            create_arrow_table("ADDREF bigint", zip(keys)), tmp_path / f"{name}.parquet"
        )
    master_df = ADDRESS_MASTER.read(spark, str(tmp_path))
    assert master_df.columns == ["rec_no", "addref"]
    assert_same_rows(master_df, enumerate((key.zfill(11) for key in "2134"), 1))


def test_stage_table_overwrites_unless_replace_is_false(spark):
    parquet.stage_table(spark.range(1), "stage")
    parquet.stage_table(spark.range(2), "stage")
    with pytest.raises(AnalysisException):
        parquet.stage_table(spark.range(3), "stage", replace=False)
    assert spark.sql("SELECT * FROM stage").count() == 2


def test_scan_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = [random.Random(n).choice([f"{n} é", "", f"{n}\rx"]) for n in range(900)]
    for name, file_lines in {"1.txt": lines[:20], "2.txt": lines[20:]}.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
    assert_same_rows(text.scan_lines(session, str(tmp_path)), enumerate(lines, 1))


@pytest.mark.parametrize("code_page", [None, "cp037"])
def test_fixed_width_records_round_trip(scattered, tmp_path, code_page):
    names = ["Ab", "ÿé\x00\x85", "too long", ""]
    rows = [(n, names[n % 4]) for n in range(1, 101)]
    path = str(tmp_path / "with space %41")
    df = create_df(scattered, "n int, name string", rows[::-1])
    records.sink_fixed_records(df, path, LAYOUT, ["n"], code_page)
    expected_lines = [f"{n:03d} {name:4.4}  " for n, name in rows]
    if code_page:
        assert read_output_bytes(path) == "".join(expected_lines).encode(code_page)
        assert records.scan_raw_records(scattered, path, LAYOUT.length).count() == 100
        result_df = records.scan_binary_records(scattered, path, LAYOUT, code_page)
    else:
        assert read_output_lines(path) == expected_lines
        result_df = text.scan_fixed_width(scattered, path, LAYOUT)
    assert_same_rows(
        result_df, [(n, f"{n:03d}", name[:4].strip(" ")) for n, name in rows]
    )


@pytest.mark.parametrize("stretch_bytes", [75, records.SPLIT_BYTES])
def test_scan_raw_records_handles_empty_and_truncated_files(
    spark, tmp_path, stretch_bytes
):
    data = random.Random(2).randbytes(1003)
    for name, content in {"a %41": data[:200], "b": b"", "c": data[200:]}.items():
        (tmp_path / name).write_bytes(content)
    raw_df = records.scan_raw_records(spark, str(tmp_path), 10, stretch_bytes)
    assert_same_rows(raw_df, [(n + 1, data[10 * n : 10 * n + 10]) for n in range(101)])
    assert collect_rows(
        records.short_records(records.decode_records(raw_df, LAYOUT))
    ) == [(101, data[-3:])]


@pytest.mark.parametrize("stretch_bytes", [10, records.SPLIT_BYTES])
def test_scan_raw_records_recurses_and_skips_hidden_and_in_progress_files(
    spark, tmp_path, stretch_bytes
):
    names = [
        "a.dat._COPYING_",
        "_hidden/x.dat",
        ".b.dat",
        "b.dat",
        "day=1/c.dat",
        "day=2/e/d.dat",
    ]
    for n, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes([n]) * 20)
    raw_df = records.scan_raw_records(spark, str(tmp_path), 10, stretch_bytes)
    assert_same_rows(
        raw_df, enumerate((bytes([n]) * 10 for n in (3, 3, 4, 4, 5, 5)), 1)
    )


def test_truncated_file_is_rejected_unless_allow_short_is_set(spark, tmp_path):
    (tmp_path / "cut.dat").write_bytes(b"@" * 19)
    with pytest.raises(ValueError, match="cut.dat ends inside a record"):
        records.scan_binary_records(spark, str(tmp_path), LAYOUT)
    result_df = records.scan_binary_records(
        spark, str(tmp_path), LAYOUT, allow_short=True
    )
    assert_same_rows(
        result_df.select("rec_no", "short_record"), [(1, None), (2, b"@" * 9)]
    )


def test_unit_reports_are_partitioned_by_unit_in_print_order(scattered, tmp_path):
    units = ["U1", "u1", "", " ", None, "_none", "../x", "澄"]
    rows = [(unit, n // 9, n % 9, f"{unit!r} {n}") for unit in units for n in range(60)]
    random.Random(4).shuffle(rows)
    lines_df = create_df(
        scattered, "org string, page int, line_no int, line string", rows
    )
    text.sink_unit_reports(lines_df, str(tmp_path / "out"), "org")
    lines_by_partition = {
        name: read_output_lines(tmp_path / "out" / name)
        for name in list_visible_entries(tmp_path / "out")
    }
    assert sorted(lines_by_partition.values()) == sorted(
        [f"{u!r} {n}" for n in range(60)] for u in units
    )
    assert lines_by_partition["unit=U1"][0] == "'U1' 0"


def test_upserts_are_preserved_after_compaction_and_failed_write(spark, tmp_path):
    def make_df(*pairs):
        return create_df(spark, "k int, v string", pairs)

    table = KeyedTable(
        spark, str(tmp_path / "t"), make_df().schema, ["k"], max_change_sets=3
    )
    assert not table.exists() and table.read().isEmpty()
    expected = {1: "loaded", None: "loaded", 9: "loaded"}
    table.replace(make_df(*expected.items()))
    initial_df = table.read()
    for change_set in ({1: "a", 2: "a"}, {None: "b", 2: None}, {3: "c"}, {1: "d"}):
        table.upsert(make_df(*change_set.items()))
        expected |= change_set
        assert_same_rows(table.read(), expected.items())
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(failing(make_df((1, "lost"))))
    assert_same_rows(table.read(), expected.items())
    assert {value for _, value in collect_rows(initial_df)} == {"loaded"}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_upsert_filesystem_calls_do_not_grow_with_generation_count(
    spark, tmp_path, monkeypatch
):
    df = create_df(spark, "k int", [(1,)])
    resolve_calls = []
    original_resolve = files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda *args: resolve_calls.append(args) or original_resolve(*args),
    )
    monkeypatch.delattr(stored, "list_names")

    def count_resolve_calls(n_generations):
        table_dir = tmp_path / str(n_generations)
        KeyedTable(spark, str(table_dir), df.schema, ["k"]).upsert(df, batch_id=7)
        for generation in range(2, n_generations):
            (table_dir / f"{generation:010d}").mkdir()
        shutil.copytree(table_dir / f"{1:010d}", table_dir / f"{n_generations:010d}")
        table = KeyedTable(spark, str(table_dir), df.schema, ["k"])
        assert table.has_applied(7)
        resolve_calls.clear()
        assert not table.has_applied(8)
        table.upsert(df, batch_id=8)
        assert list_visible_entries(table_dir)[-1] == f"{n_generations + 1:010d}"
        return len(resolve_calls)

    assert count_resolve_calls(10) == count_resolve_calls(5_000)


def test_small_change_sets_are_compacted_without_rewriting_base_files(spark, tmp_path):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("v"))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], max_change_sets=3)
    table.replace(df)
    base_files = set(table.read().inputFiles())
    for n in range(6):
        table.upsert(create_df(spark, "id bigint, v bigint", [(n % 4, n)]))
    assert base_files < set(table.read().inputFiles())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read().filter("id < 4"), [(0, 4), (1, 5), (2, 2), (3, 3)])


def test_lookup_reads_only_buckets_for_requested_keys(spark, tmp_path):
    df = spark.range(500).selectExpr("nullif(id, 0) AS k", "id AS v")
    table = LookupTable(spark, str(tmp_path), df.schema, "k")
    table.replace(df, n_buckets=20)
    matched_df = table.rows_for(create_df(spark, "k bigint", [(7,), (None,), (999,)]))
    assert_same_rows(matched_df, [(7, 7), (None, 0)])
    assert len(matched_df.inputFiles()) <= 3


def test_update_rewrites_only_target_partition(spark, tmp_path):
    initial_df = create_df(spark, "k int, v int", [(1, 0), (1, 0), (2, 0)])
    table = PartitionedTable(spark, str(tmp_path / "t"), initial_df.schema, F.col("k"))
    table.replace(initial_df)
    initial_files = set(table.read().inputFiles())
    for partition in (1, 1, 7):
        table.update(partition, lambda df: df.withColumn("v", F.col("v") + 1))
    with pytest.raises(Exception, match="made to fail"):
        table.update(2, failing)
    assert_same_rows(table.read(), [(1, 2), (1, 2), (2, 0)])
    assert len(initial_files & set(table.read().inputFiles())) == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
