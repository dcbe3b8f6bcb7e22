"""Helpers for building small test inputs and comparing results."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

RUN_DATE = date(2024, 4, 1)
BATCH_DATE = date(2024, 3, 31)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows. Missing fields are null."""
    columns = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    fields = {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_table(data_dir, table, rows, part=0):
    """Write one Parquet part file to a table under ``data_dir`` and return the table path."""
    path = Path(table.path(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table.schema, rows), path / f"part-{part}.parquet"
    )
    return str(path)


def make_party_row(rec_no, *slots, load_date=date(2024, 3, 1), captured_at=None):
    """Build a party row from (custno, town, postcode, state_id, addref) slot tuples."""
    row = {"rec_no": rec_no, "load_date": load_date, "captured_at": captured_at}
    for slot_no, slot in enumerate(slots, 1):
        field_names = ("custno", "town", "postcode", "state_id", "addref")
        row |= {f"{name}{slot_no}": value for name, value in zip(field_names, slot)}
    return row


def make_host_record(*slots, filler=b"\x40"):
    """Build a raw EBCDIC party record from slot tuples. ``addref`` is an int or six raw bytes."""
    record = bytearray(filler * 8254)
    for index, (*texts, addref) in enumerate(
        [*slots, *[("", "", "", "", 0)] * (5 - len(slots))]
    ):
        for text, start, width in zip(texts, (0, 406, 456, 466), (11, 30, 5, 2)):
            pos = start + 621 * index
            record[pos : pos + width] = (
                (text or "")[:width].ljust(width).encode("cp037", "replace")
            )
        if isinstance(addref, int):
            addref = bytes.fromhex(
                f"{abs(addref) % 10**11:011d}{'D' if addref < 0 else 'C'}"
            )
        record[8224 + 6 * index : 8230 + 6 * index] = addref or b"\x40" * 6
    return bytes(record)


def make_address_line(
    custno, addref, name="", house="", street="", city="", state="", postcode=""
):
    """Build a fixed-width address line. ``state`` is the state code followed by the state ID."""
    widths = (12, 12, 40, 164, 15, 25, 5, 9, 10)
    values = (custno, addref, name, house, street, city, state, postcode, "MALAYSIA")
    return "".join(
        (value or "")[:width].ljust(width) for value, width in zip(values, widths)
    )


def read_output_bytes(path):
    """Return the contents of an output's part files, concatenated in filename order."""
    return b"".join(part.read_bytes() for part in sorted(Path(path).glob("part-*")))


def read_output_lines(path):
    return read_output_bytes(path).decode().split("\n")[:-1]


def list_visible_entries(directory):
    """List directory entries in name order, excluding those Spark treats as hidden."""
    return sorted(
        entry.name for entry in Path(directory).iterdir() if entry.name[0] not in "._"
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected_rows):
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(tuple, expected_rows))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def assert_matches_sql(df, sql, data_dir):
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes
    assert_same_rows(df, rows)


def get_executed_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_executed_plans(spark, job):
    """Run a job and return the final physical plans of all its queries as a single string."""
    listener_bus = spark._jsc.sc().listenerBus()
    shared_state = spark._jsparkSession.sharedState()
    label = f"plans of {uuid.uuid4()}"
    spark.sparkContext.setJobDescription(label)
    try:
        job().write.format("noop").mode("append").save()
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    executions = shared_state.statusStore().executionsList().takeRight(100)
    matching = (
        e
        for e in map(executions.apply, range(executions.size()))
        if e.description() == label
    )
    return "\n".join(
        e.physicalPlanDescription().split("== Initial Plan ==")[0] for e in matching
    )


def count_shuffled_rows(spark, job):
    """Run a job and return the number of records written by each shuffle stage."""
    sc = spark.sparkContext
    job_group = str(uuid.uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job().write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted(
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    )
    # Skipped stages write nothing and are soon evicted from the status store in a long session.
    executed = [
        s for s in map(tracker.getStageInfo, stage_ids) if s and s.numCompletedTasks
    ]
    counts = (
        status_store.lastStageAttempt(s.stageId).shuffleWriteRecords() for s in executed
    )
    return [n_rows for n_rows in counts if n_rows]


def run_checks_concurrently(request, check):
    """Run ``check`` on the ``query`` of every selected test that uses the requesting fixture.

    Query planning dominates Spark's runtime on small tables, so the checks run in a thread pool.
    Returns a dict mapping each query to its future.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [item.callspec.params["query"] for item in tests]
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check, query) for query in queries}


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(previous[j] + (char_a != char_b), previous[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def brute_force_components(edges):
    """Find connected components by merging sets; return (node, minimum node, size) tuples."""
    groups = {}
    for a, b in edges:
        smaller, larger = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group) for group in {id(g): g for g in groups.values()}.values()
    }
    return [(node, min_nodes[id(group)], len(group)) for node, group in groups.items()]
