"""Streams give the batch result whatever the order, the batching and the restarts."""

import os
import shutil
import time
from pathlib import Path

import pytest

from greenbar.plans.address.sql import HOST_SLOTS
from greenbar.plans.phone.sql import CURRENT_PHONES, DATED_PHONES
from greenbar.plans.staff.batches import run_batch_delivery
from greenbar.plans.staff.exceptions import get_feed_paths
from greenbar.sources.tables import (
    ADDRESS_MASTER,
    PARTY_RECORDS,
    PARTY_WIDE,
    PHONE_RECORDS,
    STAFF_MATCHED,
    STAFF_NOT_FOUND,
    TAG_ERRORS,
)
from greenbar.streaming import party, sql
from greenbar.streaming.phone import current_phone_stream
from greenbar.streaming.staff import exception_totals_stream
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    run_checks_concurrently,
    make_party_row,
    run_sql,
    write_table,
)

# Each stream with the tables that arrive and the result that it must end with.
STREAMS = {
    party.slot_extract_stream: ([PARTY_RECORDS], HOST_SLOTS),
    party.address_updates_stream: ([PARTY_WIDE], sql.CURRENT_ADDRESS_UPDATES),
    party.latest_address_stream: ([PARTY_WIDE], sql.LATEST_ADDRESSES),
    party.feed_volume_stream: ([PARTY_WIDE], sql.FEED_VOLUMES),
    exception_totals_stream: (
        [STAFF_NOT_FOUND, STAFF_MATCHED, TAG_ERRORS],
        sql.EXCEPTION_TOTALS,
    ),
    current_phone_stream: ([PHONE_RECORDS], CURRENT_PHONES),
}
QUARANTINE_OUTPUTS = {
    party.slot_extract_stream: (
        "short_records",
        "party_records WHERE octet_length(raw_record) < 8254",
    ),
    current_phone_stream: (
        "skipped_records",
        f"({DATED_PHONES}) WHERE upddate IS NULL OR trim(coalesce(custno, ''), ' ') = ''",
    ),
}


def copy_input_part(source, arrivals, part):
    for path in Path(source).glob(f"*/part-{part}.parquet"):
        (arrivals / path.parent.name).mkdir(exist_ok=True)
        delivered = shutil.copyfile(path, arrivals / path.parent.name / path.name)
        # Files are dated a month apart, so the parts that come late are also old.
        written_at = time.time() - (3 - part) * 30 * 86400
        os.utime(delivered, (written_at, written_at))


def delete_last_commit(output):
    """Leave things as after a crash between storing a micro-batch and recording that it is done."""
    for commits in output.glob("*_progress/commits"):
        last = max(int(entry.name) for entry in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_restarts(request, scattered, odd_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("streams")
    fixed_options = {
        party.address_updates_stream: {"master_path": ADDRESS_MASTER.path(odd_dir)},
        exception_totals_stream: {"run_date": RUN_DATE},
    }

    def check(stream):
        feeds, expected = STREAMS[stream]
        arrivals = base / f"{stream.__name__}_in"
        output = base / f"{stream.__name__}_out"
        arrivals.mkdir()

        def catch_up():
            paths = (feed.path(str(arrivals)) for feed in feeds)
            options = {"output": str(output), "max_files": 1} | fixed_options.get(
                stream, {}
            )
            return stream(scattered, *paths, **options).catch_up()

        copy_input_part(odd_dir, arrivals, 2)
        assert not catch_up().isEmpty()
        delete_last_commit(output)
        copy_input_part(odd_dir, arrivals, 0)
        copy_input_part(odd_dir, arrivals, 1)
        catch_up()
        assert_matches_sql(catch_up(), expected, odd_dir)
        if stream in QUARANTINE_OUTPUTS:
            name, rows = QUARANTINE_OUTPUTS[stream]
            n_stored = scattered.read.parquet(str(output / name)).count()
            assert [(n_stored,)] == run_sql(f"SELECT count(*) FROM {rows}", odd_dir)[1]

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("query", STREAMS)
def test_result_survives_restarts_and_a_repeated_batch(after_restarts, query):
    after_restarts[query].result()


def test_late_first_record_withdraws_an_update_while_running(spark, tmp_path):
    known = (1, "C1", "00000000001", "ALDER", "JOH", "01", "10000", "", "MALAYSIA")
    master = write_table(tmp_path, ADDRESS_MASTER, [known])
    arrivals = write_table(tmp_path, PARTY_WIDE, [])
    job = party.address_updates_stream(spark, arrivals, master, str(tmp_path / "out"))
    (query,) = job.start("100 milliseconds")
    try:
        for rec_no, town, standing in (
            (5, "BIRCH", ["BIRCH"]),
            (2, "ALDER", []),
            (3, "CEDAR", []),
        ):
            row = make_party_row(rec_no, ("C1", town, "10000", "01", 1))
            finished = (
                Path(write_table(tmp_path / "sender", PARTY_WIDE, [row]))
                / "part-0.parquet"
            )
            finished.rename(Path(arrivals) / f"{rec_no}.parquet")
            # The first wait may end with a look that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [update.town for update in job.result().collect()] == standing
    finally:
        query.stop()


def test_feeds_may_arrive_in_a_folder_per_batch(spark, small_data_dir, tmp_path):
    store, (*dated, tag_errors) = str(tmp_path / "store"), get_feed_paths(
        small_data_dir
    )
    run_batch_delivery(spark, *dated, store)
    paths = *get_feed_paths(store)[:2], tag_errors
    totals = exception_totals_stream(spark, *paths, str(tmp_path), RUN_DATE).catch_up()
    assert_matches_sql(totals, sql.EXCEPTION_TOTALS, small_data_dir)


def test_state_is_kept_on_disk_without_changing_the_session(spark, tmp_path):
    session = spark.newSession()
    before = spark.newSession().conf.getAll
    phone = {"custno": "C1", "updtyy": 2020, "updtmm": 1, "updtdd": 1}
    arrivals = write_table(tmp_path, PHONE_RECORDS, [phone])
    current_phone_stream(session, arrivals, str(tmp_path)).catch_up()
    assert (
        "RocksDB"
        in (tmp_path / "current_phones_progress" / "offsets" / "0").read_text()
    )
    assert session.conf.getAll == before
