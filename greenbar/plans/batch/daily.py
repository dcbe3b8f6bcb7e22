"""Run the core jobs for one run date, with support for resuming an interrupted run.

A job is complete once its control record exists; the record is written after the job's outputs. A
job interrupted between the two is rerun and overwrites its outputs, so reruns are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.dates import get_batch_date
from greenbar.functions.host import EBCDIC
from greenbar.operators.report import ReportTemplate
from greenbar.plans.address.legacy import UPDATE_FILE, run_host_match
from greenbar.plans.address.rules import (
    HOST_RECORD_LENGTH,
    STANDARD_RULES,
    AddressRules,
)
from greenbar.plans.address.slots import SLOT_FILE, run_legacy_slot_extract
from greenbar.plans.branch.listing import LISTING, run_branch_listing
from greenbar.plans.phone.anniversary import EXTRACT, run_anniversary_extract
from greenbar.plans.staff.exceptions import get_feed_paths
from greenbar.plans.staff.report import REPORT_NAME, STAFF_REPORT, run_exception_report
from greenbar.sources.files import exists, publishing
from greenbar.sources.parquet import scan_output, scan_parquet, sink_parquet
from greenbar.sources.records import scan_raw_records
from greenbar.sources.tables import (
    ADDRESS_LINES,
    BRANCHES,
    PARTY_RECORDS,
    PHONE_RECORDS,
)
from greenbar.sources.text import get_report_path
from greenbar.workspace import run_concurrently


class MainOutput(NamedTuple):
    """The rows a job wrote and the records or lines read back from its output files."""

    written: DataFrame
    read_back: DataFrame


@dataclass(frozen=True)
class BatchRun:
    """A batch run for one date, configured by ``run_daily_batch``. Jobs write to ``output``."""

    spark: SparkSession
    data_dir: str
    folder: str
    run_date: date
    party_file: str | None
    master_file: str | None
    code_page: str
    rules: AddressRules
    template: ReportTemplate

    def slot_extract_legacy(self, output: str) -> MainOutput:
        """Unpivot the raw party records into the slot file."""
        party_path = self.party_file or PARTY_RECORDS.path(self.data_dir)
        is_flat_file = bool(self.party_file)
        slots_df = run_legacy_slot_extract(
            self.spark, party_path, output, is_flat_file, self.code_page
        )
        return MainOutput(slots_df, self._records(f"{output}/{SLOT_FILE}"))

    def address_updates_host(self, output: str) -> MainOutput:
        """Reconcile the published slot file with the address file."""
        updates_df = run_host_match(
            self.spark,
            f"{self.folder}/{self.slot_extract_legacy.__name__}/{SLOT_FILE}",
            self.master_file or ADDRESS_LINES.path(self.data_dir),
            output,
            bool(self.master_file),
            self.rules,
            self.code_page,
        )
        return MainOutput(updates_df, self._records(f"{output}/{UPDATE_FILE}"))

    def staff_exception_report(self, output: str) -> MainOutput:
        """Write the staff exception report."""
        feed_paths = get_feed_paths(self.data_dir)
        lines_df = run_exception_report(
            self.spark, *feed_paths, output, self.run_date, self.template
        )
        report_path = get_report_path(
            output, REPORT_NAME, get_batch_date(self.run_date)
        )
        return MainOutput(lines_df, self._lines(report_path))

    def phone_anniversary(self, output: str) -> MainOutput:
        """Extract the phone records whose anniversary is due."""
        phones_path = PHONE_RECORDS.path(self.data_dir)
        extract_df = run_anniversary_extract(
            self.spark, phones_path, output, self.run_date
        )
        return MainOutput(extract_df, scan_parquet(self.spark, f"{output}/{EXTRACT}"))

    def branch_listing(self, output: str) -> MainOutput:
        """Write the branch directory report."""
        lines_df = run_branch_listing(self.spark, BRANCHES.path(self.data_dir), output)
        return MainOutput(lines_df, self._lines(f"{output}/{LISTING}"))

    def finish(self, *jobs: Callable[[str], MainOutput]) -> None:
        """Run the jobs sequentially, skipping any that have already completed."""
        for job in jobs:
            control_path = f"{self.folder}/finished/job={job.__name__}"
            if exists(self.spark, control_path):
                continue
            with publishing(
                self.spark, f"{self.folder}/{job.__name__}"
            ) as staging_path:
                written_df, read_back_df = job(staging_path)
                n_records, n_read_back = run_concurrently(
                    self.spark, written_df.count, read_back_df.count
                )
            control_df = self.spark.range(0, 1, numPartitions=1).select(
                F.lit(get_batch_date(self.run_date)).alias("batch_date"),
                F.lit(n_records).cast("bigint").alias("n_records"),
                F.lit(n_read_back).cast("bigint").alias("n_read_back"),
            )
            sink_parquet(control_df, control_path)

    def control_counts(self) -> DataFrame:
        """Return the control record of every completed job."""
        schema = "job string, batch_date date, n_records bigint, n_read_back bigint"
        control_df = scan_output(self.spark, f"{self.folder}/finished", schema)
        return control_df.select("job", "batch_date", "n_records", "n_read_back")

    def _records(self, path: str) -> DataFrame:
        return scan_raw_records(self.spark, path, HOST_RECORD_LENGTH)

    def _lines(self, path: str) -> DataFrame:
        return self.spark.read.text(path, lineSep="\n")


def run_daily_batch(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: date,
    party_file: str | None = None,
    master_file: str | None = None,
    code_page: str = EBCDIC,
    rules: AddressRules = STANDARD_RULES,
    template: ReportTemplate = STAFF_REPORT,
) -> DataFrame:
    """Run a date's pending jobs, writing to ``<batch date>/<job>``, and return all control counts.

    ``party_file`` (a host flat file) and ``master_file`` (fixed-width text) override the
    corresponding tables in ``data_dir``. Independent jobs run concurrently, and a failure in one
    does not stop the others. ``n_records`` counts the rows written and ``n_read_back`` the records
    read back from the files; a newline embedded in a report value makes the two differ.
    """
    batch_dir = f"{output}/{get_batch_date(run_date)}"
    run = BatchRun(
        spark,
        data_dir,
        batch_dir,
        run_date,
        party_file,
        master_file,
        code_page,
        rules,
        template,
    )
    run_concurrently(
        spark,
        lambda: run.finish(run.slot_extract_legacy, run.address_updates_host),
        lambda: run.finish(run.staff_exception_report),
        lambda: run.finish(run.phone_anniversary),
        lambda: run.finish(run.branch_listing),
    )
    return run.control_counts()
