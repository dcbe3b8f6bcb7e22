"""Run corpus pipeline stages sequentially, with checkpoints so an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from greenbar.llm.tables import DOCUMENTS
from greenbar.sources.files import exists, staging_folder
from greenbar.sources.parquet import scan_parquet, sink_parquet
from greenbar.workspace import new_run_dir, tables_in

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write each stage's result to the table ``<number>_<name>``, which the next stage reads.

    A stage is skipped if its table already exists. Its intermediate data is deleted as soon as
    its result is fully written.
    """
    docs = DOCUMENTS.load(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        if not exists(spark, path):
            with staging_folder(spark, new_run_dir(spark, name)) as temp_dir, tables_in(
                temp_dir
            ):
                sink_parquet(stage(spark, docs, data_dir), path)
        docs = scan_parquet(spark, path)
    return docs
