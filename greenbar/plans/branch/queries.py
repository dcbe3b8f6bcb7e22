"""Branch listing query that reads from a data directory and writes to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans.branch.listing import run_branch_listing
from greenbar.sources.tables import BRANCHES
from greenbar.workspace import new_run_dir


def branch_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the branch directory: three fixed-width lines per branch, sorted by branch number."""
    return run_branch_listing(
        spark, BRANCHES.path(data_dir), new_run_dir(spark, "branch_listing")
    )
