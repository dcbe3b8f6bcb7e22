"""Format the branch directory as three lines per branch, rendering nulls as blanks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.layout import Field, Layout
from greenbar.operators.ordering import number_rows
from greenbar.operators.report import report_record_block
from greenbar.sources.tables import BRANCHES
from greenbar.sources.text import sink_lines

LISTING = "branch_listing"

BRANCH_LINES = (
    Layout(
        Field("brnbr", 1, 7, align="right"),
        Field("brabbrv", 10, 3),
        Field("brname", 15, 20),
        Field("addr1", 37, 35),
        Field("phone", 74, 11),
        Field("brstcode", 87, 3, align="right"),
    ),
    Layout(Field("addr2", 46, 35)),
    Layout(Field("addr3", 46, 35)),
)
BRANCH_ORDER = (
    "brnbr",
    "brabbrv",
    "brname",
    "addr1",
    "addr2",
    "addr3",
    "phone",
    "brstcode",
)


def build_listing_lines(branches_df: DataFrame) -> DataFrame:
    """Return the directory's ordered ``line_no`` and ``line`` rows, without a header or paging."""
    numbered_df = number_rows(branches_df, BRANCH_ORDER, "branch_no")
    first_line_no = (F.col("branch_no") - 1) * len(BRANCH_LINES) + 1
    positioned_df = numbered_df.withColumns(
        {"page": F.lit(1), "line_no": first_line_no}
    )
    return report_record_block(positioned_df, BRANCH_LINES).drop("page")


def run_branch_listing(
    spark: SparkSession, branches_path: str, output: str
) -> DataFrame:
    """Write the branch directory to the ``branch_listing`` text output and return its lines."""
    lines_df = build_listing_lines(BRANCHES.read(spark, branches_path))
    sink_lines(lines_df, f"{output}/{LISTING}")
    return lines_df
