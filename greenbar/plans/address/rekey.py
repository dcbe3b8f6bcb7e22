"""Normalization of master references to a join key format that matches in both address jobs.

The legacy job compares references as text and the converted job as numbers, so a reference that is
not zero-padded matches in the converted job but is treated as new by the legacy job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.text import clean_text, parse_integer, zero_fill
from greenbar.operators.joins import join_lookup
from greenbar.sources.files import publish_outputs
from greenbar.sources.parquet import scan_parquet, sink_parquet, with_source_order
from greenbar.sources.tables import KEY_WIDTH


def compute_rekey_outcomes(master: DataFrame) -> DataFrame:
    """Return each row's normalized ``addref`` and ``outcome``, regardless of the key's data type.

    ``first_rec_no`` identifies the first row with the normalized key. ``collides`` is true if that
    key merges references that the legacy job previously treated as distinct.
    """
    raw_key = F.col("addref").cast("string")
    is_string_key = master.select("addref").dtypes[0][1] == "string"
    outcome = (
        F.when(clean_text(raw_key) == "", "missing")
        .when(_build_new_key(master).isNull(), "invalid")
        .when((raw_key == _build_new_key(master)) & is_string_key, "unchanged")
        .otherwise("rewritten")
    )
    rekeyed = master.select("rec_no", _build_new_key(master), outcome, F.trim(raw_key))
    rekeyed = rekeyed.toDF("rec_no", "addref", "outcome", "old_key")
    grouped = rekeyed.dropna(subset=["addref"]).groupBy("addref")
    key_summary = grouped.agg(
        F.min("rec_no").alias("first_rec_no"),
        (F.min("old_key") < F.max("old_key")).alias("collides"),
    )
    return join_lookup(rekeyed.drop("old_key"), key_summary, ["addref"]).fillna(False)


def run_master_rekey(spark: SparkSession, master_path: str, output: str) -> DataFrame:
    """Write ``address_master`` with zero-padded keys, and rows with no valid key to ``unusable_rows``.

    All other values are left unchanged. Returns the outcome of every row.
    """
    master = scan_parquet(spark, master_path)
    if "rec_no" not in map(str.lower, master.columns):
        master = with_source_order(master)
    new_key = _build_new_key(master)
    valid_rows = master.filter(new_key.isNotNull()).withColumn("addref", new_key)
    writers = {
        "address_master": lambda path: sink_parquet(valid_rows, path),
        "unusable_rows": lambda path: sink_parquet(
            master.filter(new_key.isNull()), path
        ),
    }
    publish_outputs(spark, output, writers)
    return compute_rekey_outcomes(master)


def _build_new_key(master: DataFrame) -> Column:
    [field] = master.select("addref").schema
    return zero_fill(parse_integer("addref", field.dataType), KEY_WIDTH)
