"""Combined worklist of the customers flagged by any job in a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenbar.operators.filters import filter_nonblank
from greenbar.operators.unions import union_aligned


def build_worklist(
    updates: DataFrame, anniversaries: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Count each customer's address updates, phone prompts and staff exceptions."""
    job_outputs = {
        "n_address_updates": updates.select("custno"),
        "n_phone_prompts": anniversaries.select("custno", "upddate"),
        "n_staff_exceptions": exceptions.select("custno"),
    }
    items = union_aligned(
        *(df.withColumn("job", F.lit(job)) for job, df in job_outputs.items())
    )
    return (
        filter_nonblank(items, "custno")
        .groupBy(F.trim("custno").alias("custno"))
        .agg(
            *(F.count_if(F.col("job") == job).alias(job) for job in job_outputs),
            F.min("upddate").alias("oldest_phone_update"),
        )
    )
