"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See the operator that each stage calls for how it
handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.llm.frames import AliasedFrame
from greenbar.llm.language_id import fit_languages, filter_by_language
from greenbar.llm.minhash_dedup import drop_near_duplicates
from greenbar.llm.packing import pack_best_fit, tokenize_pieces
from greenbar.llm.quality import drop_low_quality
from greenbar.llm.queries import END_ID, PACKING_TOKENIZER
from greenbar.llm.stages import run_stages
from greenbar.llm.substring_dedup import remove_repeated_passages
from greenbar.llm.tables import get_tokenizer_path
from greenbar.workspace import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive documents, and outliers for their language and source."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents clearly in any labelled language, even if their own label is wrong or null."""
    return filter_by_language(docs, fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in a lower-ID document and update ``n_chars``; keep all rows."""
    aliased = AliasedFrame(docs)
    deduped_df = remove_repeated_passages(aliased.showing("doc_id", "text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col(aliased["n_chars"])
    )
    return aliased.restore(deduped_df, text=F.col("text"), n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a 4,096-token sequence."""
    chunks_df = tokenize_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    packed_df = pack_best_fit(chunks_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("minhash_dedup", drop_copies),
    ("substring_dedup", cut_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Pass the ``output`` directory of an interrupted run to resume after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, output or new_run_dir(spark, "corpus"))
