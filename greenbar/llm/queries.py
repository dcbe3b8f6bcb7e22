"""Queries that run each corpus operator on a full table, hashing large outputs into digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.llm.embedding_dedup import cluster_embeddings
from greenbar.llm.language_id import fit_languages, identify_languages
from greenbar.llm.minhash_dedup import MinHashConfig, find_near_duplicate_groups
from greenbar.llm.packing import pack_best_fit, tokenize_pieces
from greenbar.llm.piece_encoding import encode_documents
from greenbar.llm.quality import assess_quality
from greenbar.llm.sharding import assign_shards
from greenbar.llm.substring_dedup import remove_repeated_passages
from greenbar.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES, get_tokenizer_path
from greenbar.llm.token_counts import count_tokens
from greenbar.llm.warc import (
    index_records,
    pages_to_chunks,
    read_archives,
    write_archives,
)
from greenbar.llm.words import split_words
from greenbar.sources.parquet import scan_parquet
from greenbar.workspace import new_run_dir

N_SHARDS = 24
ID_BYTES = 8
N_FOLDS = 5
TOKEN_LIMIT = 1024
MIN_COSINE = 0.93
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and count words removed per document."""
    deduplicated = remove_repeated_passages(DOCUMENTS.load(spark, data_dir))
    kept_sha256 = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, clustered by language, source and length."""
    docs = DOCUMENTS.load(spark, data_dir)
    content = F.coalesce("text", F.lit("")).cast("binary")
    with_size = docs.withColumns(
        {
            "size": F.length(content).cast("bigint") + ID_BYTES,
            "text_crc32": F.crc32(content),
        }
    )
    dimensions = ["lang", "source", "n_chars"]
    tie_breakers = ["text_crc32", "doc_id"]
    return assign_shards(
        with_size.drop("text"), dimensions, N_SHARDS, "size", tie_breakers
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), MinHashConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    outliers = F.array_join("outliers", ",").alias("outliers")
    assessed = assess_quality(DOCUMENTS.load(spark, data_dir))
    return assessed.select("doc_id", *metric_cols, "base_failed", "kept", outliers)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    docs = DOCUMENTS.load(spark, data_dir)
    pieces = tokenize_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds of documents with an id."""
    docs = DOCUMENTS.load(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    predictions = identify_languages(docs, fit_languages(docs.filter(fold != 0)))
    held_out = fold.eqNullSafe(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    docs = DOCUMENTS.load(spark, data_dir)
    return encode_documents(docs, get_tokenizer_path(PIECE_MODEL), decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 1,024 tokens."""
    counts = count_tokens(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster within its label, at 0.93 cosine similarity."""
    return cluster_embeddings(
        scan_parquet(spark, EMBEDDINGS.path(data_dir)), MIN_COSINE
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record."""
    path = new_run_dir(spark, "web_archives")
    write_archives(pages_to_chunks(PAGES.load(spark, data_dir)), path, in_order=True)
    return index_records(read_archives(spark, path)).drop("url", "record_id")
