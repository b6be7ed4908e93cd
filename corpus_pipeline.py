"""Pipeline from raw documents to training batches: quality filtering, line dedup, near dedup, mixing and packing.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra columns with any name. Texts are never truncated, and an empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from offercast.llm.line_chunks import drop_repeated_chunks
from offercast.llm.near_duplicates import drop_near_duplicates
from offercast.llm.packing import pack_batches
from offercast.llm.quality import drop_low_quality
from offercast.llm.queries import (
    read_table,
    build_standard_mix,
    get_default_tokenizer_path,
)
from offercast.llm.tokenizing import count_tokens
from offercast.sources.folders import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive or outside the perplexity range for their language.

    Duplicate rows are kept or dropped together. A null language has its own range, and rows with a null id get no
    perplexity score.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents that lose all their words, and recompute `n_chars`.

    The occurrence with the smallest id is kept (nulls first). Null and empty texts pass through, and duplicate rows
    have the same chunks removed.
    """
    deduped_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicate documents (five-word shingle similarity of at least 0.8).

    A single row with the smallest id is kept, even if it has duplicates. Rows with no words or a null id pass through.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents across sources using fair queueing; each document appears zero, one or two times.

    Null is treated as a separate source. Duplicate rows and null ids are queued normally, and texts with no words
    are dropped.
    """
    return build_standard_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into batches of similar-length sequences.

    Long texts are split into multiple sequences; null and empty texts produce none.
    """
    return pack_batches(count_tokens(docs, get_default_tokenizer_path()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
