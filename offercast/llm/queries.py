"""Predefined queries, each applying one operator to a full table in a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from offercast.llm.licenses import scan_licenses
from offercast.llm.line_chunks import remove_repeated_chunks
from offercast.llm.mixing import MixResult, assign_round_robin_weights, mix_sources
from offercast.llm.near_duplicates import find_near_duplicates
from offercast.llm.packing import pack_batches
from offercast.llm.pii import format_spans, redact_personal_data
from offercast.llm.pii_examples import generate_synthetic_examples
from offercast.llm.pii_model import SpanModel
from offercast.llm.quality import evaluate_quality
from offercast.llm.shingles import SimilarityConfig
from offercast.llm.token_files import read_token_files, write_token_files
from offercast.llm.tokenizing import count_tokens
from offercast.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from offercast.llm.vector_search import BitSlicedIndex
from offercast.sources.folders import new_temp_path

SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def load_reference_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference SQL. Only available for queries with a file in `sql/`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_standard_mix(docs: DataFrame) -> MixResult:
    """Mix sources with a budget of 1.5x the corpus, at most two epochs per source and round-robin weights 3, 1, 2."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that already occurred earlier in the corpus from each document."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=2, percent=80)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans confirmed by their format."""
    redacted = redact_personal_data(
        read_table(spark, data_dir, "documents"),
        SpanModel.fit(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return redacted.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last license family mentions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").cast("long").alias("first_word"),
        array_max("mentions.word").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors, scale=256).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    shares = build_standard_mix(read_table(spark, data_dir, "documents")).shares
    return shares.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its perplexity and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def length_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign a batch and slot to every token sequence of every document."""
    return pack_batches(
        count_tokens(
            read_table(spark, data_dir, "documents"),
            get_default_tokenizer_path(tokenizer_dir),
        )
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = folder or new_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        get_default_tokenizer_path(tokenizer_dir),
        end_id=0,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
