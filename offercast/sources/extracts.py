"""Split CSV files of any size into parts that are decoded in parallel, using the same rules as delivered files.

A line feed ends a record if and only if an even number of quotes precedes it. A first pass counts the quotes in each
chunk of a file to locate that chunk's first record boundary, so even files with multiline fields can be distributed
across tasks. A quote inside an unquoted field breaks the quote parity and may cause the file to be rejected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    decode,
    length,
    lit,
    nullifzero,
    posexplode,
    regexp_count,
    regexp_extract,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from offercast.operators.combining import union_tables
from offercast.session import CSV_PART_BYTES, register_module_by_value
from offercast.sizing import join_summary, materialize_summary
from offercast.sources.deliveries import decode_in_place
from offercast.sources.folders import stage
from offercast.sources.stretches import join_pieces

register_module_by_value(join_pieces)

_CHUNK_KEY = ["file_id", "section", "number"]
_RECORD_END_PATTERN = r'(?:[^"\n]++|"[^"]*+")*+\n'
_LEADING_BLANKS_PATTERN = r"\A(?:\xEF\xBB\xBF)?[\r\n]*+"


def decode_csv(
    spark: SparkSession, path: str, schema: StructType, tmp_dir: str | None = None
) -> DataFrame:
    """Decode the CSV files at a path or glob into staged record blocks. If one is rejected, raise with its path."""
    lines_df = spark.read.text(path, lineSep="\n")
    path_col = col("_metadata.file_path")
    fragments_df = lines_df.select(
        xxhash64(path_col).alias("file_id"),
        col("_metadata.file_block_start").alias("section"),
        concat("value", lit("\n")).cast("binary").alias("bytes"),
    )
    parts_df = _assemble_csv_parts(_split_into_chunks(fragments_df)).withColumn(
        "source_table", lit("csv")
    )
    blocks_df = stage(decode_in_place(parts_df, {"csv": schema}), tmp_dir)

    rejection_expr = F.min(when(col("status") != "loaded", struct("file_id", "reason")))
    num_decoded_files, rejection = blocks_df.agg(
        count_distinct("file_id"), rejection_expr
    ).first()
    if rejection:
        paths_df = spark.read.format("binaryFile").load(path).select(path_col)
        rejected_path = paths_df.filter(
            xxhash64("file_path") == rejection.file_id
        ).first()[0]
        raise ValueError(f"cannot read {rejected_path}: {rejection.reason}")
    if num_decoded_files < len(lines_df.inputFiles()):
        raise ValueError(f"cannot read {path}: a file is empty")
    return blocks_df


def extract_parts(
    files_df: DataFrame, blocks_df: DataFrame, tmp_dir: str | None = None
) -> DataFrame:
    """Build deliveries for `decode_in_place` from CSV files stored as byte blocks split at arbitrary offsets.

    `files_df` has `extract_id`, `source_table` and per-file `headers`; `blocks_df` has `extract_id`, `block_no` and
    `block_bytes`. A file with no records produces no parts.
    """
    sorted_df = blocks_df.repartitionByRange(
        "extract_id", "block_no"
    ).sortWithinPartitions("extract_id", "block_no")
    fragments_df = sorted_df.select(
        "extract_id", spark_partition_id().cast("long"), "block_bytes"
    )
    chunks_df = stage(
        _split_into_chunks(fragments_df.toDF("file_id", "section", "bytes")), tmp_dir
    )
    metadata_df = files_df.select(
        col("extract_id").alias("file_id"), "source_table", "headers"
    )
    return join_summary(
        _assemble_csv_parts(chunks_df), materialize_summary(metadata_df), ["file_id"]
    )


def _split_into_chunks(fragments_df: DataFrame) -> DataFrame:
    build_chunks = partial(
        join_pieces, size=CSV_PART_BYTES.get(fragments_df.sparkSession)
    )
    return fragments_df.mapInArrow(
        build_chunks, "file_id bigint, section bigint, number bigint, bytes binary"
    )


def _assemble_csv_parts(chunks_df: DataFrame) -> DataFrame:
    """Build record-aligned CSV parts, each with its source file's header and `file_id`. Scans `chunks_df` twice."""
    ends_df = materialize_summary(_find_first_record_ends(chunks_df))
    joined_df = join_summary(chunks_df, ends_df, _CHUNK_KEY)
    end = coalesce(nullifzero("end"), length("bytes"))
    head_and_tail = posexplode(
        array(substr("bytes", lit(1), end), substr("bytes", end + 1))
    )
    fragments_df = joined_df.filter(~col("left_open")).select(
        "*", head_and_tail.alias("half", "piece")
    )
    sorted_fragments = sort_array(collect_list(struct("section", "number", "piece")))[
        "piece"
    ]
    parts_df = fragments_df.groupBy(
        "file_id", (col("earlier_ends") + col("half")).alias("part")
    ).agg(
        aggregate(
            sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
        ).alias("bytes")
    )
    parts_df = parts_df.filter(
        _match_byte_length(_LEADING_BLANKS_PATTERN) < length("bytes")
    )

    first_record = substr(
        "bytes",
        lit(1),
        _match_byte_length(_LEADING_BLANKS_PATTERN + _RECORD_END_PATTERN),
    )
    headers_df = parts_df.groupBy("file_id").agg(
        F.min(struct("part", first_record.alias("header"))).alias("opening")
    )
    header = when(col("part") > col("opening.part"), col("opening.header")).otherwise(
        lit(b"")
    )
    # The file count never exceeds the chunk count, so the headers can be broadcast whenever `ends_df` can.
    with_headers_df = parts_df.join(
        broadcast(headers_df) if ends_df.isLocal() else stage(headers_df), "file_id"
    )
    assembled_df = with_headers_df.select(
        "file_id", concat(header, "bytes").alias("file_bytes")
    )
    # Everything after an unclosed quote would parse as one field, so reject such files without assembling them.
    rejected_df = ends_df.filter("left_open").select(
        "file_id", lit("a quote is left open").alias("fault")
    )
    return union_tables([assembled_df, rejected_df]).withColumn(
        "file_name", lit("part.csv")
    )


def _find_first_record_ends(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's first record end offset (0 if none) and the number of preceding chunks that have one."""
    stats_df = chunks_df.select(
        *_CHUNK_KEY,
        regexp_count(_decode_latin1(), lit('"')).alias("quotes"),
        _match_byte_length(rf"\A{_RECORD_END_PATTERN}").alias("if_outside"),
        _match_byte_length(rf'\A[^"]*+"{_RECORD_END_PATTERN}').alias("if_inside"),
    )
    w_file = Window.partitionBy("file_id")
    w_preceding = w_file.orderBy("section", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = when(F.sum("quotes").over(w_preceding) % 2 == 1, col("if_inside")).otherwise(
        col("if_outside")
    )
    ends_df = stats_df.select(
        *_CHUNK_KEY,
        end.alias("end"),
        (F.sum("quotes").over(w_file) % 2 == 1).alias("left_open"),
    )
    return ends_df.withColumn(
        "earlier_ends", count(nullifzero("end")).over(w_preceding)
    )


def _decode_latin1() -> Column:
    return decode("bytes", "ISO-8859-1")


def _match_byte_length(pattern: str) -> Column:
    return length(regexp_extract(_decode_latin1(), pattern, 0))
