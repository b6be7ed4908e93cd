"""Removing passages of several lines that occur more than once in a corpus, with SQL functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from offercast.llm.expressions import (
    WORD_PATTERN,
    document_key,
    slice_array,
    indices,
    let,
)
from offercast.llm.relations import unused_column_name
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import staged

_MODULUS = 2**31 - 1
_BASE = 1_000_003


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunks of lines.

    A line is marked if the rolling hash over the hashes of the last `window` lines is divisible by `divisor`. A
    chunk ends at a marked line unless another mark, or an end of the text, is closer than `min_lines`. A cut thus
    depends on a few neighbouring lines alone, and a passage is cut alike wherever it stands.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2

    def __post_init__(self):
        if self.window < 1 or self.divisor < 2 or self.min_lines < 2:
            raise ValueError(
                "window must be at least 1, and divisor and min_lines at least 2"
            )

    def spans(self, lines: Column) -> Column:
        """The chunks of an array of lines, as structs of `start` and exclusive `end`."""

        def between(cuts: Column) -> Column:
            starts = array_prepend(cuts, 0)
            ends = array_append(cuts, size(lines))
            return zip_with(
                starts,
                ends,
                lambda start, end: struct(start.alias("start"), end.alias("end")),
            )

        hashes = transform(lines, lambda line: pmod(xxhash64(line), lit(_MODULUS)))
        return let(let(let(hashes, self._marks), self._cuts), between)

    def _marks(self, hashes: Column) -> Column:
        def term(line: Column, back: int) -> Column:
            return (
                coalesce(get(hashes, line - back), lit(0))
                * pow(_BASE, back + 1, _MODULUS)
                % _MODULUS
            )

        def rolling_hash(line: Column) -> Column:
            return sum(term(line, back) for back in range(self.window)) % _MODULUS

        return transform(hashes, lambda _, line: rolling_hash(line) % self.divisor == 0)

    def _cuts(self, marks: Column) -> Column:
        def starts_chunk(line: Column) -> Column:
            cut = line.between(self.min_lines, size(marks) - self.min_lines) & get(
                marks, line - 1
            )
            for back in range(2, self.min_lines + 1):
                cut &= ~get(marks, line - back)
            return cut

        return F.filter(indices(marks), starts_chunk)


def split_line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """One row for each chunk of several lines that is not blank: `document`, `start`, `end` and `chunk`."""

    def chunks(lines: Column) -> Column:
        return _with_chunk_text(lines, chunking.spans(lines))

    rows = docs.select(document_key().alias("document"), "text").select(
        "document", inline(let(_split_lines(), chunks))
    )
    return rows.filter(
        (col("end") - col("start") >= chunking.min_lines)
        & col("chunk").rlike(WORD_PATTERN)
    )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Cut out each chunk of lines that equals, byte for byte, an earlier one anywhere in the corpus.

    Lines end at line feeds. The occurrence with the smallest `doc_id` and line number stays; a null id comes
    first. Every row is returned with all its columns, the remaining `text`, `n_removed_chunks` and
    `n_removed_lines`; input columns of those two names are replaced. Null, empty and one-line texts are unchanged,
    and a text that loses every line becomes empty. Texts of any length are chunked whole. Rows that agree in id
    and text are one document and share its result. An empty table gives an empty one.

    Only positions and hashes of chunks are shuffled, and then the text of those whose hash occurs twice.
    """
    return _remove_duplicate_spans(
        docs, chunking, "n_removed_chunks", "n_removed_lines"
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """`remove_repeated_chunks` with exactly the input's columns, and without the rows that lose all their words."""
    chunks = unused_column_name(docs, "chunks")
    lines = unused_column_name(docs, "lines")
    cleaned = _remove_duplicate_spans(docs, chunking, chunks, lines)
    return cleaned.filter((col(chunks) == 0) | col("text").rlike(WORD_PATTERN)).drop(
        chunks, lines
    )


def _remove_duplicate_spans(
    docs: DataFrame, chunking: ChunkingConfig, chunk_count: str, line_count: str
) -> DataFrame:
    with staged(
        split_line_chunks(docs, chunking).withColumn("chunk", xxhash64("chunk"))
    ) as hashed:
        suspects = _group_spans_by_document(_drop_unique_hashes(hashed))
    removals = _group_spans_by_document(_find_duplicate_chunks(docs, suspects))

    key = unused_column_name(docs, "document")
    spans = unused_column_name(docs, "spans")
    joined = docs.join(removals.toDF(key, spans), document_key() == col(key), "left")
    removed = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def remaining(lines: Column) -> Column:
        return array_join(
            transform(array_except(indices(lines), removed), lambda line: lines[line]),
            "\n",
        )

    untouched = col(spans).isNull()
    results = {
        "text": when(untouched, col("text")).otherwise(let(_split_lines(), remaining)),
        chunk_count: when(untouched, 0).otherwise(size(spans)).cast("long"),
        line_count: when(untouched, 0).otherwise(size(removed)).cast("long"),
    }
    return joined.withColumns(results).drop(key, spans)


def _split_lines() -> Column:
    return split("text", "\n")


def _with_chunk_text(lines: Column, spans: Column) -> Column:
    def text(span: Column) -> Column:
        return array_join(slice_array(lines, span["start"], span["end"]), "\n")

    return transform(spans, lambda span: span.withField("chunk", text(span)))


def _find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Copies collapse before the shuffle, and the result is joined by position, so no chunk is ever a hot key."""
    groups = chunks.groupBy("chunk").agg(
        F.min(struct("document", "start")).alias("first"), count("*").alias("n")
    )
    return groups.select("first.*", "n")


def _drop_unique_hashes(hashed: DataFrame) -> DataFrame:
    return hashed.join(
        _find_first_occurrences(hashed).filter(col("n") == 1),
        ["document", "start"],
        "left_anti",
    )


def _find_duplicate_chunks(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Group the suspect chunks by their bytes, and return all but the first of each group."""
    texts = docs.select(document_key().alias("document"), "text").join(
        suspects, "document"
    )
    chunks = texts.select(
        "document",
        inline(
            let(_split_lines(), lambda lines: _with_chunk_text(lines, col("spans")))
        ),
    )
    positions = suspects.select("document", inline("spans"))
    return positions.join(
        _find_first_occurrences(chunks), ["document", "start"], "left_anti"
    )


def _group_spans_by_document(positions: DataFrame) -> DataFrame:
    lists = positions.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return prepare_lookup_table(lists, entries=size("spans"))
