from collections import defaultdict

from offercast.llm import queries
from offercast.llm.line_chunks import (
    drop_repeated_chunks,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_shared_rows,
    with_conflicting_columns,
)


def generate_lines(first_seed: int, count: int) -> list[str]:
    return [generate_text(first_seed + i, 4) for i in range(count)]


def test_line_dedup_keeps_only_first_occurrence_of_each_chunk(spark, data_dir):
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n") for row in read_shared_rows(data_dir)
    }
    chunks = split_line_chunks(queries.read_table(spark, data_dir, "documents")).select(
        "document.doc_id", "start", "end"
    )
    seen, removed = set(), defaultdict(set)
    for doc_id, start, end in sorted(chunks.collect()):
        assert end - start >= 2
        if (chunk := tuple(lines_by_doc[doc_id][start:end])) in seen:
            removed[doc_id].update(range(start, end))
        seen.add(chunk)

    assert removed
    expected = [
        (
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if i not in removed[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]
    assert_same_rows(
        queries.line_dedup(spark, data_dir).select("doc_id", "text", "n_removed_lines"),
        expected,
    )


def test_deduplicates_passage_at_any_offset_and_preserves_unique_lines(spark):
    passage = generate_lines(0, 60)
    texts = [
        [
            *generate_lines(1000 * offset + 100, offset),
            *passage,
            *generate_lines(1000 * offset + 200, 3),
        ]
        for offset in range(6)
    ]
    docs = documents([*enumerate(map("\n".join, texts)), (9, "\n".join(texts[0]))])
    deduplicated = {
        row.doc_id: row.text.split("\n") for row in drop_repeated_chunks(docs).collect()
    }

    assert sorted(deduplicated) == list(range(6))
    assert deduplicated[0] == texts[0]
    for offset in range(1, 6):
        assert len(set(deduplicated[offset]) & set(passage)) <= 20
        assert set(deduplicated[offset]) >= set(texts[offset]) - set(passage)


def test_removes_only_shared_chunks_from_short_duplicate_passages(spark):
    lengths = [length for length in range(3, 11) for _ in range(50)]
    texts = []
    for i, length in enumerate(lengths):
        passage = generate_lines(100 * i, length)
        for offset, seed in enumerate((100 * i + 20, 100 * i + 40)):
            texts.append(
                [
                    *generate_lines(seed, 5 + offset),
                    *passage,
                    *generate_lines(seed + 10, 5),
                ]
            )
    docs = documents(enumerate(map("\n".join, texts)))
    deduplicated = {
        row.doc_id: row.text.split("\n")
        for row in remove_repeated_chunks(docs).collect()
    }
    chunks_by_doc = defaultdict(set)
    matches_by_length = defaultdict(int)
    for doc_id, chunk in (
        split_line_chunks(docs).select("document.doc_id", "chunk").collect()
    ):
        chunks_by_doc[doc_id].add(chunk)

    for i, length in enumerate(lengths):
        first_id, second_id = 2 * i, 2 * i + 1
        shared = {
            line
            for chunk in chunks_by_doc[first_id] & chunks_by_doc[second_id]
            for line in chunk.split("\n")
        }
        assert deduplicated[first_id] == texts[first_id]
        assert deduplicated[second_id] == [
            line for line in texts[second_id] if line not in shared
        ]
        matches_by_length[length] += bool(shared)
    assert matches_by_length[3] < matches_by_length[6] < 25 < matches_by_length[10]


def test_handles_edge_cases_and_conflicting_columns(without_broadcasts):
    two_lines = "first line\nsecond line"
    long_text = "\n".join(generate_lines(0, 20_000))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one line"),
        (4, "one line"),
        (5, "\n \n"),
        (6, "\n \n"),
        (7, long_text),
    ]
    unchanged += [
        (None, two_lines),
        (None, two_lines),
        (8, two_lines.upper()),
        (9, two_lines + " "),
        (10, "same id\nother text"),
    ]
    docs = with_conflicting_columns(
        documents([*unchanged, (10, two_lines), (10, two_lines), (11, long_text)])
    )
    result = remove_repeated_chunks(docs)

    assert result.columns == [*docs.columns, "n_removed_chunks", "n_removed_lines"]
    expected = [
        *((*row, 0) for row in unchanged),
        (10, "", 2),
        (10, "", 2),
        (11, "", 20_000),
    ]
    assert_same_rows(
        result.filter("spans = 'extra'").select("doc_id", "text", "n_removed_lines"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents([])).collect() == []
