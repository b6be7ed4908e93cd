"""Tests for parallel CSV ingestion. The small files defined here, including the malformed ones, are synthetic."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from offercast.plans.ingest import ingest_paths, ingest_stored_extracts
from offercast.queries.files import ingest_large_extracts
from offercast.schemas import SOURCE_SCHEMAS
from offercast.session import BROADCAST_ROWS, CSV_PART_BYTES
from tests.comparing import assert_same_rows
from tests.samples import table

HEADER = b"customer_id,obligation_id,cutoff,installment,paid,payment_flag\n"
VALID_ROW = b"1,2,202401,10,5,OK\n"
MALFORMED_CSV_CASES = {
    "quote is left open": HEADER + b'1,2,202401,10,5,"OK\n' + VALID_ROW * 1000,
    "longer than the header": HEADER + VALID_ROW * 20 + b"1,2,202401,1,000.50,5,OK\n",
    "can't decode": HEADER + VALID_ROW * 20 + "1,2,202401,10,5,año\n".encode("latin-1"),
    "file is empty": b"",
}


@pytest.mark.parametrize("reason", MALFORMED_CSV_CASES)
def test_malformed_file_rejects_source_and_preserves_table(
    spark, warehouse, tmp_path, reason
):
    warehouse.replace("payments", spark.range(3))
    (tmp_path / "sound.csv").write_bytes(HEADER + VALID_ROW)
    (tmp_path / "damaged.csv").write_bytes(MALFORMED_CSV_CASES[reason])

    with pytest.raises(
        ValueError,
        match=f"damaged.csv: .*{reason}" if MALFORMED_CSV_CASES[reason] else reason,
    ):
        ingest_paths({"payments": f"{tmp_path}/*.csv"}, warehouse)
    assert warehouse.read("payments").count() == 3


def test_ingest_resolves_column_order_per_file_and_preserves_carriage_returns(
    warehouse, tmp_path
):
    (tmp_path / "a.csv").write_bytes(HEADER + b'1,2,202401,10,5,"paid\r\nlate"\r\n')
    (tmp_path / "b.csv").write_bytes(
        b",".join(HEADER.strip().split(b",")[::-1]) + b"\nOK,1,2,202402,4,3"
    )
    ingest_paths({"payments": f"{tmp_path}/*.csv"}, warehouse)
    expected = [
        (1, 2, 202401, 10.0, 5.0, "paid\r late"),
        (3, 4, 202402, 2.0, 1.0, "OK"),
    ]
    assert_same_rows(warehouse.read("payments"), expected)


@pytest.mark.parametrize(("part_bytes", "broadcast_rows"), [(7, 0), (64, 100_000)])
def test_ingest_handles_arbitrary_block_boundaries(
    warehouse, configure, part_bytes, broadcast_rows
):
    configure(
        {CSV_PART_BYTES.key: str(part_bytes), BROADCAST_ROWS.key: str(broadcast_rows)}
    )
    records = "".join(
        f'{number},2,202401,10,5,"año ""{number}""\n9,9"\r\n\r\n'
        for number in range(30)
    )
    contents = [
        b"\xef\xbb\xbf\n" + HEADER + records.encode().rstrip(),
        HEADER.rstrip(),
        *MALFORMED_CSV_CASES.values(),
    ]
    headers = [(name, name) for name in SOURCE_SCHEMAS["payments"].names]
    files_df = table(
        "extract_id bigint, source_table string, headers array<struct<header:string,column_name:string>>",
        [(extract_id, "payments", headers) for extract_id in range(len(contents))],
    )
    blocks = [
        (n, 3 * pos, data[pos : pos + 5])
        for n, data in enumerate(contents)
        for pos in range(0, len(data) + 1, 5)
    ]
    blocks = table(
        "extract_id bigint, block_no bigint, block_bytes binary", blocks[::-1]
    )

    report_df = ingest_stored_extracts(files_df, blocks, warehouse).select(
        "file_id", "status", "row_count"
    )
    assert_same_rows(
        report_df,
        [
            (0, "loaded", 30),
            (1, "loaded", 0),
            *((n, "unreadable", 0) for n in range(2, 6)),
        ],
    )
    assert_same_rows(
        warehouse.read("payments"),
        [(n, 2, 202401, 10.0, 5.0, f'año "{n}" 9|9') for n in range(30)],
    )


def test_parallel_ingest_matches_whole_file_parsing(
    spark, data_dir, warehouse, configure
):
    configure({CSV_PART_BYTES.key: "20000"})
    blocks = (
        pq.read_table(f"{data_dir}/extract_blocks.parquet")
        .sort_by("block_no")
        .to_pylist()
    )
    expected = []
    for file in pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist():
        content = b"".join(
            block["block_bytes"]
            for block in blocks
            if block["extract_id"] == file["extract_id"]
        )
        try:
            header, *rows = filter(
                None,
                csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
                ),
            )
            is_valid = max(map(len, rows)) <= len(header) and all(
                name["header"] in header for name in file["headers"]
            )
        except (ValueError, csv.Error):
            is_valid = False
        expected.append(
            (
                file["extract_id"],
                *(("loaded", len(rows)) if is_valid else ("unreadable", 0)),
            )
        )

    report_df = ingest_large_extracts(spark, data_dir, warehouse)
    assert_same_rows(report_df.select("extract_id", "status", "row_count"), expected)
    assert sum(warehouse.read(name).count() for name in SOURCE_SCHEMAS) == sum(
        row_count for *_, row_count in expected
    )
