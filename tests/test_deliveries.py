"""Tests for scanning and ingesting delivered files. All files, including the corrupt ones, are synthetic."""

import csv
import io
import re
import zipfile
from collections import Counter
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from offercast.functions.cells import MISSING_TOKENS
from offercast.plans.ingest import ingest_deliveries, ingest_paths
from offercast.plans.untyped_ingest import ingest_without_schema
from offercast.queries import files, streams
from offercast.schemas import SOURCE_SCHEMAS
from offercast.sources.decoding import RECORDS_PER_BLOCK
from offercast.sources.deliveries import (
    decode,
    infer_column_types,
    read_workbooks,
    scan_source_files,
)
from tests.comparing import assert_same_rows
from tests.samples import (
    FILE_COLUMNS,
    make_csv_bytes,
    make_sheet_xml,
    table,
    make_workbook,
)

pytestmark = pytest.mark.usefixtures("spark")

SPINE_HEADER = SOURCE_SCHEMAS["score_spine"].names


@pytest.fixture
def notes(spark) -> StructType:
    return StructType.fromDDL("id bigint, note string")


def make_deliveries(file_name: str, *contents: bytes | None):
    return table(
        FILE_COLUMNS,
        [
            (file_id, "notes", file_name, content)
            for file_id, content in enumerate(contents)
        ],
    )


def test_csv_scan_preserves_cell_text(notes):
    content = '﻿\nextra,note,id,note\r\nx,"a,""b""\r\nc\\",1,second\r\n\r\nx, pad ,7.0\nx,"NA"\n""\nx,"q"r,2'
    expected = [
        (1, 'a,"b"\r\nc\\'),
        (7, " pad "),
        (None, None),
        (None, None),
        (2, "qr"),
    ]
    assert_same_rows(
        scan_source_files(
            make_deliveries("a.csv", content.encode()), "notes", notes
        ).drop("file_id"),
        expected,
    )


def test_malformed_csv_is_rejected_entirely(notes):
    valid = b"id,note\n" + b"1,a\n" * (2 * RECORDS_PER_BLOCK + 1)
    malformed = [
        None,
        b"",
        b"\xef\xbb\xbf\n",
        b"id;note\n1;a",
        b"id\n1",
        valid + b'2,"open',
        valid + b'2,"open\n\n',
    ]
    malformed += [valid + b"2,b,", valid + "2,año".encode("latin-1")]
    deliveries = make_deliveries("a.csv", valid, b"note,id", *malformed)

    statuses = (
        decode(deliveries, {"notes": notes})
        .filter("block = 0")
        .orderBy("file_id")
        .collect()
    )
    assert [row.status for row in statuses] == ["loaded"] * 2 + ["unreadable"] * len(
        malformed
    )
    assert all(row.reason for row in statuses[2:])
    assert_same_rows(
        scan_source_files(deliveries, "notes", notes),
        [(0, 1, "a")] * (2 * RECORDS_PER_BLOCK + 1),
    )


def test_workbook_scan_reads_first_sheet(notes):
    shared_strings = "<si><t>NULL</t></si><si><r><t>rich </t></r><r><t>a_x000D_b</t></r><rPh><t>hint</t></rPh></si>"
    first_sheet = make_sheet_xml(
        [
            ["note", None, "id", "id"],
            [" a,\r\nñ ", "x", 1, 9],
            [],
            [None, None, 2.0, None, "beyond"],
        ]
    )
    first_sheet += '<row><c t="s"><v>1</v></c><c/><c t="e"><v>#DIV/0!</v></c></row>'
    first_sheet += (
        '<row><c r="A6" t="s"><v>0</v></c><c r="C6" t="str"><v>3</v></c></row>'
    )
    first_sheet += '<row><c r="A7" t="b"><v>1</v></c><c r="C7"><v>4.5</v></c></row>'
    content = make_workbook(
        first_sheet,
        make_sheet_xml([["id", "note"], [99, "second tab"]]),
        shared_strings=shared_strings,
    )
    expected = [
        (1, " a,\r\nñ "),
        (2, None),
        (None, "rich a\rb"),
        (3, None),
        (None, "True"),
    ]
    assert_same_rows(
        scan_source_files(make_deliveries("a.xlsx", content), "notes", notes).drop(
            "file_id"
        ),
        expected,
    )


def test_malformed_workbook_is_rejected_entirely(notes):
    rows_xml = make_sheet_xml([["id", "note"], [1, "payload"]])
    valid = make_workbook(rows_xml)
    malformed = [
        None,
        b"id,note",
        valid[:-40],
        valid.replace(b"payload", b"PAYLOAD"),
        make_workbook(),
        make_workbook(""),
    ]
    malformed += [
        make_workbook(rows_xml + "<row>"),
        make_workbook(make_sheet_xml([["id"], [1]])),
    ]
    malformed += [
        make_workbook(rows_xml + '<row><c t="s"><v>5</v></c></row>'),
        make_workbook(rows_xml + '<row><c r="ZZZZZZZ1"/></row>'),
    ]
    blocks = decode(make_deliveries("a.xlsx", *malformed), {"notes": notes})
    assert [(row.status, row.records) for row in blocks.collect()] == [
        ("unreadable", 0)
    ] * len(malformed)


def test_deliveries_in_one_row_group_are_decoded_by_multiple_tasks(
    spark, notes, configure, tmp_path
):
    pq.write_table(
        make_deliveries("a.csv", *[b"id,note\n1,a"] * 200).toArrow(),
        tmp_path / "deliveries.parquet",
    )
    configure({"spark.sql.files.maxPartitionBytes": "50"})
    df = scan_source_files(spark.read.parquet(str(tmp_path)), "notes", notes)
    partition_ids = {row[0] for row in df.select(spark_partition_id()).collect()}
    assert len(partition_ids) > 4


def test_type_inference_uses_all_rows_in_file(notes):
    header = ["id", "note", "gap", "huge", "late", "short"]
    rows = [[1, "7.0", 1, 2**63, 1, 1]] * RECORDS_PER_BLOCK + [
        ["-2", "1e3", "NA", 1, "word"]
    ]
    blocks = decode(
        make_deliveries(
            "a.csv", make_csv_bytes([header, *rows]), make_csv_bytes([header])
        ),
        {"notes": notes},
    )
    types = [
        ("bigint", 0),
        ("double", 0),
        ("double", 1),
        ("double", 0),
        ("string", 0),
        ("double", 1),
    ]
    expected = [
        (0, "notes", name, *inferred)
        for name, inferred in zip(header, types, strict=True)
    ]
    assert_same_rows(infer_column_types(blocks), expected)


def test_ingest_reports_each_file_and_overwrites_tables(warehouse):
    header = SOURCE_SCHEMAS["payments"].names
    payments_csv = make_csv_bytes(
        [header, [1, 2, 202401, "NA", 5.5, "a,b\nc\r"], [1, 2]]
    )
    deliveries = [
        (1, "payments", "a.csv", payments_csv),
        (2, "payments", "again.csv", payments_csv),
        (3, "payments", "header.csv", make_csv_bytes([header])),
        (4, "payments", "a.CSV", payments_csv),
        (5, "loans", "a.csv", payments_csv),
        (6, "train_spine", "a.csv", payments_csv),
        (
            7,
            "score_spine",
            "a.xlsx",
            make_workbook(make_sheet_xml([SPINE_HEADER, [1, 2, 3, 202402]])),
        ),
    ]
    for _ in range(2):
        report = ingest_deliveries(table(FILE_COLUMNS, deliveries), warehouse)

    outcomes = [
        ("loaded", 2, 5, 1),
        ("loaded", 2, 5, 1),
        ("loaded", 0, 0, 0),
        ("unsupported", 0, 0, 0),
    ]
    outcomes += [("unsupported", 0, 0, 0), ("unreadable", 0, 0, 0), ("loaded", 1, 0, 0)]
    assert_same_rows(
        report.drop("reason"),
        [(*d[:2], *o) for d, o in zip(deliveries, outcomes, strict=True)],
    )
    expected_payments = [
        (1, 2, 202401, None, 5.5, "a|b c\r"),
        (1, 2, None, None, None, None),
    ]
    assert_same_rows(warehouse.read("payments"), expected_payments * 2)
    assert [warehouse.read(name).count() for name in SOURCE_SCHEMAS] == [0, 1, 4, 0, 0]
    assert all(
        warehouse.read(name).schema == schema for name, schema in SOURCE_SCHEMAS.items()
    )


def test_ingest_paths_raises_on_or_skips_bad_sources(warehouse, tmp_path):
    (tmp_path / "spine.csv").write_bytes(
        make_csv_bytes([SPINE_HEADER[::-1], [202402, 3, "NA", 1]])
    )
    (tmp_path / "train.xlsx").write_bytes(
        make_workbook(make_sheet_xml([[*SPINE_HEADER, "label"], [1, 2, 3, 202401, 1]]))
    )
    (tmp_path / "cut.xlsx").write_bytes(b"PK")
    paths = {
        "score_spine": f"{tmp_path}/spine.csv",
        "train_spine": f"{tmp_path}/train.xlsx",
    }
    ingest_paths(paths, warehouse)

    with pytest.raises(ValueError, match="neither"):
        ingest_paths({"payments": f"{tmp_path}/payments.txt"}, warehouse)
    bad_paths = {
        "train_spine": f"{tmp_path}/cut.xlsx",
        "payments": f"{tmp_path}/absent.csv",
    }
    report = ingest_paths(paths | bad_paths, warehouse, skip_bad_sources=True)

    expected_statuses = [
        ("score_spine", "loaded", 1),
        ("train_spine", "unreadable", 0),
        ("payments", "unreadable", 0),
    ]
    assert_same_rows(
        report.select("source_table", "status", "row_count"), expected_statuses
    )
    assert_same_rows(warehouse.read("score_spine"), [(1, None, 3, 202402)])
    assert_same_rows(warehouse.read("train_spine"), [(1, 2, 3, 202401, 1)])


def test_header_mapping_handles_renamed_and_missing_columns(warehouse, tmp_path):
    rows = [["month", "Client no.", "obligation_id", "label"], [202402, 1, 3, 0]]
    (tmp_path / "spine.csv").write_bytes(make_csv_bytes(rows))
    (tmp_path / "spine.xlsx").write_bytes(make_workbook(make_sheet_xml(rows)))
    paths = {
        "score_spine": f"{tmp_path}/spine.csv",
        "train_spine": f"{tmp_path}/spine.xlsx",
    }
    headers = {
        "customer_id": "Client no.",
        "period": "month",
        "origin_obligation_id": None,
    }
    ingest_paths(paths, warehouse, headers=headers)

    assert_same_rows(warehouse.read("score_spine"), [(1, None, 3, 202402)])
    assert_same_rows(warehouse.read("train_spine"), [(1, None, 3, 202402, 0)])
    assert all(warehouse.read(name).schema == SOURCE_SCHEMAS[name] for name in paths)


def test_ingest_without_schema_keeps_all_columns_with_narrowest_types(warehouse):
    ids = [1, 2, 3, 202401]
    contents = {
        "a.csv": make_csv_bytes(
            [[*SPINE_HEADER, "Note", "note", "no. of calls"], [*ids, "x,y", 7, 1]]
        ),
        "b.xlsx": make_workbook(
            make_sheet_xml([[*SPINE_HEADER, "note"], [1.0, *ids[1:], "seven"]])
        ),
        "c.csv": make_csv_bytes([[*SPINE_HEADER, "unused"]]),
        "d.csv": b"customer_id\nword",
    }
    deliveries = table(
        FILE_COLUMNS,
        [
            (file_id, "score_spine", *file)
            for file_id, file in enumerate(contents.items())
        ],
    )
    report = ingest_without_schema(deliveries, warehouse).filter(
        ~col("column_name").isin(SPINE_HEADER[1:])
    )

    expected_report = [
        ("Note", "string", 1, 2, 1, 1, None),
        ("customer_id", "bigint", 3, 2, 0, 0, 2.0),
        ("no. of calls", "double", 1, 2, 1, 0, 1.0),
        ("note", "string", 2, 2, 0, 0, None),
        ("unused", "double", 1, 2, 2, 0, 0.0),
    ]
    assert_same_rows(report.drop("source_table"), expected_report)
    stored_df = warehouse.read("score_spine").select(
        "Note", "customer_id", "`no. of calls`", "note_", "unused"
    )
    assert_same_rows(
        stored_df, [("x|y", 1, 1.0, "7", None), (None, 1, None, "seven", None)]
    )
    assert [row.file_id for row in warehouse.read("rejected_files").collect()] == [3]


def test_read_workbooks_reads_glob_and_raises_on_missing_column(spark, notes, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.xlsx").write_bytes(
            make_workbook(make_sheet_xml([["id", "note"], [i, "x"]]))
        )
    assert_same_rows(
        read_workbooks(spark, f"{tmp_path}/*.xlsx", notes),
        [(0, "x"), (1, "x"), (2, "x")],
    )

    (tmp_path / "3.xlsx").write_bytes(make_workbook(make_sheet_xml([["id"], [3]])))
    with pytest.raises(PySparkException, match="lacks note"):
        read_workbooks(spark, f"{tmp_path}/*.xlsx", notes).collect()


class TestAgainstPlainPython:
    """Compare the file queries on the shared test tables with a pure-Python reference parser."""

    NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

    @pytest.fixture
    def parsed(self, data_dir) -> list[dict]:
        deliveries = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
        for file in deliveries:
            reader = {"csv": self.csv_rows, "xlsx": self.sheet_rows}.get(
                file["file_name"].rpartition(".")[2]
            )
            file |= {"status": "unsupported", "cells": [], "records": []}
            if reader is None:
                continue
            schema = SOURCE_SCHEMAS[file["source_table"]]
            try:
                header, *rows = reader(file["file_bytes"] or b"")
                positions = {name: pos for pos, name in reversed(header.items())}
                projection = [
                    (positions[field.name], field.dataType.simpleString())
                    for field in schema
                ]
            except (ValueError, KeyError, csv.Error, zipfile.BadZipFile):
                file["status"] = "unreadable"
                continue
            file |= {"status": "loaded", "names": list(positions)}
            file["cells"] = [
                {name: row.get(pos, "") for name, pos in positions.items()}
                for row in rows
            ]
            file["records"] = [
                [self.typed(row.get(pos, ""), dtype) for pos, dtype in projection]
                for row in rows
            ]
        return deliveries

    @staticmethod
    def csv_rows(content: bytes) -> list[dict]:
        rows = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
                ),
            )
        )
        if any(len(row) > len(rows[0]) for row in rows):
            raise ValueError("overlong record")
        return [dict(enumerate(row)) for row in rows]

    @staticmethod
    def sheet_rows(content: bytes) -> list[dict]:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def find_elements(part: str, tag: str) -> list:
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )

        def get_text(node) -> str:
            return (
                node.data
                if node.nodeType == node.TEXT_NODE
                else "".join(map(get_text, node.childNodes))
            )

        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        shared_strings = (
            find_elements("sharedStrings.xml", "si")
            if "sharedStrings.xml" in targets.values()
            else []
        )
        rows = [
            {
                cell.getAttribute("r").rstrip("0123456789"): get_text(
                    shared_strings[int(get_text(cell))]
                    if cell.getAttribute("t") == "s"
                    else cell
                )
                for cell in row.childNodes
            }
            for row in find_elements(
                targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")],
                "row",
            )
        ]
        return list(filter(None, rows))

    def typed(self, cell: str, dtype: str):
        if cell in MISSING_TOKENS or (
            dtype != "string" and not self.NUMBER.fullmatch(cell)
        ):
            return None
        if dtype in ("string", "double"):
            return cell if dtype == "string" else float(cell)
        number = Decimal(cell)
        bound = 2 ** (31 if dtype == "int" else 63)
        return (
            int(number) if number == int(number) and -bound <= number < bound else None
        )

    @staticmethod
    def scrubbed(value):
        return (
            value.replace(",", "|").replace("\n", " ")
            if isinstance(value, str)
            else value
        )

    @pytest.mark.parametrize(
        ("query", "extension"),
        [(files.csv_scan, ".csv"), (files.workbook_scan, ".xlsx")],
    )
    def test_scans(self, spark, data_dir, parsed, query, extension):
        snapshot_files = [
            f
            for f in parsed
            if f["source_table"] == "customer_snapshots"
            and f["file_name"].endswith(extension)
        ]
        assert_same_rows(
            query(spark, data_dir),
            [
                (f["file_id"], *record)
                for f in snapshot_files
                for record in f["records"]
            ],
        )

    def test_ingest(self, spark, data_dir, parsed):
        expected = []
        for file in parsed:
            values = [value for record in file["records"] for value in record]
            counts = (
                len(file["records"]),
                values.count(None),
                sum(self.scrubbed(v) != v for v in values),
            )
            expected.append(
                (file["file_id"], file["source_table"], file["status"], *counts)
            )
        assert_same_rows(files.ingest_sources(spark, data_dir), expected)

    def test_streaming_ingest(self, spark, data_dir, parsed):
        payment_files = [file for file in parsed if file["source_table"] == "payments"]
        expected = [
            (f["file_id"], *map(self.scrubbed, record))
            for f in payment_files
            for record in f["records"]
        ]
        assert_same_rows(streams.stream_ingest_files(spark, data_dir), expected)

    def test_inferred_schemas(self, spark, data_dir, parsed):
        file_counts, missing_counts = Counter(), Counter()
        for file in parsed:
            for name in (
                file["cells"][0]
                if file["cells"] and file["file_name"].endswith(".csv")
                else ()
            ):
                cells = [row[name] for row in file["cells"]]
                non_missing = [cell for cell in cells if cell not in MISSING_TOKENS]
                dtype = (
                    "double"
                    if all(map(self.NUMBER.fullmatch, non_missing))
                    else "string"
                )
                dtype = (
                    "bigint"
                    if all(re.fullmatch(r"[+-]?\d{1,18}", cell) for cell in cells)
                    else dtype
                )
                file_counts[file["source_table"], name, dtype] += 1
                missing_counts[file["source_table"], name, dtype] += len(cells) - len(
                    non_missing
                )
        expected = [
            (*key, count, missing_counts[key]) for key, count in file_counts.items()
        ]
        assert_same_rows(files.infer_csv_schemas(spark, data_dir), expected)

    def test_ingest_without_schema(self, spark, data_dir, parsed):
        expected = []
        for source in SOURCE_SCHEMAS:
            loaded_files = [
                file
                for file in parsed
                if (file["source_table"], file["status"]) == (source, "loaded")
            ]
            for name, file_count in Counter(
                name for file in loaded_files for name in file["names"]
            ).items():
                cells = [
                    row.get(name, "").removesuffix(
                        ".0" if file["file_name"].endswith(".xlsx") else ""
                    )
                    for file in loaded_files
                    for row in file["cells"]
                ]
                non_missing = [cell for cell in cells if cell not in MISSING_TOKENS]
                dtype = (
                    "double"
                    if all(map(self.NUMBER.fullmatch, non_missing))
                    else "string"
                )
                dtype = (
                    "bigint"
                    if all(re.fullmatch(r"[+-]?\d{1,18}", cell) for cell in cells)
                    else dtype
                )
                abs_sum = (
                    None
                    if dtype == "string"
                    else float(sum(abs(float(cell)) for cell in non_missing))
                )
                scrubbed_count = sum(self.scrubbed(cell) != cell for cell in cells)
                expected.append(
                    (
                        source,
                        name,
                        dtype,
                        file_count,
                        len(cells),
                        len(cells) - len(non_missing),
                        scrubbed_count,
                        abs_sum,
                    )
                )
        assert_same_rows(files.ingest_without_schema(spark, data_dir), expected)
