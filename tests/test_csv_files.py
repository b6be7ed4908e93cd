import csv
import math
from itertools import product

import pytest
from pyspark.sql.types import StructType

from offercast.queries.files import csv_export
from offercast.session import CSV_PART_BYTES
from offercast.sources.csv_files import read_csv, read_export, write_csv
from tests.comparing import assert_same_rows, table_to_rows
from tests.samples import make_csv_bytes, table


def test_schema_inference_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,amount.due,note\n1,NA,"a,""b""\nc"\n2,3,N/A\n')
    df = read_csv(spark, f"{tmp_path}/a.csv")
    assert df.dtypes == [("id", "bigint"), ("amount.due", "double"), ("note", "string")]
    assert_same_rows(df, [(1, None, 'a,"b"\nc'), (2, 3.0, None)])


@pytest.mark.parametrize("extra", [b"1", b'"two\nlines"'])
def test_explicit_schema_selects_columns_by_name(spark, tmp_path, extra):
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbfnote,extra,id\r\nx\\," + extra + b",7.0\r\ny\r\n"
    )
    df = read_csv(spark, f"{tmp_path}/a.csv", StructType.fromDDL("id int, note string"))
    assert_same_rows(df, [(7, "x\\"), (None, "y")])
    with pytest.raises(ValueError, match="a.csv: the header lacks amount"):
        read_csv(
            spark, f"{tmp_path}/a.csv", StructType.fromDDL("id int, amount double")
        )


@pytest.mark.parametrize("note", ['a,"b"', 'looks like\r\n2,"a record"\n'])
def test_file_is_split_into_partitions_even_with_multiline_values(
    spark, tmp_path, configure, note
):
    (tmp_path / "a.csv").write_bytes(
        make_csv_bytes([["id", "note"], *([row_id, note] for row_id in range(1000))])
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    configure(
        {"spark.sql.files.maxPartitionBytes": "4000", CSV_PART_BYTES.key: "700"}
        | no_coalesce_conf
    )
    df = read_csv(spark, f"{tmp_path}/a.csv")
    assert len(df.inputFiles()) > 2
    assert df.rdd.getNumPartitions() > 2
    assert_same_rows(df, [(row_id, note) for row_id in range(1000)])


def test_export_round_trips_special_character_combinations(spark, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "😀", "﻿"]
    texts = [
        "".join(combination)
        for length in (1, 2, 3)
        for combination in product(characters, repeat=length)
    ]
    texts += ["NA", "null", "x" * 100_000]
    df = table(
        "first string, id int, last string",
        [(text, row_id, text) for row_id, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path))

    assert_same_rows(read_export(spark, str(tmp_path), df.schema), df)
    records = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as lines:
            header, *rows = csv.reader(lines, strict=True)
        assert header == df.columns
        records += [(first, int(row_id), last) for first, row_id, last in rows]
    assert_same_rows(records, df)


def test_export_overwrites_output_and_writes_missing_values_as_empty(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path))
    df = table(
        "amount double, note string",
        [(math.nan, ""), (None, None), (-math.inf, "x"), (1e-300, "y")],
    )
    write_csv(df.coalesce(1), str(tmp_path))

    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().splitlines()[:3] == ["amount,note", ",", ","]
    expected = [(None, None), (None, None), (-math.inf, "x"), (1e-300, "y")]
    assert table_to_rows(read_export(spark, str(tmp_path), df.schema)) == expected


def test_export_round_trips_snapshots(spark, data_dir):
    snapshots = table_to_rows(
        spark.read.parquet(f"{data_dir}/customer_snapshots.parquet")
    )
    expected = [
        [None if value == "" or value != value else value for value in row]
        for row in snapshots
    ]
    assert_same_rows(csv_export(spark, data_dir), expected, tolerance=0)
