from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from offercast.queries.scoring import publish_submission
from offercast.session import BROADCAST_ROWS, ROWS_PER_FILE
from offercast.sizing import join_summary, collect_summary, materialize_summary
from offercast.sources.folders import CHECKPOINT_SETTING, new_temp_path, staged
from offercast.sources.tables import (
    COMPACTION_INTERVAL,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
)
from tests.comparing import assert_same_rows
from tests.samples import table


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "trial").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_temp_path(spark, "trial") != new_temp_path(spark, "trial")


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_files = [
            Path(file.removeprefix("file://")) for file in staged_df.inputFiles()
        ]
        assert staged_df.count() == 3
        assert all(file.exists() for file in staged_files)
    assert not any(file.exists() for file in staged_files)


def test_staged_duplicates_are_read_into_multiple_partitions(spark, configure):
    configure({ROWS_PER_FILE.key: "1000", "spark.sql.files.minPartitionNum": "4"})
    with staged(
        spark.range(0, 8000, numPartitions=1).select(lit(7).alias("same"))
    ) as staged_df:
        assert [
            row["count"]
            for row in staged_df.groupBy(spark_partition_id()).count().collect()
        ] == [2000] * 4


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(5), "ids", limit=5)) == 5
    with pytest.raises(ValueError, match="too many ids"):
        collect_summary(spark.range(6), "ids", limit=5)


@pytest.mark.parametrize(("groups", "broadcast"), [(5, True), (6, False)])
def test_summary_is_broadcast_only_within_row_threshold(
    spark, as_if_large, configure, capsys, groups, broadcast
):
    configure({BROADCAST_ROWS.key: "5"})
    df = join_summary(
        spark.range(8),
        materialize_summary(spark.range(groups).withColumn("known", lit(True))),
        ["id"],
    )
    df.explain()

    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert_same_rows(df, [(number, number < groups or None) for number in range(8)])


def test_table_is_replaced_under_qualified_name(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(2).withColumn("other", lit("x")))
    assert_same_rows(
        spark.table(f"offercast.{warehouse.prefix}_numbers"), [(0, "x"), (1, "x")]
    )


def test_table_missing_from_catalog_can_be_read_and_replaced(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.drop("numbers")
    warehouse.drop("numbers")
    assert not spark.catalog.tableExists(warehouse.table_name("numbers"))
    assert warehouse.read("numbers").count() == 3
    assert warehouse.replace("numbers", spark.range(2)).count() == 2


def test_publish_submission_is_idempotent(spark, awkward_dir, warehouse):
    expected = publish_submission(spark, awkward_dir, warehouse).collect()
    assert_same_rows(publish_submission(spark, awkward_dir, warehouse), expected)
    assert_same_rows(warehouse.read("submission"), expected)


def test_warehouse_rejects_path_traversal_and_invalid_names(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../other", spark.range(1))
    with pytest.raises(ValueError, match="table name"):
        replace(warehouse, namespace="a b")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    assert target.read() is None
    for number in range(5):
        target.replace(table("value int", [(number,)]))
    with pytest.raises(PySparkException, match="halfway"):
        target.replace(
            target.read().withColumn("value", raise_error(lit("halfway")).cast("int"))
        )

    assert target.version() == 5
    target.replace(target.read().withColumn("value", col("value") + 1))
    assert_same_rows(target.read(), [(5,)])


def test_failed_upsert_preserves_existing_rows(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"])
    assert target.read() is None
    for number in range(5):
        target.upsert(table("key int, value int", [(number % 3, number)]))
    with pytest.raises(PySparkException, match="halfway"):
        target.upsert(
            target.read().withColumn("value", raise_error(lit("halfway")).cast("int"))
        )

    assert target.version() == 5
    assert_same_rows(target.read(), [(0, 3), (1, 4), (2, 2)])
    target.upsert(table("key int, value int", [(2, 9)]))
    assert_same_rows(target.read(), [(0, 3), (1, 4), (2, 9)])


def test_upserts_write_only_deltas_between_compactions(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"])
    expected = dict.fromkeys(range(50), -1)
    row_counts = []
    target.upsert(table("key int, value int", expected.items()))
    for number in range(2 * COMPACTION_INTERVAL + 2):
        before = set(tmp_path.rglob("*.parquet"))
        target.upsert(table("key int, value int", [(number % 13, number)]))
        expected[number % 13] = number
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(tmp_path.rglob("*.parquet")) - before
            )
        )

    assert row_counts == ([1] * (COMPACTION_INTERVAL - 1) + [50]) * 2 + [1, 1]
    assert_same_rows(target.read(), expected.items())


def test_replace_partitions_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    target = PartitionedTable(spark, str(tmp_path), "month")
    target.replace(table("month int, value int", [(1, 1), (2, 2), (2, 3)]))
    assert_same_rows(
        target.replace_partitions(table("month int, value int", [(2, 9)])),
        [(1, 1), (2, 9)],
    )
    assert_same_rows(target.replace(table("month int, value int", [(3, 0)])), [(3, 0)])
