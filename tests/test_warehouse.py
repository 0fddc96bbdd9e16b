"""Tests for warehouse publishing, shared checkpoint storage and concurrency helpers."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tillhouse.session import map_concurrently, materialize
from tillhouse.settings import Settings
from tillhouse.sources.warehouse import (
    ConcurrentReleaseError,
    MissingTableError,
    Warehouse,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_readers_see_only_published_writes(spark, warehouse, root):
    warehouse.write("mart/ids", spark.range(2))
    with pytest.raises(MissingTableError, match="mart/ids"):
        Warehouse(spark, root).read("mart/ids")

    warehouse.publish()
    snapshot_df = Warehouse(spark, root).read("mart/ids")
    warehouse.write("mart/ids", spark.range(5, 6))
    assert ids(Warehouse(spark, root).read("mart/ids")) == [0, 1]

    warehouse.publish()
    assert ids(Warehouse(spark, root).read("mart/ids")) == [5]
    assert ids(snapshot_df) == [0, 1]


def test_opens_latest_release_with_metadata_and_settings(spark, warehouse, root):
    warehouse.settings = Settings(last_day=date(2026, 1, 31))
    warehouse.publish(origin="first")
    for release in range(2, 19):
        warehouse.publish(run=release)
        reopened = Warehouse(spark, root)
        assert (reopened.release, reopened.notes) == (
            release,
            {"origin": "first", "run": release},
        )
    assert reopened.settings == warehouse.settings


def test_publish_fails_after_concurrent_release(spark, warehouse, root):
    Warehouse(spark, root).publish()
    with pytest.raises(ConcurrentReleaseError):
        warehouse.publish()


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    partition_expr = expr("string(id % 3)")
    warehouse.replace_parts("mart/ids", spark.range(6), partition_expr, [])
    original_path = warehouse.folders("mart/ids")["0"]
    stored_df = warehouse.replace_parts(
        "mart/ids", spark.range(10, 11), partition_expr, ["1", "2"]
    )
    assert ids(stored_df) == [0, 3, 10]
    assert warehouse.folders("mart/ids")["0"] == original_path


def test_compaction_limits_partition_count_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.COMPACT_AT", 3)
    partition_counts = []
    for row_id in range(11):
        warehouse.append("stream/ids", spark.range(row_id, row_id + 1, numPartitions=1))
        warehouse.compact("stream/ids")
        partition_counts.append(len(warehouse.folders("stream/ids")))
    assert partition_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert ids(warehouse.read("stream/ids")) == list(range(11))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, range(40))
