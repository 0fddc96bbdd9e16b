"""Tests for output compression, shuffle volume and partition sizes in warehouse jobs."""

from __future__ import annotations

import gzip
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_same_rows, collect_as_dict
from tests.test_scale import get_query_plan
from tillhouse.sources.csv_files import read_typed_csv
from tillhouse.sources.extracts import open_extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import load, model


def get_compression_codecs(df: DataFrame) -> set[str]:
    footers = (pq.read_metadata(urlparse(file).path) for file in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_gzipped_part_files_are_read_and_stored_as_zstd(spark, tmp_path, warehouse):
    csv_dir = tmp_path / "note.csv"
    csv_dir.mkdir()
    for index, text in enumerate(['id,body\n1,"two\nlines"\n', "id,body\n2,año\n"]):
        (csv_dir / f"part-{index}.csv.gz").write_bytes(gzip.compress(text.encode()))
    notes_df = read_typed_csv(
        spark, "note", str(csv_dir), {"id": "bigint", "body": "string"}
    )
    stored_df = warehouse.write("source/note", notes_df)
    assert_same_rows(stored_df, [(1, "two\nlines"), (2, "año")])
    assert get_compression_codecs(stored_df) == {"ZSTD"}


def test_partitioned_export_is_gzipped_csv_with_header(spark, warehouse):
    warehouse.export_parts(
        "export/ids", spark.range(0, 4, numPartitions=1), col("id") % 2
    )
    (file,) = Path(warehouse.folders("export/ids")["1"]).glob("*.csv.gz")
    header, *records = gzip.decompress(file.read_bytes()).decode().splitlines()
    assert (header, sorted(records)) == ("id", ["1", "3"])
    assert_same_rows(warehouse.read("export/ids"), [(0,), (1,), (2,), (3,)])


@pytest.mark.parametrize(
    "fact", [model.SESSIONS, model.PAYMENTS], ids=lambda fact: fact.name
)
def test_deduplication_and_date_clustering_share_one_shuffle(
    spark, shop, warehouse, fact
):
    shop.web_sale()
    shop.tables[fact.source] *= 3
    extracts = shop.extracts(spark)
    star = load.load_star(extracts, warehouse, [model.ORDERS], [model.DATE])
    validated_df = load.validate_fact_rows(fact, extracts, star, by_date=True)
    assert len(re.findall(r"\bExchange ", get_query_plan(validated_df))) == 1
    assert [row.reason for row in validated_df.collect()] == [None]


def test_anonymous_sessions_skip_the_customer_join(at_scale, shop, root, tmp_path):
    for session_id, customer_id in enumerate([1, None, 404], start=1):
        shop.add("web_session", session_id=session_id, customer_id=customer_id)
    extracts = open_extracts(at_scale, shop.write(tmp_path / "extracts"))
    star = load.load_star(extracts, Warehouse(at_scale, root), [], [model.CUSTOMER])
    validated_df = load.validate_fact_rows(model.SESSIONS, extracts, star)
    assert "PushedFilters: [IsNull(customer_id)]" in get_query_plan(
        validated_df, "formatted"
    )
    assert collect_as_dict(
        validated_df, "session_id", "customer_key active_user_key"
    ) == {1: (1, "C1"), 2: (-1, "S2"), 3: (-1, "C404")}


def test_parsed_and_shared_extracts_are_materialized_as_zstd(spark, tmp_path):
    (tmp_path / "store.csv").write_text("store_id,name,address_id\n1,Harbour,\n")
    extracts = open_extracts(spark, str(tmp_path), parse_once=True)
    for df in (
        extracts["store"],
        extracts.keeping({"store": extracts["store"]}).unique("store"),
    ):
        assert get_compression_codecs(df) == {"ZSTD"}
        assert_same_rows(df, [(1, "Harbour", None)])


@pytest.mark.parametrize(
    "fact", [model.ORDERS, model.SESSIONS], ids=lambda fact: fact.name
)
def test_partition_count_scales_with_row_count(
    spark, shop, warehouse, monkeypatch, fact
):
    monkeypatch.setattr(load, "MAX_TASK_ROWS", 100)
    shop.web_sale()
    extracts = shop.extracts(spark)
    large_df = extracts[fact.source].withColumn(
        fact.key, expr("explode(sequence(1L, 2000L))")
    )
    star = load.load_star(extracts, warehouse, [], [])
    validated_df = load.validate_fact_rows(
        fact, extracts.replacing({fact.source: large_df}), star
    )
    partition_sizes = [
        size for _, size in validated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150
