from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import write_rows
from tillhouse.session import map_concurrently
from tillhouse.sources import csv_files, csv_records
from tillhouse.sources.discovery import describe_tables, discover_tables
from tillhouse.sources.extracts import open_extracts
from tillhouse.sources.ingest import ingest, profile_columns
from tillhouse.sources.schemas import EXTRACT_COLUMNS, ExtractError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import screen_orders

# Synthetic comments covering common CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    ' a "b", c ',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline\r",
    "ñ🙂",
    "0446",
    "#x",
    '"',
    "x" * 9000,
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "", None]))
    csv_files.write_csv(
        spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "out")
    )
    assert_same_rows(
        csv_files.read_written_csv(
            spark, [str(tmp_path / "out")], "id int, text string"
        ),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_without_data_loss(spark, shop, tmp_path, line_end):
    for comment in [*EDGE_CASE_TEXTS, None]:
        shop.add("nps_response", comment=comment, responded_at="2024-03-10 02:30:00")
    extracts = open_extracts(spark, shop.write_csv(tmp_path, line_end))
    assert_same_rows(extracts["nps_response"], shop.extracts(spark)["nps_response"])


@pytest.fixture
def in_small_blocks(at_scale):
    """Return a session with input splits small enough to end mid-record."""
    at_scale.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    return at_scale


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts",
    [[' a "b", c '], [*EDGE_CASE_TEXTS, "\n\n", '"\n' * 2000]],
    ids=["flat", "broken"],
)
def test_large_file_is_split_into_multiple_partitions(
    in_small_blocks, tmp_path, texts, line_end
):
    rows = [
        (str(row_id), *pair)
        for row_id, pair in enumerate(zip([None, *texts] * 2, [*texts, None] * 2))
    ]
    rows += [("copy", "of", "a row")] * 300
    write_rows(
        tmp_path / "notes.csv",
        ["\ufeffid", "first note", "second.note"],
        rows,
        line_end,
    )
    df = csv_files.read_csv_text(in_small_blocks, "notes", str(tmp_path / "notes.csv"))
    assert df.columns == ["id", "first note", "second.note"]
    assert df.rdd.getNumPartitions() > 2
    assert_same_rows(df, rows)


@pytest.mark.parametrize(
    ("content", "outcome"),
    [
        ('id,note\n1,"a\n""b"""\n\n2,\n', [("1", 'a\n"b"'), ("2", None)]),
        ('note\nnote\n"a\nnote\nb"\nnote', [("note",), ("a\nnote\nb",), ("note",)]),
        ("id,note\n1\n", "notes: a record doesn't fit the header"),
        ("id,note\n1,2,3\n", "notes: a record doesn't fit the header"),
        (
            'id,note\n1,5" wide\n2,fine\n3,6" wide\n',
            "notes: a quote is misplaced or never closed",
        ),
        ('id,note\n1,5" by 6"\n', "notes: a quote is misplaced or never closed"),
        ('note\n5" wide\na\nb\nc\n', "notes: a quote is misplaced or never closed"),
        ('note\n"unclosed\na\nb\nc\n', "notes: a quote is misplaced or never closed"),
    ],
)
def test_parsing_is_consistent_for_unsplit_split_and_part_files(
    spark, tmp_path, content, outcome
):
    (tmp_path / "notes.csv").write_text(content)

    def assert_read_outcome(layout: tuple[int, str]) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", layout[0])
        if isinstance(outcome, str):
            with pytest.raises((ExtractError, PySparkException), match=outcome):
                csv_files.read_csv_text(session, "notes", layout[1]).count()
        else:
            assert_same_rows(
                csv_files.read_csv_text(session, "notes", layout[1]), outcome
            )

    map_concurrently(
        spark,
        assert_read_outcome,
        [
            (2**27, f"{tmp_path}/notes.csv"),
            (7, f"{tmp_path}/notes.csv"),
            (7, str(tmp_path)),
        ],
    )


def test_part_files_are_split_and_require_matching_headers(in_small_blocks, tmp_path):
    rows = [(str(row_id), "text") for row_id in range(1000)]
    for filename in ("a.csv", "b.csv"):
        write_rows(tmp_path / filename, ["id", "note"], rows)
    df = csv_files.read_csv_text(in_small_blocks, "notes", str(tmp_path))
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(df, rows * 2)

    write_rows(tmp_path / "c.csv", ["note", "id"], rows)
    with pytest.raises(ExtractError, match="notes: a part file has another header"):
        csv_files.read_csv_text(in_small_blocks, "notes", str(tmp_path))


def test_rejects_quoted_record_exceeding_max_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    (tmp_path / "notes.csv").write_text('note\n"opens\n' + "line\n" * 100 + 'closes"\n')
    with pytest.raises(ExtractError, match="notes: a quote is misplaced"):
        csv_files.read_csv_text(spark, "notes", str(tmp_path))


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("timestamp_ntz", "1900"),
        ("timestamp_ntz", "2024-03-04 23:30:00-03:00"),
        ("boolean", "y"),
        ("int", " 5"),
    ],
)
def test_rejects_invalid_format_for_declared_type(spark, tmp_path, kind, value):
    write_rows(tmp_path / "notes.csv", ["field"], [[value]])
    with pytest.raises(
        PySparkException, match=f"notes: column field is not of type {kind}"
    ):
        csv_files.read_typed_csv(
            spark, "notes", str(tmp_path), {"field": kind}
        ).collect()


def test_columns_are_resolved_by_name(spark, tmp_path):
    write_rows(
        tmp_path / "store.csv",
        ["\ufeffname", "floor", "address_id", "store_id"],
        [["Quay", 2, "", 7]],
    )
    assert_same_rows(open_extracts(spark, str(tmp_path))["store"], [(7, "Quay", None)])


def test_ingest_stores_typed_tables_and_profiles_them(
    spark, shop, tmp_path, warehouse, root
):
    shop.copy("sales_order", shop.web_sale().order)
    shop.store_sale(quantity=2, status=None)
    tables = ingest(
        open_extracts(spark, shop.write_csv(tmp_path), verify=True), warehouse
    )

    assert_same_rows(
        Warehouse(spark, root).read("source/sales_order"),
        shop.extracts(spark)["sales_order"],
    )
    metric_columns = "row_count null_count distinct_count text_length money_total"
    profile = collect_as_dict(
        profile_columns(tables), "table_name column_name", metric_columns
    )
    assert len(profile) == sum(map(len, EXTRACT_COLUMNS.values()))
    assert profile["sales_order", "status"] == (3, 1, 1, 18, None)
    assert profile["sales_order", "subtotal"] == (3, 0, 2, None, 400)
    assert profile["nps_response", "comment"] == (0, 0, 0, 0, None)


def test_timestamps_around_dst_transition_remain_distinct(spark, shop):
    for timestamp in ("2024-03-10 02:30:00", "2024-03-10 03:30:00"):
        shop.add("web_session", started_at=timestamp)
    profile = profile_columns({"web_session": shop.extracts(spark)["web_session"]})
    assert collect_as_dict(profile, "column_name", "distinct_count")["started_at"] == 2


def test_error_identifies_missing_file_or_column(spark, tmp_path):
    write_rows(tmp_path / "store.csv", ["store_id", "name"], [])
    extracts = open_extracts(spark, str(tmp_path))
    with pytest.raises(ExtractError, match="payment: found neither"):
        extracts["payment"]
    with pytest.raises(ExtractError, match="store: missing column address_id"):
        extracts["store"]


@pytest.mark.parametrize("price", ["cheap", "1.005", "12345678901.00"])
def test_type_mismatch_error_identifies_column(spark, tmp_path, price):
    row = [1, "SKU", "Flask", "", price, "A", "2024-01-01 00:00:00"]
    write_rows(tmp_path / "product.csv", EXTRACT_COLUMNS["product"], [row])
    with pytest.raises(
        PySparkException, match="product: column list_price is not of type"
    ):
        open_extracts(spark, str(tmp_path))["product"].collect()


def test_discovery_infers_type_only_if_all_values_match(spark, tmp_path):
    columns = {
        "count": ("integer", "-3", "", "12"),
        "huge": ("integer", "9" * 25, "1", "2"),
        "unit price": ("number", "1", "-0.125", "10.5"),
        "open": ("boolean", "true", "", "false"),
        "seen": ("timestamp", "2024-03-10 02:30:00", "", ""),
        "never": ("text", "2024-02-30 00:00:00", "", ""),
        "postal.code": ("text", "1900", "0446", "5000"),
        "note": ("text", "1", "2\n3", "true"),
        "blank": ("text", "", "", ""),
    }
    write_rows(tmp_path / "found things.csv", columns, list(zip(*columns.values()))[1:])
    (tmp_path / "readme.txt").write_text("not a table")

    metadata_df = describe_tables(spark, discover_tables(spark, str(tmp_path)))
    expected = {
        name: (position, values[0], 3)
        for position, (name, values) in enumerate(columns.items(), start=1)
    }
    assert (
        collect_as_dict(metadata_df, "column_name", "position kind row_count")
        == expected
    )
    aggregates_df = spark.sql(
        "SELECT sum(`unit price`), max(huge), min(`postal.code`) FROM `found things`"
    )
    assert tuple(aggregates_df.first()) == (Decimal("11.375"), int("9" * 25), "0446")


def test_normalized_delivery_conforms_to_standard_schema(spark, shop, tmp_path):
    online = shop.web_sale()
    in_store = shop.store_sale()
    invalid = shop.store_sale(channel=9)
    extracts = open_extracts(
        spark,
        shop.write_normalized(tmp_path, [(1, "ONLINE", "Web"), (2, "OFFLINE", "Shop")]),
    )
    assert all(
        columns.items() <= set(extracts[table].dtypes)
        for table, columns in EXTRACT_COLUMNS.items()
    )
    results = collect_as_dict(
        screen_orders(extracts).judged(), "order_id", "channel_code reason"
    )
    assert results == {
        online.id: ("ONLINE", None),
        in_store.id: ("OFFLINE", None),
        invalid.id: ("9", "bad_channel"),
    }


def test_channel_table_is_ignored_in_standard_delivery(spark, shop, tmp_path):
    write_rows(tmp_path / "channel.csv", ["channel_id", "code", "name"], [])
    assert not open_extracts(spark, shop.write(tmp_path)).normalized


def test_delivery_settings_override_defaults_and_reject_unknown_keys(spark, tmp_path):
    (tmp_path / "settings.json").write_text(
        json.dumps({"last_day": "2026-02-28", "tax_rate": 0.105})
    )
    settings = open_extracts(spark, str(tmp_path)).settings
    assert (settings.last_day, settings.tax_rate, settings.currency) == (
        date(2026, 2, 28),
        Decimal("0.105"),
        "ARS",
    )

    (tmp_path / "settings.json").write_text(json.dumps({"last_dai": "2026-02-28"}))
    with pytest.raises(ExtractError, match="last_dai"):
        open_extracts(spark, str(tmp_path))
