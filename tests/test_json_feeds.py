"""Tests for JSON feed jobs with a caller-supplied schema. The malformed payloads are synthetic."""

from streamlens.streaming import json_feeds
from tests.support import RecordingStore, timestamp_at, collect_sorted_rows

ORDERS_SCHEMA = "shop STRUCT<city STRING>, lines ARRAY<STRUCT<sku STRING, units INT>>"


def order(city, **units_by_sku):
    return {
        "shop": {"city": city},
        "lines": [{"sku": sku, "units": units} for sku, units in units_by_sku.items()],
    }


def test_json_table_appends_parseable_messages_with_source_metadata(topic, table):
    topic.send(order("Oslo"), '{"shop": {"city": "Ro', {"shop": 7}, None)
    topic.run(
        json_feeds.start_json_table,
        ORDERS_SCHEMA,
        ["msg_offset", "shop.city"],
        table("orders"),
    )
    orders_df = table("orders").read()
    assert orders_df.columns == [
        "msg_offset",
        "city",
        "broker_ts",
        "partition_id",
        "record_no",
    ]
    assert collect_sorted_rows(orders_df, "msg_offset", "city") == [
        (0, "Oslo"),
        (2, None),
    ]


def test_json_table_upserts_latest_record_per_key_across_out_of_order_batches(
    topic, table
):
    columns = ["record.sku", "record.units", "upper(shop.city) AS city"]
    options = {"explode": "lines", "where": "record.units > 0", "keys": ["sku"]}
    for payload, minute in [
        (order("Oslo", nut=1, bolt=2), 5),
        (order("Rome", nut=3, pin=4), 0),
    ]:
        topic.send(payload, order("Bern", bolt=0), time=timestamp_at(minute))
        topic.run(
            json_feeds.start_json_table,
            ORDERS_SCHEMA,
            columns,
            table("stock"),
            **options
        )
    stock = collect_sorted_rows(table("stock").read(), "sku", "units", "city")
    assert stock == [("bolt", 2, "OSLO"), ("nut", 1, "OSLO"), ("pin", 4, "ROME")]


def test_json_counts_accumulate_and_write_only_changed_groups(topic):
    sink = RecordingStore()
    for payload in (order("Oslo", nut=1, bolt=2), order(None, nut=1)):
        topic.send(payload)
        topic.run(
            json_feeds.start_json_counts,
            ORDERS_SCHEMA,
            ["record.sku"],
            sink,
            explode="lines",
        )
    assert sink.batches == [[("bolt", 1), ("nut", 1)], [("nut", 2)]]
