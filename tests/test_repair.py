"""Tests that each repairable corruption of a known event is restored to the original values.

All corrupted payloads here are synthetic.
"""

import json

from streamlens.batch.repair import KNOWN_ACTIONS, repair_events
from streamlens.operators.payloads import EVENT_FIELDS
from streamlens.plans.publishing import click_message_repair
from tests.support import (
    BASE_TIME,
    make_event,
    make_kafka_record,
    messages,
    collect_sorted_rows,
    select,
    write_tables,
)

VALID_EVENT = make_event(-7, BASE_TIME, "view", "/item/[é]", 250)
EXPECTED_ROW = (-7, BASE_TIME, "/item/[é]", "view", 250)


def rename_event_field(old_name, new_name):
    return {
        new_name if key == old_name else key: value
        for key, value in VALID_EVENT.items()
    }


def test_restores_corrupted_events_from_topic(spark, tmp_path):
    cases = [
        (VALID_EVENT | {"user_id": "-7"}, "user_id"),
        (VALID_EVENT | {"user_id": -7.0, "action": " VIEW"}, "user_id,action"),
        (VALID_EVENT | {"duration_ms": "250ms"}, "duration_ms"),
        (VALID_EVENT | {"user_id": None, "USER_ID": -7}, "user_id"),
        (rename_event_field("user_id", "userId"), "user_id"),
        (rename_event_field("duration_ms", "durationMs"), "duration_ms"),
        (" " + json.dumps([VALID_EVENT]), ",".join(EVENT_FIELDS)),
    ]
    records = [
        make_kafka_record(value, offset) for offset, (value, _) in enumerate(cases)
    ]
    corrections_df = click_message_repair(
        spark, write_tables(tmp_path, {"click_messages": records * 2})
    )
    assert collect_sorted_rows(corrections_df) == [
        (0, offset, *EXPECTED_ROW, fields) for offset, (_, fields) in enumerate(cases)
    ]


def test_skips_valid_ambiguous_and_unrepairable_payloads(spark):
    payloads = [
        *(
            VALID_EVENT | {"user_id": user_id}
            for user_id in (7, None, 7.5, 2**31, "7ms", "7\n", "seven")
        ),
        VALID_EVENT
        | {"duration_ms": "2s", "timestamp": "07/03/2025 10:15", "action": "DblClick"},
        VALID_EVENT | {"userId": 8},
        json.dumps([VALID_EVENT, VALID_EVENT]),
        json.dumps([VALID_EVENT])[:-1],
        json.dumps(VALID_EVENT | {"user_id": "7"})[:-1],
        *(None, "", "[]", "[7]", b"\xff"),
    ]
    assert collect_sorted_rows(repair_events(messages(spark, *payloads))) == []


def test_repaired_fields_lists_exactly_the_changed_fields(spark, data_dir):
    query = (
        f"SELECT partition_id, msg_offset, {', '.join(EVENT_FIELDS)} FROM stream_events"
    )
    originals = {
        row[:2]: dict(zip(EVENT_FIELDS, row[2:])) for row in select(data_dir, query)
    }
    for row in click_message_repair(spark, data_dir).collect():
        original = originals.pop(row[:2])
        changed_fields = [name for name in EVENT_FIELDS if row[name] != original[name]]
        assert changed_fields == row.repaired_fields.split(",")
    unrepaired_actions = {original["action"] or "" for original in originals.values()}
    for action in unrepaired_actions - {*KNOWN_ACTIONS}:
        assert action.strip(" ").lower() not in KNOWN_ACTIONS
