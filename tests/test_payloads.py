"""Tests for payload parsing and serialization. Malformed payloads and login data are synthetic."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from streamlens.functions.urls import page_path, search_term
from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    click_payload,
    parse_profile_records,
)
from streamlens.schemas import DOCUMENT_FIELDS, SCALAR_FIELDS
from tests.support import (
    timestamp_at,
    make_event,
    frame,
    messages,
    make_people_response,
    make_person,
    get_physical_plan,
    collect_sorted_rows,
)

NULL_EVENT_ROW = (None,) * 5
PARSEABLE_TIMESTAMPS = {
    "2025-03-03T00:01:00": timestamp_at(1),
    "2025-03-03T00:01:00.000250Z": timestamp_at(1, microseconds=250),
    "2025-03-03T05:31:00+05:30": timestamp_at(1),
    # This time falls in the DST gap of the session time zone.
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    1740960060: timestamp_at(1),
    -1: datetime(1969, 12, 31, 23, 59, 59),
}

words = st.sampled_from(["click", "Click", "", "7", 'a"\\/\n', "é東"])
integers = st.sampled_from([0, -7, 2**31 - 1, 2**31, -(2**31), 2**63 - 1, 2**63])
values = st.recursive(
    st.none() | st.booleans() | words | integers | st.just(7.0),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("action"), children),
    max_leaves=3,
)
payload_objects = st.fixed_dictionaries(
    {},
    optional={
        "user_id": values,
        "USER_ID": values,
        "timestamp": st.sampled_from(
            [*PARSEABLE_TIMESTAMPS, "soon", "", 1.5, None, 10**15]
        ),
        "page_url": values,
        "action": st.just("click") | values,
        "duration_ms": values,
    },
)


@st.composite
def payloads(draw):
    text = json.dumps(draw(payload_objects), ensure_ascii=draw(st.booleans()))
    text = text.replace("click", draw(st.sampled_from(["click", "cl\\u0069ck"])))
    truncate_at = draw(st.none() | st.integers(0, len(text)))
    prefix, suffix = draw(
        st.sampled_from([("", ""), (" \n", ""), ("", " {}"), ("[", "]")])
    )
    return prefix + text[:truncate_at] + suffix


def parse_payload_in_python(payload: str) -> tuple:
    try:
        fields, _ = json.JSONDecoder().raw_decode(payload.lstrip())
    except ValueError:
        return NULL_EVENT_ROW
    if not isinstance(fields, dict):
        return NULL_EVENT_ROW

    def get_int(key, bits):
        value, limit = fields.get(key), 2 ** (bits - 1)
        return value if type(value) is int and -limit <= value < limit else None

    def get_string(key):
        value = fields.get(key)
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    event_ts = PARSEABLE_TIMESTAMPS.get(fields.get("timestamp"))
    user_id = get_int("user_id", 32)
    duration_ms = get_int("duration_ms", 64)
    return user_id, event_ts, get_string("page_url"), get_string("action"), duration_ms


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(payloads(), min_size=40, max_size=40))
def test_parse_click_events_matches_python_reference(spark, raw_payloads):
    expected = [
        (offset, *parse_payload_in_python(payload))
        for offset, payload in enumerate(raw_payloads)
    ]
    messages_df = messages(spark, *raw_payloads)
    assert (
        collect_sorted_rows(
            parse_click_events(messages_df), "msg_offset", *EVENT_FIELDS
        )
        == expected
    )
    clicks_df = parse_click_events(messages_df, ["user_id"], action="click")
    assert collect_sorted_rows(clicks_df, "msg_offset", "user_id") == [
        e[:2] for e in expected if e[4] == "click"
    ]


def test_truncated_payloads_parse_to_all_nulls(spark):
    payload = json.dumps(make_event(user="mistyped", url={"nested": ["a"]}))
    parsed_df = parse_click_events(
        messages(spark, None, *(payload[:end] for end in range(len(payload))))
    )
    assert set(collect_sorted_rows(parsed_df, *EVENT_FIELDS)) == {NULL_EVENT_ROW}


def test_invalid_utf8_decodes_to_replacement_character(spark):
    parsed_df = parse_click_events(
        messages(spark, b'{"user_id": 4, "page_url": "/a\xff"}')
    )
    assert collect_sorted_rows(parsed_df, "user_id", "page_url") == [(4, "/a�")]


def test_event_serialization_round_trips(spark):
    schema = "user_id INT, event_ts TIMESTAMP, page_url STRING, action STRING, duration_ms BIGINT"
    events = [
        (-1, datetime(1969, 12, 31, 23, 59, 59, 1), "", "", -(2**63)),
        (7, timestamp_at(microseconds=999_999), '/😀?q="\\\n\x00', "click ", 0),
        NULL_EVENT_ROW,
    ]
    serialized_df = frame(spark, events, schema).select(
        click_payload().alias("msg_value")
    )
    assert (
        collect_sorted_rows(parse_click_events(serialized_df), *EVENT_FIELDS) == events
    )


def test_profile_is_flattened_with_numbers_as_strings(spark):
    record = {
        "gender": "female",
        "name": {"title": "Dr", "first": "Åsa", "last": "Kvist"},
        "location": {
            "street": {"number": 12, "name": "Elm Row"},
            "city": "Växjö",
            "state": "Kronoberg",
            "country": "Sweden",
            "postcode": 35230,
            "timezone": {"offset": "+1:00", "description": "Central"},
        },
        "email": "asa@example.com",
        "phone": "007",
        "nat": "SE",
        "undeclared": 1,
    }
    profiles_df = parse_profile_records(
        messages(spark, make_people_response(record)), SCALAR_FIELDS
    )
    document_values = (
        "female",
        "asa@example.com",
        "SE",
        "007",
        "Åsa",
        "Kvist",
        "Central",
        "Växjö",
    )
    remaining_values = ("Sweden", "Dr", "12", "Elm Row", "Kronoberg", "35230", "+1:00")
    assert collect_sorted_rows(profiles_df, *SCALAR_FIELDS) == [
        document_values + remaining_values
    ]


def test_malformed_record_does_not_affect_other_records(spark):
    mixed_response = make_people_response(
        make_person("a", "Oslo", name="text"), None, {"email": "b", "location": [1]}
    )
    payloads_without_records = [
        None,
        "{",
        make_people_response(),
        {"results": None},
        {"results": make_person("c")},
    ]
    profiles_df = parse_profile_records(
        messages(spark, {**mixed_response, "info": "text"}, *payloads_without_records)
    )
    assert collect_sorted_rows(
        profiles_df, "record_no", "email", "first_name", "city"
    ) == [
        (0, "a", None, "Oslo"),
        (1, None, None, None),
        (2, "b", None, None),
    ]


def test_login_data_is_not_parsed(spark):
    messages_df = messages(
        spark, make_people_response(make_person("a", login={"password": "made-up"}))
    )
    plan = get_physical_plan(
        parse_profile_records(messages_df).select(*DOCUMENT_FIELDS)
    )
    assert "email" in plan and "login" not in plan


def test_parse_profile_records_accepts_custom_schema(spark):
    schema = StructType.fromDDL("results ARRAY<STRUCT<spot: STRUCT<latitude: DOUBLE>>>")
    messages_df = messages(spark, make_people_response({"spot": {"latitude": 59.5}}))
    profiles_df = parse_profile_records(messages_df, {"north": "spot.latitude"}, schema)
    assert collect_sorted_rows(profiles_df, "north") == [(59.5,)]


def test_extracts_page_path_and_search_term_from_urls(spark):
    expected = {
        None: (None, None),
        "/a#b?q=c": ("/a", None),
        "/find?aq=x&q=+Red%20%20SHOES+&q=y": ("/find", "red shoes"),
        "/find?q=%C3%89%2541%2B": ("/find", "é%41+"),
        "/find?q=%FF": ("/find", "�"),
        "/find?q=50%": ("/find", None),
        "/find?q=%-1": ("/find", None),
        "/find?q=+": ("/find", None),
    }
    urls_df = frame(spark, [(url,) for url in expected], "page_url STRING")
    rows = urls_df.select("page_url", page_path(), search_term()).collect()
    assert {row[0]: row[1:] for row in rows} == expected
