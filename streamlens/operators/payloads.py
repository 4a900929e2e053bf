"""Parse messages into click events, profiles or records of any schema, and serialize click events.

These operators use only built-in expressions and support both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from streamlens.functions.json_text import may_contain_word, parse_object, prune_schema
from streamlens.schemas import (
    CLICK_PAYLOAD,
    DOCUMENT_FIELDS,
    MESSAGE_ID,
    PROFILE_PAYLOAD,
)

# Maps each click event column to its key in the JSON payload.
EVENT_KEYS = {
    "user_id": "user_id",
    "event_ts": "timestamp",
    "page_url": "page_url",
    "action": "action",
    "duration_ms": "duration_ms",
}
EVENT_FIELDS = tuple(EVENT_KEYS)

# Years 1900 to 9999 in epoch seconds. Many stores do not support timestamps outside this range.
_EPOCH_SECONDS_BOUNDS = (-2_208_988_800, 253_402_300_799)


def payload_text() -> Column:
    """Decode the message value as UTF-8 text."""
    return col("msg_value").cast("string")


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("long")


def parse_json_records(
    messages: DataFrame, schema: StructType | str, explode: str | None = None
) -> DataFrame:
    """Return one row per parseable message, with the ``schema`` and ``RECORD_ORDER`` fields.

    If ``explode`` gives the dotted path of an array, return one row per element instead, with the
    element in ``record`` and its position in ``record_no``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    payload = col("_payload")
    records = (
        messages.withColumn("_payload", parse_object(payload_text(), schema))
        .filter(payload.isNotNull())
        .select(
            *(payload[name].alias(name) for name in schema.names),
            "broker_ts",
            *MESSAGE_ID,
        )
    )
    if explode is None:
        return records.withColumn("record_no", lit(0))
    return records.select("*", posexplode(explode).alias("record_no", "record"))


def parse_click_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS, action: str | None = None
) -> DataFrame:
    """Add the event ``fields`` to each click message, using null where parsing fails.

    If ``action`` is given, keep only events that match it exactly. Most other messages are then
    filtered out before parsing.
    """
    keys = [EVENT_KEYS[field] for field in fields]
    if action is not None:
        messages = messages.filter(may_contain_word(payload_text(), action))
        keys.append("action")
    events = messages.withColumn(
        "_event", parse_object(payload_text(), prune_schema(CLICK_PAYLOAD, keys))
    )
    if action is not None:
        events = events.filter(col("_event.action") == action)
    return events.withColumns({field: _event_field(field) for field in fields}).drop(
        "_event"
    )


def _event_field(field: str) -> Column:
    value = col("_event")[EVENT_KEYS[field]]
    if field == "event_ts":
        return when(unix_seconds(value).between(*_EPOCH_SECONDS_BOUNDS), value)
    return value


def has_any_field() -> Column:
    """Check whether at least one event field was parsed from a click message."""
    return coalesce(
        *(when(isnotnull(field), True) for field in EVENT_FIELDS), lit(False)
    )


def click_payload() -> Column:
    """Serialize the event columns to JSON that round-trips through :func:`parse_click_events`."""
    event = struct(*(col(field).alias(key) for field, key in EVENT_KEYS.items()))
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(event, json_options)


def parse_profile_records(
    messages: DataFrame,
    fields: Mapping[str, str] = DOCUMENT_FIELDS,
    payload_schema: StructType = PROFILE_PAYLOAD,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each profile message's ``results`` array into one row per element.

    Each row has the message columns except ``msg_value``, the element's position as ``record_no``,
    and one column per entry of ``fields``, which maps names to dotted paths in the record.
    Only those paths of ``payload_schema`` are parsed. With ``keep_empty``, a message without
    records yields one row with a null ``record_no``.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    schema = prune_schema(
        payload_schema, (f"results.{path}" for path in fields.values())
    )
    metadata_cols = [name for name in messages.columns if name != "msg_value"]
    return (
        messages.select(
            *metadata_cols, parse_object(payload_text(), schema).alias("_payload")
        )
        .select(
            *metadata_cols, explode_fn("_payload.results").alias("record_no", "_record")
        )
        .withColumns({name: col(f"_record.{path}") for name, path in fields.items()})
        .drop("_record")
    )


def has_email() -> Column:
    """Check whether a profile has a non-empty email to use as its document ID; never null."""
    return col("email").isNotNull() & (col("email") != "")
