"""Repairing click events with minor producer formatting errors.

Only unambiguous errors are repaired:

- an event wrapped in a single-element array;
- a number that is quoted or has a zero fractional part, or a duration with an ``ms`` suffix;
- a numeric field's key with different casing or underscores, such as ``userId``;
- a known action with different casing or surrounding spaces.

Locale-specific dates and truncated payloads are not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    json_array_length,
    lower,
    map_filter,
    map_values,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from streamlens.batch.publishing import build_lineage_headers
from streamlens.functions.json_text import is_json_object
from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    click_payload,
    payload_text,
)
from streamlens.schemas import MESSAGE_ID
from streamlens.sinks.base import Batch
from streamlens.sources.topics import Topics

# Actions emitted by the site's tracker.
KNOWN_ACTIONS = ("view", "click", "scroll")


def repair_events(messages: DataFrame) -> DataFrame:
    """Return one row per repaired message, with the corrected event and its ``repaired_fields``."""
    text = payload_text()
    is_wrapped = text.rlike(r"\A\s*\[") & (json_array_length(text) == 1)
    unwrapped = when(is_wrapped, regexp_replace(text, r"\A\s*\[", "")).otherwise(text)
    events = parse_click_events(
        messages.withColumns({"_wrapped": is_wrapped, "msg_value": unwrapped})
    )

    normalized = lower(trim("action"))
    repaired_cols = {name: col(name) for name in EVENT_FIELDS} | {
        "user_id": coalesce("user_id", _coerce_integer("user_id").try_cast("int")),
        "duration_ms": coalesce(
            "duration_ms", _coerce_integer("duration_ms", unit="ms")
        ),
        "action": when(normalized.isin(*KNOWN_ACTIONS), normalized).otherwise(
            col("action")
        ),
    }
    repaired_event = struct(
        *(value.alias(name) for name, value in repaired_cols.items())
    )

    def name_if_changed(name: str) -> Column:
        original_value = when(~col("_wrapped"), col(name))
        return when(~col("_meant")[name].eqNullSafe(original_value), name)

    return (
        # explode() blocks pushdown of the filter below, so the event is evaluated only once.
        events.withColumn("_meant", explode(array(repaired_event)))
        .withColumn(
            "repaired_fields", concat_ws(",", *map(name_if_changed, EVENT_FIELDS))
        )
        .filter(col("repaired_fields") != "")
        .select(*MESSAGE_ID, "broker_ts", "_meant.*", "repaired_fields")
        .distinct()
    )


def _coerce_integer(key: str, unit: str = "") -> Column:
    """Coerce the first non-null ``key`` value to an integer, ignoring key case and underscores."""
    text = payload_text()
    fields = when(is_json_object(text), from_json(text, "MAP<STRING, STRING>"))

    def matches_key(name: Column, value: Column) -> Column:
        return (
            lower(translate(name, "_", "")) == key.replace("_", "")
        ) & value.isNotNull()

    raw_value = get(map_values(map_filter(fields, matches_key)), 0)
    return regexp_extract(raw_value, rf"\A(-?[0-9]+)(\.0+)?({unit})?\z", 1).try_cast(
        "long"
    )


def publish_repairs(
    messages: DataFrame, target: Topics, topic: str, batch: Batch
) -> None:
    """Publish the repaired events to a corrections topic.

    Headers identify the original message and the changed fields. Do not publish to the click topic
    itself: the parseable parts of the originals have already been counted.
    """
    corrections = repair_events(messages).select(
        click_payload().alias("msg_value"),
        "broker_ts",
        build_lineage_headers(*MESSAGE_ID, "repaired_fields"),
    )
    target.publish(topic, corrections, batch)
