"""Detecting invalid messages that lenient parsing would silently drop or miscount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.functions.json_text import parse_object, prune_schema
from streamlens.operators.payloads import (
    EVENT_FIELDS,
    parse_click_events,
    payload_text,
    value_bytes,
)
from streamlens.schemas import CLICK_PAYLOAD, MESSAGE_ID, PROFILE_PAYLOAD
from streamlens.sinks.base import Batch, Store, write_batch
from streamlens.storage import cached

WHOLE_MESSAGE = -1


def _extract_raw_values(condition: Column, keys: list[str]) -> Column:
    """Parse ``keys`` as strings where ``condition`` holds, so that only missing values are null."""
    string_schema = StructType([StructField(key, StringType()) for key in keys])
    return parse_object(when(condition, payload_text()), string_schema)


def check_clicks(messages: DataFrame) -> DataFrame:
    """Parse click messages and add a validation failure ``reason``, which is null if valid."""
    checked_fields = ["user_id", "event_ts", "duration_ms", "action"]
    has_nulls = greatest(*(isnull(field) for field in checked_fields))

    def has_type_mismatch(field: str, key: str) -> Column:
        return isnull(field) & isnotnull(f"_raw.{key}")

    reason = (
        when(value_bytes() == 0, "empty")
        .when(has_nulls & isnull("_raw"), "unreadable")
        .when(has_type_mismatch("user_id", "user_id"), "bad_user_id")
        .when(has_type_mismatch("event_ts", "timestamp"), "bad_timestamp")
        .when(has_type_mismatch("duration_ms", "duration_ms"), "bad_duration")
        .when(isnull("user_id"), "no_user_id")
        .when(isnull("event_ts"), "no_timestamp")
        .when(isnull("action"), "no_action")
    )
    events = parse_click_events(messages).withColumn(
        "_raw", _extract_raw_values(has_nulls, CLICK_PAYLOAD.names)
    )
    return events.withColumn("reason", reason).drop("_raw")


def validate_clicks(
    messages: DataFrame, target: Store, quarantine: Store, batch: Batch
) -> None:
    """Deduplicate click messages; write valid events to ``target`` and the rest to ``quarantine``.

    Quarantined rows include the raw bytes, the failure ``reason``, and a ``counted`` flag showing
    whether the message is still included in the click totals.
    """
    raw_if_invalid = when(isnotnull("reason"), col("msg_value")).alias("msg_value")
    is_counted = col("action").eqNullSafe("click").alias("counted")
    id_cols = [*MESSAGE_ID, "broker_ts"]
    checked = check_clicks(messages).select(
        *id_cols, *EVENT_FIELDS, "reason", raw_if_invalid
    )
    with cached(checked.distinct()) as deduplicated:
        valid = deduplicated.filter(isnull("reason"))
        invalid = deduplicated.filter(isnotnull("reason"))
        write_batch(target, valid.select(*id_cols, *EVENT_FIELDS), batch)
        write_batch(
            quarantine,
            invalid.select(*id_cols, "reason", is_counted, "msg_value"),
            batch,
        )


def find_profile_errors(messages: DataFrame) -> DataFrame:
    """Report why a profile message yields no records or a record has no document ID.

    Each error appears once. ``record_no`` is the index of the affected record, or
    ``WHOLE_MESSAGE`` for a message-level error.
    """
    results = col("_payload.results")
    message_error = (
        when(size(results) == 0, "empty_results")
        .when(results.isNotNull(), None)
        .when(value_bytes() == 0, "empty")
        .when(isnull("_payload"), "unreadable")
        .when(isnull("_raw.results"), "no_results")
        .otherwise("not_array")
    )

    def get_record_error(record: Column) -> Column:
        is_email_missing = coalesce(record["email"], lit("")) == ""
        return when(record.isNull(), "null_record").when(is_email_missing, "no_email")

    errors = concat(
        array(message_error), coalesce(transform(results, get_record_error), array())
    )
    email_schema = prune_schema(PROFILE_PAYLOAD, ["results.email"])
    return (
        messages.withColumn("_payload", parse_object(payload_text(), email_schema))
        .withColumn("_raw", _extract_raw_values(results.isNull(), ["results"]))
        .select(*MESSAGE_ID, posexplode(errors).alias("place", "reason"))
        .filter(isnotnull("reason"))
        .select(
            *MESSAGE_ID, (col("place") + WHOLE_MESSAGE).alias("record_no"), "reason"
        )
        .distinct()
    )
