"""Producer health metrics: payload schema drift and profile service availability and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from streamlens.functions.clock import HOUR, floor_time
from streamlens.functions.json_text import (
    is_json_object,
    json_type,
    parse_object,
    prune_schema,
)
from streamlens.operators.ordered import slice_by_range, running_max, running_min, scan
from streamlens.operators.payloads import payload_text
from streamlens.operators.ranges import block_of, count_distinct_in_block
from streamlens.operators.summaries import exact_percentile
from streamlens.schemas import (
    CLICK_PAYLOAD,
    PROFILE_PAYLOAD,
    PROFILE_RECORD,
    RECORD_ORDER,
)
from streamlens.sources.http import is_success

_JSON_OBJECT_TYPE = MapType(StringType(), VariantType())


def detect_schema_drift(
    click_messages: DataFrame, profile_messages: DataFrame
) -> DataFrame:
    """Report counts and first/last seen times per field and JSON type in clicks and profiles.

    ``declared`` indicates whether the field is in the feed's schema. Redelivered messages are
    counted once.
    """
    return _summarize_fields(
        "click", _count_event_objects(click_messages), CLICK_PAYLOAD
    ).union(
        _summarize_fields(
            "profile", _extract_profile_objects(profile_messages), PROFILE_RECORD
        )
    )


def _count_event_objects(messages: DataFrame) -> DataFrame:
    """Count click payloads by inferred schema, exploding only one sample payload per schema."""
    inferred_schema = schema_of_variant(try_parse_json(payload_text()))
    # Payloads that are not strict JSON have no inferred schema, so group them by content hash.
    schema_key = coalesce(inferred_schema, sha2("msg_value", 256)).alias("kind")
    sample_payload = any_value("msg_value").alias("msg_value")
    fields = when(
        is_json_object(payload_text()), from_json(payload_text(), _JSON_OBJECT_TYPE)
    )
    return (
        messages.groupBy(schema_key, "partition_id", block_of("msg_offset"))
        .agg(sample_payload, *_offset_block_aggs())
        .groupBy("kind")
        .agg(sample_payload, *_rollup_aggs())
        .select("*", explode(fields).alias("field_name", "value"))
        .withColumn("json_type", json_type(col("value")))
    )


def _extract_profile_objects(messages: DataFrame) -> DataFrame:
    generic_schema = StructType([StructField("results", ArrayType(_JSON_OBJECT_TYPE))])
    return (
        messages.withColumn("payload", parse_object(payload_text(), generic_schema))
        .select("*", posexplode("payload.results").alias("record_no", "fields"))
        .select(*RECORD_ORDER, explode("fields").alias("field_name", "value"))
        .withColumn("json_type", json_type(col("value")))
        .groupBy(
            "field_name",
            "json_type",
            "record_no",
            "partition_id",
            block_of("msg_offset"),
        )
        .agg(*_offset_block_aggs())
    )


def _offset_block_aggs() -> list[Column]:
    """Return aggregates for the distinct message count and time range of an offset block."""
    return [
        count_distinct_in_block("msg_offset").alias("objects"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    ]


def _rollup_aggs() -> list[Column]:
    return [
        F.sum("objects").alias("objects"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _summarize_fields(
    feed: str, field_counts: DataFrame, declared_schema: StructType
) -> DataFrame:
    return (
        field_counts.groupBy("field_name", "json_type")
        .agg(*_rollup_aggs())
        .select(lit(feed).alias("feed"), "*")
        .withColumn("declared", col("field_name").isin(declared_schema.names))
    )


def summarize_service_health(responses: DataFrame) -> DataFrame:
    """Aggregate call outcomes, records returned and exact p95 latency per endpoint and hour."""
    group_cols = ["endpoint", "hour_start"]
    calls = responses.withColumn("hour_start", floor_time("finished_at", HOUR))
    payload = parse_object(
        when(is_success(), col("body")),
        prune_schema(PROFILE_PAYLOAD, ["results.gender"]),
    )
    counts = (
        calls.withColumn("payload", payload)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("calls"),
            count_if(is_success()).alias("succeeded"),
            count_if(isnull("status_code")).alias("unanswered"),
            count_if(isnotnull("status_code") & ~is_success()).alias("failed"),
            zeroifnull(F.sum(array_size("payload.results"))).alias("records"),
        )
    )
    p95_latency = exact_percentile(calls, group_cols, "elapsed_ms", 95)
    return counts.join(
        p95_latency.withColumnRenamed("elapsed_ms", "p95_ms"), group_cols, "left"
    )


def find_outages(responses: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find periods in which an endpoint had at least ``min_failures`` consecutive failed calls.

    ``last_success`` is null if no success precedes the outage, and ``recovered_at`` is null if it
    is ongoing. Failures with the same timestamp as a success are excluded.
    """
    status_by_ts = responses.groupBy("endpoint", "finished_at").agg(
        count("*").alias("calls"), bool_or(is_success()).alias("is_up")
    )
    success_ts = when(col("is_up"), col("finished_at"))
    with_success_bounds = scan(
        slice_by_range(status_by_ts, ["endpoint"], ["finished_at"]),
        ["endpoint"],
        ["finished_at"],
        last_success=running_max(success_ts, "before"),
        recovered_at=running_min(success_ts, "after"),
    )
    return (
        with_success_bounds.filter(~col("is_up"))
        .groupBy("endpoint", "last_success", "recovered_at")
        .agg(
            F.min("finished_at").alias("first_failure"),
            F.max("finished_at").alias("last_failure"),
            F.sum("calls").alias("failed_calls"),
        )
        .filter(col("failed_calls") >= min_failures)
    )
