"""Health of topics: sizes, arrivals per trigger, loss and duplication, and disorder.

A topic has few partitions, so nothing here sorts a whole partition in one task, and message
values are reduced to their length before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_validate_utf8,
    unix_micros,
    unix_seconds,
    when,
)

from streamlens.functions.clock import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
)
from streamlens.operators.ordered import slice_by_counter, running_max, scan
from streamlens.operators.payloads import parse_click_events, value_bytes
from streamlens.schemas import MESSAGE_ID, PARTITION


def message_ledger(messages: DataFrame) -> DataFrame:
    """One narrow row per message, however often it was delivered."""
    # Copies agree in everything. Unlike a distinct, this lets unused columns go unread.
    return messages.groupBy(*PARTITION, "msg_offset").agg(
        F.max("broker_ts").alias("broker_ts"),
        F.max(value_bytes()).alias("value_bytes"),
        F.max(isnotnull("msg_key")).alias("keyed"),
    )


def summarize_partitions(ledger: DataFrame) -> DataFrame:
    """Per partition: its messages, offset and time bounds, size and share of its topic."""
    partitions = ledger.groupBy(*PARTITION).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"),
        count_if("keyed").alias("keyed"),
        F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"),
    )
    in_topic = F.sum("messages").over(Window.partitionBy("topic"))
    return partitions.withColumn("topic_share", col("messages") / in_topic)


def build_arrival_timeline(
    ledger: DataFrame, trigger: timedelta = 5 * SECOND
) -> DataFrame:
    """The offsets and volume that each trigger interval brings to each partition of a topic."""
    interval_start = floor_time("broker_ts", trigger).alias("interval_start")
    return ledger.groupBy(interval_start, "partition_id").agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def compare_trigger_intervals(
    ledger: DataFrame, intervals_s: Sequence[int] = (1, 5, 10, 60, 300)
) -> DataFrame:
    """For each trigger interval: the batches it would cut a topic into, and the wait it adds.

    Triggers fire at whole multiples of their interval, and one that finds nothing runs no batch.
    """
    instant = unix_micros("broker_ts")
    whole_second = lit(to_micros(SECOND))
    seconds = ledger.groupBy(unix_seconds("broker_ts").alias("second")).agg(
        count("*").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        (F.sum(pmod(instant, whole_second)) / whole_second).alias("fractions"),
    )
    into_batch = pmod("second", "interval_s")
    waited = (col("interval_s") - into_batch) * col("messages") - col("fractions")
    batches = (
        seconds.withColumn("interval_s", explode(lit(list(intervals_s))))
        .groupBy("interval_s", col("second") - into_batch)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.sum(waited).alias("waited"),
        )
    )
    return batches.groupBy("interval_s").agg(
        count("*").alias("batches"),
        avg("messages").alias("mean_messages"),
        F.max("messages").alias("peak_messages"),
        F.max("value_bytes").alias("peak_bytes"),
        (F.sum("waited") / F.sum("messages")).alias("mean_wait_s"),
    )


def find_cross_partition_keys(messages: DataFrame) -> DataFrame:
    """The message keys that occur in several partitions, so that consumers see them out of order.

    ``strays`` are a key's messages outside the partition that has most of them.
    """
    shares = (
        messages.filter(isnotnull("msg_key"))
        .groupBy(*PARTITION, "msg_key")
        .agg(count_distinct("msg_offset").alias("messages"))
    )
    key_hex = F.hex("msg_key").alias("key_hex")
    key_text = try_validate_utf8(col("msg_key").cast("string")).alias("key_text")
    return (
        shares.groupBy("topic", "msg_key")
        .agg(
            count("*").alias("partitions"),
            F.sum("messages").alias("messages"),
            (F.sum("messages") - F.max("messages")).alias("strays"),
        )
        .filter(col("partitions") > 1)
        .select("topic", key_hex, key_text, "partitions", "messages", "strays")
    )


def find_offset_anomalies(messages: DataFrame) -> DataFrame:
    """Each ``gap`` between two present offsets, and each offset that is a ``repeat``."""
    present = messages.groupBy(*PARTITION, "msg_offset").count()
    offsets = scan(
        slice_by_counter(present, "msg_offset"),
        PARTITION,
        ["msg_offset"],
        previous=running_max("msg_offset", "before"),
    )
    offset = col("msg_offset")
    expected = col("previous") + 1
    copies = col("count")
    shape = (
        "STRUCT<start_offset BIGINT, end_offset BIGINT, finding STRING, copies BIGINT>"
    )
    gap = when(expected < offset, struct(expected, offset, lit("gap"), lit(0)))
    repeat = when(copies > 1, struct(offset, offset + 1, lit("repeat"), copies))
    return (
        offsets.filter((expected < offset) | (copies > 1))
        .select(*PARTITION, inline(array(gap.cast(shape), repeat.cast(shape))))
        .filter(isnotnull("finding"))
    )


def count_late_events(
    messages: DataFrame,
    allowances_s: Sequence[int] = (5, 60, 600, 3600, 86400),
    max_lead: timedelta = MINUTE,
) -> DataFrame:
    """Per partition of a click topic, how many events each watermark delay would find late.

    An event's delay is how far it lies behind the newest event at a lower offset. Events more
    than ``max_lead`` ahead of their broker time have broken clocks and are left out.
    """
    events = (
        parse_click_events(messages, ["event_ts"])
        .filter(micros_between("broker_ts", "event_ts") <= to_micros(max_lead))
        # The optimizer would drop a distinct from one branch of the scan, and so parse twice.
        .groupBy(*MESSAGE_ID)
        .agg(F.max("event_ts").alias("event_ts"))
    )
    with_newest = scan(
        slice_by_counter(events, "msg_offset"),
        ["partition_id"],
        ["msg_offset"],
        newest=running_max("event_ts", "before"),
    )
    delay = micros_between("event_ts", "newest")
    per_allowance = (
        struct(
            lit(seconds).alias("allowance_s"),
            count("*").alias("event_count"),
            count_if(delay > to_micros(seconds * SECOND)).alias("late_events"),
        )
        for seconds in allowances_s
    )
    return (
        with_newest.groupBy("partition_id")
        .agg(array(*per_allowance).alias("allowances"))
        .select("partition_id", inline("allowances"))
        .withColumn("late_share", col("late_events") / col("event_count"))
    )
