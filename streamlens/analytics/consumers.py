"""Consumer progress metrics, computed from the commit log and topic messages.

To avoid a range join, commits are unioned with each partition's messages as probe rows that pick
up the running totals at their position. The cost therefore scales with the sum of the two table
sizes rather than their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from streamlens.functions.clock import HOUR, SECOND, floor_time, to_micros
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import (
    RunningAggregate,
    slice_by_counter,
    running_max,
    running_min,
    running_sum,
    scan,
)
from streamlens.operators.ranges import BLOCK, block_of, count_distinct_in_block
from streamlens.schemas import PARTITION
from streamlens.storage import materialize

CONSUMER_PARTITION_KEY = ("consumer", *PARTITION)
# Bucket each partition's distinct broker timestamps by 2 ** 24 microseconds (about 17 seconds).
_TIME_BUCKET_BITS = 24


def get_consumer_positions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each consumer's position in every partition of the topics it consumes.

    ``committed_offset`` comes from the latest batch, even if an earlier one committed a higher
    offset, and is null if there is no commit. The partition's offsets range from ``first_offset``
    (inclusive) to ``latest_offset`` (exclusive).
    """
    partitions = messages.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("latest_offset"),
    )
    committed_offset = max_by("end_offset", "batch_id").alias("committed_offset")
    latest_commits = commits.groupBy(*CONSUMER_PARTITION_KEY).agg(committed_offset)
    subscriptions = latest_commits.select("consumer", "topic").distinct()
    return subscriptions.join(partitions, "topic").join(
        latest_commits, [*CONSUMER_PARTITION_KEY], "left"
    )


def compute_batch_lag(progress: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a job's progress log with each row's ``offset_lag`` behind the log end offset."""
    end_offsets = messages.groupBy(*PARTITION).agg(
        (F.max("msg_offset") + 1).alias("latest_offset")
    )
    return lookup_join(progress, materialize(end_offsets), PARTITION).select(
        *(
            "consumer",
            "topic",
            "batch_id",
            "partition_id",
            "start_offset",
            "end_offset",
        ),
        "rows_read",
        (col("latest_offset") - col("end_offset")).alias("offset_lag"),
        "committed_at",
    )


def _lookup_running_totals(
    probes: DataFrame, at: str, message_log: DataFrame, **aggs: RunningAggregate
) -> DataFrame:
    """Add its partition's running ``aggs`` to each probe, evaluated just before offset ``at``."""
    probe_offset = col(at).alias("msg_offset")
    probe_rows = probes.select(*PARTITION, probe_offset, struct("*").alias("_probe"))
    combined = message_log.withColumn("is_message", lit(1)).unionByName(
        probe_rows, True
    )
    order_cols = ["msg_offset", "is_message"]
    with_totals = scan(
        slice_by_counter(combined, "msg_offset"), PARTITION, order_cols, **aggs
    )
    return with_totals.filter(isnull("is_message")).select("_probe.*", *aggs)


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute consumer lag per partition in terms of offsets, messages and time."""
    next_offset = coalesce("committed_offset", "first_offset").alias("next_offset")
    positions = materialize(
        get_consumer_positions(commits, messages).select("*", next_offset)
    )
    # Only offset blocks containing a consumer position need message-level granularity.
    position_blocks = positions.groupBy(
        *PARTITION, block_of("next_offset").alias(BLOCK)
    ).count()
    messages_with_block = messages.withColumn(BLOCK, block_of("msg_offset"))
    offset_ranges = (
        lookup_join(messages_with_block, position_blocks, [*PARTITION, BLOCK], "left")
        .groupBy(*PARTITION, BLOCK, when(isnotnull("count"), col("msg_offset")))
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            count_distinct_in_block("msg_offset").alias("messages"),
            F.min("broker_ts").alias("oldest"),
        )
    )
    backlog = _lookup_running_totals(
        positions,
        "next_offset",
        offset_ranges.select(*PARTITION, "msg_offset", "messages", "oldest"),
        pending=running_sum("messages", "after"),
        oldest_pending=running_min("oldest", "after"),
    )
    lag = greatest(col("latest_offset") - col("next_offset"), lit(0)).alias(
        "offset_lag"
    )
    return backlog.select(
        *CONSUMER_PARTITION_KEY,
        "committed_offset",
        "latest_offset",
        lag,
        "pending",
        "oldest_pending",
    )


def _compute_batch_sums(
    commits: DataFrame, message_log: DataFrame, **metrics: Column | str
) -> DataFrame:
    """Return distinct commits with their ``start_offset`` and ``metrics`` summed over the batch.

    Each sum is the difference between the running totals at the current and previous commits.
    """
    commit_totals = _lookup_running_totals(
        commits.select(
            *CONSUMER_PARTITION_KEY, "batch_id", "end_offset", "committed_at"
        ).distinct(),
        "end_offset",
        message_log,
        **{f"all_{name}": running_sum(value) for name, value in metrics.items()},
    )
    progress = struct("batch_id", "end_offset", *(f"all_{name}" for name in metrics))
    batches = scan(
        slice_by_counter(materialize(commit_totals), "batch_id"),
        CONSUMER_PARTITION_KEY,
        ["batch_id"],
        last=running_max(progress, "before"),
    )
    is_rewind = coalesce(col("end_offset") < col("last.end_offset"), lit(False))
    sums = {
        name: when(is_rewind, 0).otherwise(
            col(f"all_{name}") - zeroifnull(f"last.all_{name}")
        )
        for name in metrics
    }
    start_offset = col("last.end_offset")
    return batches.withColumns(
        {"start_offset": start_offset, "rewound": is_rewind, **sums}
    )


def compute_batch_volumes(commits: DataFrame, message_log: DataFrame) -> DataFrame:
    """Return each committed batch's offset range, message count, byte count and rewind flag."""
    batches = _compute_batch_sums(
        commits, message_log, messages="is_message", value_bytes="value_bytes"
    )
    return batches.select(
        *CONSUMER_PARTITION_KEY,
        "batch_id",
        "start_offset",
        "end_offset",
        "messages",
        "value_bytes",
        "rewound",
    )


def compute_hourly_latency(commits: DataFrame, message_log: DataFrame) -> DataFrame:
    """Compute the committed message count and mean latency per consumer, topic and hour.

    Latency is the time from a message's broker timestamp to the commit of the batch that read it.
    """

    def to_decimal_micros(ts_col: str) -> Column:
        return unix_micros(ts_col).cast("decimal(28, 0)")

    batches = _compute_batch_sums(
        commits,
        message_log,
        messages="is_message",
        arrivals=to_decimal_micros("broker_ts"),
    )
    total_latency = (
        to_decimal_micros("committed_at") * col("messages") - col("arrivals")
    ).cast("double")
    return (
        batches.filter(col("messages") > 0)
        .groupBy(
            "consumer", "topic", floor_time("committed_at", HOUR).alias("hour_start")
        )
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum(total_latency) / F.sum("messages") / to_micros(SECOND)).alias(
                "mean_latency_s"
            ),
        )
    )


def compute_lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the partition's log end offset and the consumer lag as of each commit."""
    arrivals = messages.groupBy(
        *PARTITION, unix_micros("broker_ts").alias("instant")
    ).agg((F.max("msg_offset") + 1).alias("reached"))
    probes = (
        commits.select(
            *CONSUMER_PARTITION_KEY, "batch_id", "committed_at", "end_offset"
        )
        .distinct()
        .withColumn("instant", unix_micros("committed_at"))
    )
    # Arrivals have a null consumer, so they sort before commits with the same timestamp.
    timeline = scan(
        slice_by_counter(
            arrivals.unionByName(probes, True), "instant", _TIME_BUCKET_BITS
        ),
        PARTITION,
        ["instant", "consumer"],
        available_offset=running_max("reached"),
    )
    lag = greatest(col("available_offset") - col("end_offset"), lit(0)).alias(
        "offset_lag"
    )
    commit_rows = timeline.filter(isnotnull("consumer"))
    return commit_rows.select(
        *CONSUMER_PARTITION_KEY, "batch_id", "committed_at", "available_offset", lag
    )
