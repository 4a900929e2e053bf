"""Event-time watermarking that bounds a job's state without losing events.

A watermark alone drops late events silently, and one device with a fast clock makes all other
events late. Events are therefore checked for skew against their broker timestamp first, and only
those within tolerance advance the watermark. Even these can fall behind it when their partition or
file lags. Skewed and late events go to a side output with the ``reason`` "untimely" or "late"
respectively, so every event is either counted or quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when

from streamlens.functions.clock import (
    HOUR,
    SECOND,
    to_interval,
    to_micros,
    micros_between,
)
from streamlens.operators.payloads import parse_click_events
from streamlens.sinks.base import Batch, Layout, Store
from streamlens.sources.topics import Feed
from streamlens.streaming.job import Job


def is_timely(tolerance: timedelta) -> Column:
    """Check whether the event time is within ``tolerance`` of the broker time; never null."""
    skew = F.abs(micros_between("broker_ts", "event_ts"))
    return isnotnull("event_ts") & (skew <= to_micros(tolerance))


def lossless_watermark_delay(tolerance: timedelta, margin: timedelta = SECOND) -> str:
    """Return a watermark delay that drops no timely events if messages arrive in broker order.

    A timely event lags an earlier one by at most twice the tolerance. ``margin`` is needed because
    Spark also drops rows exactly at the watermark. Windowed aggregations need no margin, since a
    window ends after its events.
    """
    return to_interval(2 * tolerance + margin)


def with_quarantine_reason(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add the ``reason`` to record for each event if it is quarantined."""
    return events.withColumn(
        "reason", when(is_timely(tolerance), "late").otherwise("untimely")
    )


def quarantine_untimely_events(
    job: Job, events: DataFrame, store: Store, tolerance: timedelta, deadline: Column
) -> None:
    """Add a side output for untimely events and those whose ``deadline`` the watermark reached."""
    labeled = with_quarantine_reason(events, tolerance)
    append = store.open(Layout(labeled.schema))

    def should_quarantine(row: Column, watermark: Column) -> Column:
        return (row["reason"] == "untimely") | (row["deadline"] <= watermark)

    def write_quarantine(quarantined: DataFrame, batch: Batch) -> None:
        append(quarantined.drop("deadline"), batch)

    job.alongside(
        labeled.withColumn("deadline", deadline), write_quarantine, should_quarantine
    )


def stream_timestamped_events(
    job: Job,
    feed: Feed,
    fields: Sequence[str],
    quarantine: Store | None = None,
    tolerance: timedelta = HOUR,
    deadline: Column | None = None,
    *,
    action: str | None = None,
    margin: timedelta = SECOND,
) -> DataFrame:
    """Stream ``event_ts`` and ``fields`` for the feed's events that have a timestamp.

    Without a ``quarantine`` store, all such events are returned and state is kept indefinitely.
    With one, only timely events are returned, a watermark is applied, and ``job`` quarantines the
    other messages. ``deadline`` is the time at which an event's first window closes.
    """
    messages = job.follow(feed)
    events = parse_click_events(messages, ["event_ts", *fields], action)
    if quarantine is None:
        return events.filter(isnotnull("event_ts")).select("event_ts", *fields)
    quarantine_untimely_events(
        job,
        parse_click_events(messages, ["event_ts"], action),
        quarantine,
        tolerance,
        deadline,
    )
    timely_events = events.filter(is_timely(tolerance)).select("event_ts", *fields)
    return timely_events.withWatermark(
        "event_ts", lossless_watermark_delay(tolerance, margin)
    )
