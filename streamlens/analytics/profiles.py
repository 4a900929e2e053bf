"""Reports on the profile topic and the user directory built from it.

Email addresses serve as document ids and are compared exactly, except in joins with accounts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    flatten,
    grouping_id,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from streamlens.functions.clock import HOUR, floor_time
from streamlens.functions.json_text import parse_object, prune_schema
from streamlens.operators.graph import connected_components
from streamlens.operators.lookups import lookup_join
from streamlens.operators.ordered import (
    as_of_join,
    slice_by_range,
    running_max,
    running_min,
    running_sum,
    scan,
)
from streamlens.operators.payloads import (
    parse_click_events,
    has_email,
    payload_text,
    parse_profile_records,
)
from streamlens.operators.ranking import latest_per_key, latest_n
from streamlens.schemas import (
    DOCUMENT_FIELDS,
    MESSAGE_ID,
    PROFILE_PAYLOAD,
    RECORD_ORDER,
)
from streamlens.storage import materialize

# Free-form map fields that are safe to export; login and id contain sensitive data.
EXPORTED_MAPS = ("dob", "registered", "picture")


def _extract_records(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the email, ``fields`` and ordering columns from records that have an email."""
    fields = {"email": "email", **fields}
    return (
        parse_profile_records(messages, fields)
        .filter(has_email())
        .select(*fields, *RECORD_ORDER)
    )


def _get_document_fields(*names: str) -> dict[str, str]:
    return {name: DOCUMENT_FIELDS[name] for name in names}


def explode_map_entries(messages: DataFrame) -> DataFrame:
    """Explode each message's ``info`` map (as record -1) and its records' ``EXPORTED_MAPS``."""

    def build_map_struct(record_no: Column, name: str, entries: Column) -> Column:
        return struct(
            record_no.alias("record_no"),
            lit(name).alias("map_name"),
            entries.alias("entries"),
        )

    def extract_record_maps(record: Column, record_no: Column) -> Column:
        return array(
            *(build_map_struct(record_no, name, record[name]) for name in EXPORTED_MAPS)
        )

    schema = prune_schema(
        PROFILE_PAYLOAD, ["info", *(f"results.{name}" for name in EXPORTED_MAPS)]
    )
    maps = concat(
        array(build_map_struct(lit(-1), "info", col("payload.info"))),
        coalesce(flatten(transform("payload.results", extract_record_maps)), array()),
    )
    entry = explode("entries").alias("entry_key", "entry_value")
    return (
        messages.select(*MESSAGE_ID, "msg_value")
        .distinct()
        .select(*MESSAGE_ID, parse_object(payload_text(), schema).alias("payload"))
        .select(*MESSAGE_ID, inline(maps))
        .select(*MESSAGE_ID, "record_no", "map_name", entry)
    )


def build_change_history(messages: DataFrame) -> DataFrame:
    """Build each document's SCD Type 2 history, with version numbers and validity intervals."""
    records = _extract_records(messages, DOCUMENT_FIELDS).distinct()
    document = struct(*DOCUMENT_FIELDS)
    with_previous = scan(
        slice_by_range(records, ["email"], RECORD_ORDER),
        ["email"],
        RECORD_ORDER,
        last=running_max(struct(*RECORD_ORDER, document.alias("document")), "before"),
    )
    changes = with_previous.filter(~document.eqNullSafe(col("last.document"))).drop(
        "last"
    )
    versions = scan(
        materialize(changes),
        ["email"],
        RECORD_ORDER,
        version_no=running_sum(lit(1)),
        valid_to=running_min("broker_ts", "after"),
    )
    valid_from = col("broker_ts").alias("valid_from")
    return versions.select(*DOCUMENT_FIELDS, "version_no", valid_from, "valid_to")


def compute_hourly_growth(messages: DataFrame) -> DataFrame:
    """Compute hourly document inserts, overwrites and the cumulative document count."""
    hour = floor_time("broker_ts", HOUR).alias("hour_start")
    email_hour_counts = materialize(
        _extract_records(messages, {}).distinct().groupBy("email", hour).count()
    )
    record_counts = email_hour_counts.groupBy("hour_start").agg(
        F.sum("count").alias("records")
    )
    first_seen = email_hour_counts.groupBy("email").agg(
        F.min("hour_start").alias("hour_start")
    )
    insert_counts = first_seen.groupBy("hour_start").agg(
        F.count("*").alias("new_documents")
    )
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        record_counts.join(insert_counts, "hour_start", "left")
        .fillna(0, "new_documents")
        .withColumn("overwrites", col("records") - col("new_documents"))
        .withColumn("doc_count", F.sum("new_documents").over(cumulative_window))
    )


def rollup_demographics(messages: DataFrame) -> DataFrame:
    """Count current documents by country, gender and age decade, with subtotals per ``depth``."""
    records = _extract_records(
        messages, {**_get_document_fields("country", "gender"), "age": "dob.age"}
    )
    age = when(col("age").rlike(r"\A[0-9]{1,3}\z"), col("age").try_cast("int"))
    dimensions = ["country", "gender", "age_band"]
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    return (
        latest_per_key(records, ["email"], RECORD_ORDER)
        .withColumn("age_band", age - age % 10)
        .rollup(*dimensions)
        .agg(depth, F.count("*").alias("doc_count"))
        .select("depth", *dimensions, "doc_count")
    )


def get_recent_documents(
    documents: DataFrame, order_cols: Sequence[str] = RECORD_ORDER, count: int = 20
) -> DataFrame:
    """Return the latest ``count`` documents with a ``recency`` rank and the total ``doc_count``."""
    doc_count = documents.agg(F.count("*")).scalar().alias("doc_count")
    return latest_n(documents, order_cols, count).select(
        "recency", *DOCUMENT_FIELDS, doc_count
    )


def count_documents(documents: DataFrame) -> DataFrame:
    """Count documents and distinct emails per keyed index and overall (null ``index_name``)."""
    last_indexed = F.max("indexed_at").alias("last_indexed_at")
    per_index = documents.groupBy("index_name").agg(
        F.count("*").alias("doc_count"),
        F.count("*").alias("distinct_emails"),
        last_indexed,
    )
    overall = documents.agg(
        lit(None), F.count("*"), count_distinct("email"), last_indexed
    )
    return per_index.union(overall)


def find_identity_clusters(messages: DataFrame) -> DataFrame:
    """Cluster emails that are transitively connected by shared phone numbers or login ids.

    Emails sharing an identifier are linked to the minimum email in their group, so a very common
    identifier adds one edge per email rather than one per pair.
    """
    records = _extract_records(messages, {"phone": "phone", "login": "login.uuid"})
    identifier = posexplode(array("phone", "login")).alias("kind", "value")
    identifiers = materialize(records.select("email", identifier).distinct())
    valid_identifiers = identifiers.filter(col("value") != "")
    representatives = (
        valid_identifiers.groupBy("kind", "value")
        .agg(F.min("email").alias("dst"), F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(
        valid_identifiers, representatives, ["kind", "value"]
    ).withColumnRenamed("email", "src")
    members = connected_components(edges).toDF("email", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("email", col("cluster_id"))
    clustered_emails = lookup_join(members, cluster_sizes, ["cluster_id"]).unionByName(
        roots
    )
    return (
        identifiers.select("email")
        .distinct()
        .join(clustered_emails, "email", "left")
        .select(
            "email", coalesce("cluster_id", "email").alias("cluster_id"), "cluster_size"
        )
        .fillna(1, "cluster_size")
    )


def _with_email_join_key(df: DataFrame) -> DataFrame:
    """Replace ``email`` with a normalized ``address`` join key, dropping null or blank emails."""
    normalized_email = lower(trim("email"))
    return (
        df.withColumn("address", normalized_email)
        .filter(col("address") != "")
        .drop("email")
    )


def count_clicks_by_country(
    click_messages: DataFrame, accounts: DataFrame, profile_messages: DataFrame
) -> DataFrame:
    """Count clicks and users who clicked, by the country and gender in their latest profile."""
    records = _with_email_join_key(
        _extract_records(profile_messages, _get_document_fields("country", "gender"))
    )
    clicks_per_user = (
        parse_click_events(click_messages, ["user_id"], action="click")
        .groupBy("user_id")
        .count()
    )
    clicks_per_email = (
        clicks_per_user.join(
            _with_email_join_key(accounts.select("user_id", "email")), "user_id", "left"
        )
        .groupBy("address")
        .agg(F.sum("count").alias("clicks"), F.count("user_id").alias("users"))
    )
    return (
        clicks_per_email.join(
            latest_per_key(records, ["address"], RECORD_ORDER), "address", "left"
        )
        .groupBy("country", "gender")
        .agg(F.sum("clicks").alias("total_clicks"), F.sum("users").alias("user_count"))
    )


def enrich_clicks_with_location(
    click_messages: DataFrame, accounts: DataFrame, profile_messages: DataFrame
) -> DataFrame:
    """Deduplicate clicks and add the user's profile location as of each click's broker time."""
    records = _with_email_join_key(
        _extract_records(profile_messages, _get_document_fields("city", "country"))
    )
    locations = latest_per_key(records, ["address", "broker_ts"], RECORD_ORDER)
    parsed_clicks = parse_click_events(click_messages, ["user_id"], action="click")
    distinct_clicks = materialize(
        parsed_clicks.select(*MESSAGE_ID, "user_id", "broker_ts").distinct()
    )
    account_emails = _with_email_join_key(accounts.select("user_id", "email"))
    clicks = lookup_join(distinct_clicks, account_emails, ["user_id"], "left")
    versions = locations.select("address", "broker_ts", "city", "country")
    return as_of_join(clicks, versions, "address", "broker_ts", "profile").select(
        *MESSAGE_ID,
        "user_id",
        col("profile.broker_ts").alias("profile_ts"),
        "profile.city",
        "profile.country",
    )
