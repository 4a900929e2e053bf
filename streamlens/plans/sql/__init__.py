"""DuckDB reference queries that define each plan's expected result over the same tables.

The tests compare plan output against these queries, which are not designed to scale. Each
``<plan>.sql`` may reference the shared CTEs defined in ``_<relation>.sql`` files. Timestamps are
returned in UTC, without a time zone.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Columns omitted from the reference queries because their values are implementation-dependent.
NONDETERMINISTIC_COLUMNS = {
    "click_stream_dedup": ("partition_id", "msg_offset"),
    "api_responses_to_topic": ("partition_id", "msg_offset"),
    "click_counter_progress": ("committed_at",),
    "search_index_append_once": ("doc_id",),
    "events_to_topic": ("payload",),
    "topic_rekey_by_user": ("new_partition", "new_offset"),
}

# Columns that a plan approximates and its reference query computes exactly.
ESTIMATED_COLUMNS = {
    "approx_live_document_count": "approx_documents",
    "approx_visitors_rollup": "approx_visitors",
}


def _load_sql_files() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def with_shared_ctes(query: str) -> str:
    """Return ``query`` as a single statement, prefixed with the shared CTEs it depends on."""
    shared_ctes = {
        name[1:]: sql for name, sql in _load_sql_files().items() if name.startswith("_")
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                resolve_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    resolve_dependencies(query)
    if not required_ctes:
        return query
    return "WITH " + ",\n".join(required_ctes.values()) + f"\nSELECT * FROM (\n{query})"


def statements() -> dict[str, str]:
    """Return all available reference queries, keyed by plan name."""
    queries = {
        name: sql for name, sql in _load_sql_files().items() if not name.startswith("_")
    }
    return {name: with_shared_ctes(queries[name]) for name in sorted(queries)}


def exact_statements() -> dict[str, str]:
    """Return the reference queries for plans with no nondeterministic or estimated columns."""
    inexact_plans = NONDETERMINISTIC_COLUMNS.keys() | ESTIMATED_COLUMNS.keys()
    return {
        name: sql for name, sql in statements().items() if name not in inexact_plans
    }
