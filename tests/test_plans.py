"""Tests comparing each plan with its reference SQL, or a brute-force version if it has none."""

import bisect
import json
import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote_plus

import numpy as np
import pytest

from streamlens.plans import sql
from streamlens.plans.catalog import PLANS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    executed_plans,
    group_by_key,
    collect_sorted_rows,
    run_sql,
    select,
)

SQL_STATEMENTS = sql.statements()


def run_plan_and_check_against_sql(spark, data_dir, name):
    """Run a plan, check every column that its reference SQL produces, and return the plan's rows."""
    with executed_plans(spark) as physical_plans:
        result_df = PLANS[name](spark, data_dir)
        rows = result_df.collect()
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert columns == [
        c
        for c in result_df.columns
        if c not in sql.NONDETERMINISTIC_COLUMNS.get(name, ())
    ]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(physical_plans)
    )
    assert_same_rows(([row[column] for column in columns] for row in rows), expected)
    return rows


def test_every_sql_statement_has_a_plan():
    assert SQL_STATEMENTS.keys() <= PLANS.keys()


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text("utf-8")
    assert sorted(re.findall(r"^### (\w+)$", docs, re.M)) == sorted(PLANS)


def test_each_batch_has_one_non_decreasing_commit_timestamp(spark, data_dir):
    rows = run_plan_and_check_against_sql(spark, data_dir, "click_counter_progress")
    commits = sorted({(row.committed_at, row.batch_id) for row in rows})
    assert [batch_id for _, batch_id in commits] == list(range(len(commits)))


def test_search_documents_have_unique_ids(spark, data_dir):
    rows = run_plan_and_check_against_sql(spark, data_dir, "search_index_append_once")
    assert len({row.doc_id for row in rows} - {None, ""}) == len(rows)


def test_deduplicated_events_reference_a_matching_source_message(spark, data_dir):
    source_rows = select(
        data_dir,
        "SELECT user_id, event_ts, page_url, action, duration_ms, partition_id, msg_offset "
        "FROM stream_events",
    )
    assert set(
        map(
            tuple, run_plan_and_check_against_sql(spark, data_dir, "click_stream_dedup")
        )
    ) <= set(source_rows)


def test_published_responses_are_balanced_across_three_partitions(spark, data_dir):
    rows = run_plan_and_check_against_sql(spark, data_dir, "api_responses_to_topic")
    sequence_numbers = sorted(3 * row.msg_offset + row.partition_id for row in rows)
    assert sequence_numbers == list(range(len(rows)))
    assert {row.partition_id for row in rows} <= {0, 1, 2}


def test_published_events_have_only_declared_keys(spark, data_dir):
    declared_keys = {"user_id", "timestamp", "page_url", "action", "duration_ms"}
    for row in run_plan_and_check_against_sql(spark, data_dir, "events_to_topic"):
        payload = json.loads(row.payload)
        assert (
            payload.keys() <= declared_keys and payload.get("page_url") == row.page_url
        )


def test_rekeyed_topic_keeps_each_user_in_one_ordered_partition(spark, data_dir):
    rows = run_plan_and_check_against_sql(spark, data_dir, "topic_rekey_by_user")
    broker_ts_sql = "SELECT (partition_id, msg_offset), broker_ts FROM stream_events"
    broker_timestamps = dict(select(data_dir, broker_ts_sql))
    for user_id, partitions in group_by_key(
        (row.user_id, row.new_partition) for row in rows
    ).items():
        assert user_id is None or len(set(partitions)) == 1
    rows.sort(key=lambda row: (broker_timestamps[row[:2]], *row[:2]))
    for partition, offsets in group_by_key(
        (row.new_partition, row.new_offset) for row in rows
    ).items():
        assert 0 <= partition < 12 and offsets == list(range(len(offsets)))


@pytest.mark.parametrize("name", sql.ESTIMATED_COLUMNS)
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, name):
    result_df = PLANS[name](spark, data_dir)
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == columns and columns[-1] == sql.ESTIMATED_COLUMNS[name]
    rows = collect_sorted_rows(result_df)
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert_same_rows((row[:-1] for row in rows), exact_counts)
    for *key, estimate in rows:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_heavy_hitter_urls_are_within_error_bounds(spark, data_dir):
    urls = select(
        data_dir, "SELECT page_url FROM stream_clicks WHERE page_url IS NOT NULL"
    )
    exact_counts = Counter(url for (url,) in urls)
    total = len(urls)
    rows = collect_sorted_rows(PLANS["approx_heavy_urls"](spark, data_dir))
    reported_urls = {url for url, _, _ in rows}
    assert len(reported_urls) == len(rows)
    assert reported_urls >= {
        url for url, clicks in exact_counts.items() if clicks >= 0.002 * total
    }
    for url, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[url] >= 0.001 * total
        assert abs(estimate - exact_counts[url]) <= 0.001 * total


def test_dwell_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    durations_sql = """
        SELECT page_path, duration_ms FROM archived_events
        WHERE action = 'view' AND page_url IS NOT NULL AND duration_ms >= 0"""
    durations = group_by_key(sorted(select(data_dir, durations_sql)))
    rows = collect_sorted_rows(PLANS["approx_dwell_quantiles"](spark, data_dir))
    assert [row[:2] for row in rows] == [
        (path, len(values)) for path, values in durations.items()
    ]
    for path, count, *estimates in rows:
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            lower_rank = bisect.bisect_left(durations[path], estimate)
            upper_rank = bisect.bisect_right(durations[path], estimate)
            assert lower_rank < upper_rank
            assert (
                100 * lower_rank <= (percentile + 1) * count
                and 100 * upper_rank >= (percentile - 1) * count
            )


def test_search_terms_match_python_reference(spark, data_dir):
    def extract_search_term(url):
        query_params = url.removeprefix("/find?").partition("#")[0].split("&")
        value = next(
            (param[2:] for param in query_params if param.startswith("q=")), ""
        )
        if "%" in re.sub("%[0-9A-Fa-f]{2}", "", value):
            return ""
        return " ".join(filter(None, unquote_plus(value).lower().split(" ")))

    searches_sql = """
        SELECT page_url, action, user_id FROM click_archive
        WHERE action IN ('view', 'click') AND starts_with(page_url, '/find?')"""
    events_by_term = group_by_key(
        (extract_search_term(url), event)
        for url, *event in select(data_dir, searches_sql)
    )
    expected = []
    for term in events_by_term.keys() - {""}:
        actions, user_ids = zip(*events_by_term[term])
        num_users = len({*user_ids} - {None})
        expected.append(
            (term, actions.count("view"), actions.count("click"), num_users)
        )
    assert_same_rows(PLANS["search_terms"](spark, data_dir).collect(), expected)


def test_page_rank_matches_exact_solution(spark, data_dir):
    transitions = select(
        data_dir,
        "SELECT from_path, page_path FROM ordered_views WHERE from_path <> page_path",
    )
    page_index = {
        path: i
        for i, path in enumerate(
            {path for transition in transitions for path in transition}
        )
    }
    counts = np.zeros((len(page_index), len(page_index)))
    for src, dst in transitions:
        counts[page_index[src], page_index[dst]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(page_index), 0.15) / max(len(page_index), 1)
    expected = np.linalg.solve(
        np.eye(len(page_index)) - 0.85 * transition_matrix.T, teleport_vector
    )

    rows = collect_sorted_rows(PLANS["page_rank"](spark, data_dir))
    assert len(rows) == len(page_index)
    assert dict(rows) == pytest.approx(dict(zip(page_index, expected)), rel=0.001)


def test_basket_reach_probability_matches_markov_chain_solution(spark, data_dir):
    transitions_sql = """
        SELECT page_path, CASE WHEN lead(event_ts) OVER trail <= event_ts + INTERVAL 30 MINUTE
                               THEN lead(page_path) OVER trail END
        FROM (SELECT DISTINCT * FROM archived_events
              WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND page_url IS NOT NULL
                AND (action = 'view' OR action = 'click' AND page_path = '/basket/add'))
        WINDOW trail AS (PARTITION BY user_id ORDER BY event_ts, event_id)"""
    successors = group_by_key(select(data_dir, transitions_sql))
    page_index = {path: i for i, path in enumerate(successors)}
    transition_matrix = np.zeros((len(page_index), len(page_index)))
    for path in successors.keys() - {"/basket/add"}:
        for next_path in successors[path]:
            if next_path is not None:
                transition_matrix[page_index[path], page_index[next_path]] += 1 / len(
                    successors[path]
                )
    is_target = np.array([path == "/basket/add" for path in page_index], float)
    expected = np.linalg.solve(np.eye(len(page_index)) - transition_matrix, is_target)

    rows = collect_sorted_rows(PLANS["basket_reach_probability"](spark, data_dir))
    assert_same_rows(
        (row[:2] for row in rows),
        ((path, len(successors[path])) for path in page_index),
    )
    actual = {path: probability for path, _, probability in rows}
    assert actual == pytest.approx(dict(zip(page_index, expected)), rel=0.001)
