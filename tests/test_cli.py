import inspect
import json

import pytest

from streamlens import cli
from streamlens.sources.indexes import FolderIndexes
from tests.support import (
    timestamp_at,
    make_event,
    make_people_response,
    make_person,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command with positional arguments and long options, and return its stdout."""

    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([*map(str, args), *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def follow(run, topic):
    """Run a streaming job until it has consumed all messages in the test topic."""
    source_options = {"source": topic.source.root, "topic": "feed", "start": "earliest"}

    def run_streaming_job(job, **options):
        query_options = {
            "checkpoint": f"{topic.checkpoint}/{job}",
            "trigger": "until-drained",
        }
        return run("follow", job, **source_options, **query_options, **options)

    return run_streaming_job


@pytest.mark.parametrize(
    "words", [[], ["follow"], ["run"], ["follow", "rolling-clicks"]]
)
def test_help_is_printed(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert "usage: streamlens" in capsys.readouterr().out


def test_publish_describe_tail_and_count_end_to_end(
    run, follow, topic, table, tmp_path
):
    lines = [json.dumps(make_event(1, timestamp_at(minute))) for minute in (0, 1, 2, 7)]
    (tmp_path / "clicks.log").write_text("\n".join(lines))
    for _ in range(2):
        run(
            "publish",
            tmp_path / "clicks.log",
            target=topic.source.root,
            topic="feed",
            name="log",
        )
    published_rows = collect_sorted_rows(
        topic.source.read("feed"), "msg_offset", "partition_id", "msg_value"
    )
    assert [value.decode() for *_, value in published_rows] == lines

    assert "0.25" in run("describe", source=topic.source.root, topic="feed")
    output = follow("tail")
    assert all(line in output for line in lines)
    follow("action-windows", counts=tmp_path / "counts", length=300)
    assert collect_sorted_rows(table("counts").read(), "window_end", "event_count") == [
        (timestamp_at(5), 3),
        (timestamp_at(10), 1),
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_runs_with_only_required_options(
    follow, topic, awkward_dir, tmp_path, job
):
    input_tables = {
        "archive": "click_archive",
        "accounts": "user_accounts",
        "pages": "site_pages",
    }
    string_options = {"schema": "action STRING", "columns": "action", "by": "action"}

    def get_option_value(parameter):
        if parameter.annotation == "DataFrame":
            return f"{awkward_dir}/{input_tables[parameter.name]}.parquet"
        return string_options.get(parameter.name, tmp_path / "outputs" / parameter.name)

    required_options = {
        name: get_option_value(parameter)
        for name, parameter in inspect.signature(cli.JOBS[job]).parameters.items()
        if parameter.default is parameter.empty and name not in ("feed", "checkpoint")
    }
    topic.send(make_event(), make_people_response(make_person("a@example.com")))
    output = follow(job, **required_options)
    assert "Batch 0" in output or any((tmp_path / "outputs").rglob("*.parquet"))


def test_read_prints_only_requested_offset_range(run, topic):
    topic.send("zero", "one", "two")
    output = run("read", "--range", 0, 1, 2, source=topic.source.root, topic="feed")
    assert "one" in output and "zero" not in output and "two" not in output


def test_backlog_reports_lag_from_job_progress_log(run, follow, topic, tmp_path):
    topic.send(make_event())
    follow("live-clicks", progress=tmp_path / "progress")
    topic.send(make_event(), make_event())
    output = run(
        "backlog",
        source=topic.source.root,
        topic="feed",
        progress=tmp_path / "progress",
    )
    assert "|live-clicks|feed|0|1|3|2|2|" in output.replace(" ", "")


def test_indexes_both_feeds_and_quarantines_invalid_messages(
    run, topic, table, tmp_path
):
    topic.send(
        make_event(),
        make_people_response(
            make_person("a@example.com", login={"password": "made up"}), None
        ),
    )
    path_options = {
        name: tmp_path / name for name in ("index", "quarantine", "checkpoint")
    }
    source_options = {
        "source": topic.source.root,
        "clicks": "feed",
        "profiles": "feed",
        "start": "earliest",
    }
    run("index", **source_options, **path_options, trigger="until-drained")
    expected_ids = ["click:feed:0:0:0", "profile:feed:0:1:0", "profile:feed:0:1:1"]
    assert collect_sorted_rows(table("index").read(), "doc_id") == [*zip(expected_ids)]
    rejected_rows = collect_sorted_rows(
        table("quarantine").read(), "feed", "msg_offset"
    )
    assert rejected_rows == [("click", 1), ("profile", 0)]


def test_json_counts_prints_running_counts_for_custom_schema(follow, topic):
    for expected in ("|A|1|1|", "|A|1|2|"):
        topic.send({"kind": "a", "size": 1})
        options = {"schema": "kind STRING, size INT", "by": "upper(kind) AS kind; size"}
        assert expected in follow("json-counts", **options, counts="console:5").replace(
            " ", ""
        )


def test_show_prints_output_table_with_optional_view(run, follow, topic, tmp_path):
    topic.send(make_event(url="/popular"))
    follow("url-summary", summary=tmp_path / "summary")
    follow("session-fragments", fragments=tmp_path / "fragments")
    assert "/popular" in run("show", tmp_path / "summary")
    assert "session_end" in run("show", tmp_path / "fragments", view="sessions")


def test_dashboard_shows_compacted_profile_index(spark, run, follow, topic, tmp_path):
    index_path = FolderIndexes(spark, str(tmp_path)).index("people").folder.path
    for city in ("Oslo", "Rome"):
        topic.send(make_people_response(make_person("a@example.com", city)))
        follow(
            "profile-directory", index=index_path, quarantine=tmp_path / "quarantine"
        )
    assert len(run("compact", index_path).split()) == 2
    output = run("dashboard", indexes=tmp_path, pattern="peo*")
    assert "doc_count" in output and "Rome" in output and "Oslo" not in output


def test_run_writes_full_query_result(spark, run, awkward_dir, tmp_path):
    run("run", "click_events_parse", awkward_dir, output=tmp_path / "events")
    messages_df = spark.read.parquet(f"{awkward_dir}/click_messages.parquet")
    assert spark.read.parquet(str(tmp_path / "events")).count() == messages_df.count()
