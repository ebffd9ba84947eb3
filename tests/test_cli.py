"""End-to-end CLI tests, from a stub API to the dashboard."""

import json

import pytest

from rollcall.cli import main
from rollcall.streaming.polling import ContinuousProducer
from tests.brute_force import Tables, reports
from tests.comparing import assert_same_rows, collect_rows
from tests.crashing import crash_after
from tests.made_up import make_profile, make_response, stored, make_user, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands @ to the test's temp directory and returns the command's output, if any."""

    def run_command(command: str):
        args = command.replace("@", f"{tmp_path}/").split()
        main(args)
        return spark.read.parquet(args[-1]) if "--output" in args else None

    return run_command


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "offset_gaps                      The ranges of offsets"
        in capsys.readouterr().out
    )


def test_query_writes_full_result(run, datasets):
    result_df = run(f"query offset_gaps --data {datasets['awkward']} --output @gaps")
    assert_same_rows(result_df, reports.offset_gaps(Tables(datasets["awkward"])))


def test_scheduled_run_end_to_end(run, tmp_path):
    (tmp_path / "service").write_text(
        json.dumps({"results": [make_profile("0123456789only")]})
    )
    fetch_stats_df = run(
        "fetch --run-id 1 --url file://@service --responses @landed --budget 0.3 --attempts 1 --output @a"
    )
    n_requests = fetch_stats_df.first().n_requests
    report_df = run(
        "cycle --run-id 1 --responses @landed --topic-folder @topic --users @users --state @state --output @b"
    )
    assert collect_rows(report_df) == [
        (1, n_requests, n_requests, 1, n_requests - 1, 1)
    ]

    expected = [
        ("total", "all", 1),
        ("gender", "female", 1),
        ("post_code", "1234", 1),
        ("year", "2011", 1),
    ]
    assert_same_rows(
        run("dashboard --users @users --output @c").drop("share", "place"), expected
    )
    assert_same_rows(
        run("watch dashboard --topic-folder @topic --state @live --output @d"), expected
    )


def test_all_loaders_write_same_user_count_to_database(run, tmp_path):
    responses = [
        make_response(n, make_profile(f"0123456789u{n % 3}")) for n in range(5)
    ]
    write_table(tmp_path / "landed/part.parquet", "api_responses", responses)
    run(
        "produce --responses @landed --topic-folder @topic --snapshot @snapshot --state @state"
    )
    loaders = [
        "ingest --topic-folder @topic --state @state",
        "load-snapshots --snapshots @snapshot --json-lines --state @state",
        "load-responses --responses @landed",
    ]
    for n, loader in enumerate(loaders):
        table_args = f"--jdbc-url jdbc:derby:@database;create=true --jdbc-table users_{n} --users @ledger_{n}"
        run(f"{loader} {table_args}")
        assert (
            run(f"dashboard {table_args} --output @report_{n}")
            .filter("section = 'total'")
            .first()
            .n_users
            == 3
        )


def test_cycle_database_load_is_idempotent(spark, run, tmp_path):
    responses = [
        make_response(n, make_profile(f"0123456789u{n % 3}", city=f"City {n}"))
        for n in range(5)
    ]
    responses.append(make_response(5, make_profile("0123456789long", city="x" * 251)))
    write_table(tmp_path / "landed/part.parquet", "api_responses", responses)
    table_args = "--jdbc-url jdbc:derby:@database;create=true --users @ledger"
    for n in range(2):
        report_df = run(
            f"cycle --run-id 1 --responses @landed --topic-folder @topic --state @state {table_args} --output @{n}"
        )
        assert collect_rows(report_df) == [(1, 6, 6, 3, 3, 3)]
    assert ("loaded", 1) in collect_rows(
        run(f"replay --state @state {table_args} --output @replayed")
    )

    run(f"dashboard {table_args} --save @dashboard")
    expected = [(f"u{n}", f"1 Elm St, City {n}, Shire, Landia") for n in range(3)] + [
        ("long", None)
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dashboard/listing").select("id", "address"),
        expected,
    )


def test_polling_publishes_until_stopped(spark, run, tmp_path):
    (tmp_path / "service").write_text(
        json.dumps({"results": [make_profile("0123456789only")]})
    )
    with crash_after(3, (ContinuousProducer, "update")):
        run(
            "poll --url file://@service --workers 2 --max-calls 4 --attempts 1 --topic-folder @topic --state @state"
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/topic").groupBy("run_id").count(),
        [(0, 8), (1, 8), (2, 8)],
    )


def test_maintenance_commands_can_be_chained(run, tmp_path):
    write_table(
        tmp_path / "v0/part.parquet",
        "stored_users",
        [stored("a", post_code=None), stored("b")],
    )
    (tmp_path / "snapshot.json").write_text(
        json.dumps([make_user("a", post_code=77), make_user("unsent")])
    )
    topic_args = "--topic-folder @topic"
    text_args = "--text-columns --topic-folder @topic"

    run(f"backfill --users @v0 {text_args}")
    assert collect_rows(
        run(f"republish --snapshots @snapshot.json {topic_args} --output @a").select(
            "id"
        )
    ) == [("unsent",)]
    run(f"upsert --users @v0 {text_args} --target @v1 --state @state")
    repaired_df = run(
        f"repair --users @v1 {text_args} --snapshots @snapshot.json --target @v2 --output @b"
    )
    assert collect_rows(repaired_df) == [("a", "77", "snapshot")]
    run(f"migrate --users @v2 {text_args} --target @v3 --state @state")
    run("compact --users @v3 --target @v4")
    assert collect_rows(
        run("export --users @v4 --target @v5 --output @c").select("reg_year", "n_users")
    ) == [(2011, 3)]
