"""The command line: one subcommand per job, for a scheduler or `spark-submit` to call."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs import end_to_end, fetching, loading, maintenance, producer
from rollcall.jobs.cycle import IngestCycle
from rollcall.jobs.replay import replay_quarantine
from rollcall.plans.catalog import all_queries
from rollcall.reports.dashboard import dashboard_report
from rollcall.schemas import (
    RESPONSE_SCHEMA,
    STORED_USER_SCHEMA,
    TOPIC_NAME,
    TYPED_USER_SCHEMA,
)
from rollcall.sources.database import Database, DatabaseTable, DatabaseUsers
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.sources.service import (
    POLL_BUDGET_SECONDS,
    CallPolicy,
    HttpTransport,
    LiveService,
    PollPlan,
)
from rollcall.sources.snapshots import read_snapshot_files
from rollcall.sources.topics import FolderTopic, KafkaTopic, Topic
from rollcall.sources.users_table import UsersTable, UserStore
from rollcall.streaming.archive import TopicArchive
from rollcall.streaming.consumer import Consumer
from rollcall.streaming.live_dashboard import LiveDashboard
from rollcall.streaming.polling import ContinuousProducer, create_poll_stream
from rollcall.streaming.topic_monitors import HourlyTraffic, ResendBursts

# Credentials come from these environment variables, which keeps them out of process lists and scheduler logs.
JDBC_CREDENTIALS = {"user": "ROLLCALL_JDBC_USER", "password": "ROLLCALL_JDBC_PASSWORD"}

TOPIC_JOBS = {
    "archive": TopicArchive,
    "dashboard": LiveDashboard,
    "traffic": HourlyTraffic,
    "bursts": ResendBursts,
}

_MAX_DISPLAY_ROWS = 50

Args = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    result = args.run(
        SparkSession.builder.appName(f"rollcall {args.command}").getOrCreate(), args
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def fetch(spark: SparkSession, args: Args) -> DataFrame:
    """Poll the profile service for one run and land the raw answers."""
    landing = fetching.landing_table(spark, args.responses)
    fetching.land_polls(
        fetching.generate_polls(_create_run_df(spark, args), args.workers),
        landing,
        *_build_polling_config(args),
    )
    return fetching.summarize_fetches(landing).filter(F.col("run_id") == args.run_id)


def poll(spark: SparkSession, args: Args) -> None:
    """Keep polling the profile service, and publish the users of each round of polls, until stopped."""
    job = ContinuousProducer(
        spark, args.state, *_build_polling_config(args), _topic(spark, args)
    )
    job.run(create_poll_stream(spark, args.workers), every=args.every or "0 seconds")


def produce(spark: SparkSession, args: Args) -> None:
    """Send the users of landed responses to the topic and to a snapshot."""
    quarantine = producer.response_quarantine(spark, f"{args.state}/rejected_responses")
    producer.produce(
        _read_responses(spark, args), _topic(spark, args), args.snapshot, quarantine
    )


def ingest(spark: SparkSession, args: Args) -> None:
    """Stream the topic into the users table."""
    consumer = Consumer(
        _get_user_store(spark, args),
        MessageQuarantine(spark, f"{args.state}/refused_messages"),
    )
    consumer.consume(
        _topic(spark, args).stream(), f"{args.state}/checkpoint", args.every
    )


def cycle(spark: SparkSession, args: Args) -> DataFrame:
    """Take one run's landed responses through the topic into the users table, then clean up."""
    job = IngestCycle(
        spark, _topic(spark, args), _get_user_store(spark, args), args.state
    )
    job.run(_create_run_df(spark, args), _read_responses(spark, args))
    return job.report().filter(F.col("run_id") == args.run_id)


def replay(spark: SparkSession, args: Args) -> DataFrame:
    """Mend the invalid messages that 'ingest' or 'cycle' quarantined, load their users, and count the outcomes."""
    quarantine = MessageQuarantine(spark, f"{args.state}/refused_messages")
    return (
        replay_quarantine(
            quarantine, _get_user_store(spark, args), f"{args.state}/replayed"
        )
        .groupBy("outcome")
        .count()
    )


def load_snapshots(spark: SparkSession, args: Args) -> None:
    """Insert the users of snapshot files into the users table."""
    quarantine = loading.record_quarantine(spark, f"{args.state}/refused_records")
    loading.load_snapshots(
        _read_snapshots(spark, args), _get_user_store(spark, args), quarantine
    )


def load_responses(spark: SparkSession, args: Args) -> DataFrame:
    """Load landed responses into the users table in one batch, and report registrations per year."""
    return end_to_end.responses_to_yearly_report(
        _read_responses(spark, args), _get_user_store(spark, args)
    ).orderBy("reg_year")


def republish(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the users who are in a snapshot but not on the topic."""
    topic = _topic(spark, args)
    return producer.republish_unsent_users(
        _read_snapshots(spark, args), topic.read(), topic
    )


def backfill(spark: SparkSession, args: Args) -> None:
    """Publish the whole users table, so that a new consumer can start from the topic."""
    producer.backfill_topic(_get_user_store(spark, args).read(), _topic(spark, args))


def upsert(spark: SparkSession, args: Args) -> None:
    """Copy a table of 11 text columns, giving every id its newest profile from the topic."""
    quarantine = MessageQuarantine(spark, f"{args.state}/invalid_messages")
    maintenance.upsert_latest_profiles(
        _read_text_users(spark, args),
        _topic(spark, args).read(),
        args.target,
        quarantine,
    )


def migrate(spark: SparkSession, args: Args) -> None:
    """Copy a table of 11 text columns to the 13 typed ones, filling dob and age from the topic."""
    bad_dates = f"{args.state}/bad_dates"
    maintenance.migrate_users_table(
        _read_text_users(spark, args),
        _topic(spark, args).read(),
        args.target,
        bad_dates,
    )


def repair(spark: SparkSession, args: Args) -> DataFrame:
    """Copy the users table with its lost postcodes restored from the topic or the snapshots."""
    users = _get_user_store(spark, args).read()
    messages = _topic(spark, args).read()
    return maintenance.repair_post_codes(
        users, messages, _read_snapshots(spark, args), args.target
    )


def export(spark: SparkSession, args: Args) -> DataFrame:
    """Copy the users table, split by year of registration."""
    return maintenance.export_users_by_year(
        _get_user_store(spark, args).read(), args.target
    ).orderBy("reg_year")


def compact(spark: SparkSession, args: Args) -> None:
    """Copy the users table into few files, for the consumer to carry on with."""
    maintenance.compact_users_table(_get_users_table(spark, args), args.target)


def dashboard(spark: SparkSession, args: Args) -> DataFrame:
    """Report total users, genders, the commonest postcodes and registrations per year."""
    users = _get_user_store(spark, args)
    figures = (
        end_to_end.save_dashboard(users, args.save)[0]
        if args.save
        else dashboard_report(users.read())
    )
    return figures.orderBy("section", "place")


def watch(spark: SparkSession, args: Args) -> DataFrame:
    """Run one of the streaming jobs that need only the topic."""
    return TOPIC_JOBS[args.job](spark, args.state).run(
        _topic(spark, args).stream(), every=args.every
    )


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a ready-made query on a folder of recorded tables."""
    return all_queries()[args.name](spark, args.data)


def _create_run_df(spark: SparkSession, args: Args) -> DataFrame:
    return spark.sql(
        "SELECT CAST(? AS BIGINT) AS run_id, current_timestamp() AS scheduled_at",
        [args.run_id],
    )


def _build_polling_config(args: Args) -> tuple[LiveService, PollPlan, CallPolicy]:
    service = LiveService(HttpTransport(args.url, args.timeout))
    policy = CallPolicy(args.workers, args.requests_per_second, args.attempts)
    return service, PollPlan(args.budget, args.pause_ms, args.max_calls), policy


def _read_responses(spark: SparkSession, args: Args) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)


def _read_snapshots(spark: SparkSession, args: Args) -> DataFrame:
    return read_snapshot_files(spark, args.snapshots, json_lines=args.json_lines)


def _topic(spark: SparkSession, args: Args) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic_name)
    return FolderTopic(spark, args.topic_folder, args.topic_name)


def _get_users_table(spark: SparkSession, args: Args) -> UsersTable:
    table = UsersTable(
        spark,
        args.users,
        STORED_USER_SCHEMA if args.text_columns else TYPED_USER_SCHEMA,
    )
    if args.register_as:
        table.register(args.register_as)
    return table


def _get_user_store(spark: SparkSession, args: Args) -> UserStore:
    if not args.jdbc_url:
        return _get_users_table(spark, args)
    credentials = {
        name: os.environ[variable]
        for name, variable in JDBC_CREDENTIALS.items()
        if variable in os.environ
    }
    table = DatabaseTable(
        spark, Database(args.jdbc_url, credentials, args.connections), args.jdbc_table
    )
    table.create_if_missing()
    return DatabaseUsers(table, args.users)


def _read_text_users(spark: SparkSession, args: Args) -> DataFrame:
    if not (args.text_columns or args.jdbc_url):
        raise SystemExit(
            f"'{args.command}' needs a table of text columns: pass --text-columns or --jdbc-url."
        )
    return _get_user_store(spark, args).read()


def _build_parser() -> Parser:
    parser = Parser(
        prog="rollcall", description="Collect, load, audit and report on user profiles."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *shared_options: Callable[[Parser], None]) -> Callable:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in shared_options:
            add_options(subparser)
        return subparser.add_argument

    command(fetch, _run_option, _responses_option, _polling_options, _output_option)
    command(poll, _polling_options, _topic_options, _state_option, _every_option)

    option = command(produce, _responses_option, _topic_options, _state_option)
    option(
        "--snapshot", required=True, help="folder of the snapshot, which is replaced"
    )

    command(ingest, _topic_options, _store_options, _state_option, _every_option)
    command(
        cycle,
        _run_option,
        _responses_option,
        _topic_options,
        _store_options,
        _state_option,
        _output_option,
    )
    command(replay, _store_options, _state_option, _output_option)
    command(load_snapshots, _snapshot_options, _store_options, _state_option)
    command(load_responses, _responses_option, _store_options, _output_option)
    command(republish, _snapshot_options, _topic_options, _output_option)
    command(backfill, _store_options, _topic_options)
    command(upsert, _store_options, _topic_options, _target_option, _state_option)
    command(migrate, _store_options, _topic_options, _target_option, _state_option)
    command(
        repair,
        _store_options,
        _topic_options,
        _snapshot_options,
        _target_option,
        _output_option,
    )
    command(export, _store_options, _target_option, _output_option)
    command(compact, _table_options, _target_option)

    option = command(dashboard, _store_options, _output_option)
    option(
        "--save",
        metavar="FOLDER",
        help="also keep the figures and the whole paged listing of users here",
    )

    option = command(
        watch, _topic_options, _state_option, _every_option, _output_option
    )
    option("job", choices=TOPIC_JOBS)

    option = command(query, _output_option)
    option("name", choices=all_queries(), metavar="name", help="see the command 'list'")
    option("--data", required=True, help="folder of the tables")
    return parser


def _run_option(parser: Parser) -> None:
    parser.add_argument(
        "--run-id", type=int, required=True, help="number of the scheduled run"
    )


def _polling_options(parser: Parser) -> None:
    parser.add_argument("--url", required=True, help="address of the profile service")
    parser.add_argument(
        "--workers", type=int, default=8, help="polling loops that run at once"
    )
    parser.add_argument(
        "--budget",
        type=float,
        default=POLL_BUDGET_SECONDS,
        help="seconds for which each loop polls",
    )
    parser.add_argument(
        "--pause-ms",
        type=float,
        default=PollPlan.pause_ms,
        help="wait after each answer",
    )
    parser.add_argument(
        "--max-calls",
        type=int,
        help="calls after which a loop ends; no limit by default",
    )
    parser.add_argument(
        "--requests-per-second",
        type=float,
        default=50,
        help="rate limit that all workers share",
    )
    parser.add_argument("--attempts", type=int, default=3, help="tries per request")
    parser.add_argument(
        "--timeout", type=float, default=5, help="seconds to wait for an answer"
    )


def _responses_option(parser: Parser) -> None:
    parser.add_argument("--responses", required=True, help="folder of landed responses")


def _snapshot_options(parser: Parser) -> None:
    parser.add_argument(
        "--snapshots",
        required=True,
        help="files that each hold one JSON array of users",
    )
    parser.add_argument(
        "--json-lines",
        action="store_true",
        help="the files hold one user per line instead",
    )


def _topic_options(parser: Parser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the topic"
    )
    place.add_argument("--topic-folder", help="folder that stands in for the topic")
    parser.add_argument("--topic-name", default=TOPIC_NAME)


def _table_options(parser: Parser) -> None:
    parser.add_argument("--users", required=True, help="folder of the users table")
    parser.add_argument(
        "--text-columns",
        action="store_true",
        help="it has 11 text columns instead of 13 typed ones",
    )
    parser.add_argument(
        "--register-as",
        metavar="DATABASE.TABLE",
        help="create it in the catalog too, if missing",
    )


def _store_options(parser: Parser) -> None:
    _table_options(parser)
    parser.add_argument(
        "--jdbc-url",
        help="keep the users in this database, and only their origins in --users",
    )
    parser.add_argument("--jdbc-table", default="users")
    parser.add_argument(
        "--connections", type=int, default=8, help="connections to the database at once"
    )


def _target_option(parser: Parser) -> None:
    parser.add_argument(
        "--target",
        required=True,
        help="folder of the copy; an earlier copy there is replaced",
    )


def _state_option(parser: Parser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder for the job's progress and quarantine"
    )


def _every_option(parser: Parser) -> None:
    parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )


def _output_option(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
