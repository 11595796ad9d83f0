"""Run a batch plan over stored tables, run a streaming job, or query the serving tables.

Each command's options are generated from the parameters of the underlying plan, job or panel.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdall import plans
from holdall.dashboards import Dashboards, Selection
from holdall.functions.times import as_utc
from holdall.jobs.topic_cleaning import Compact, CleanupPolicy, Retain
from holdall.journey_boards import JourneyBoards
from holdall.session import build_session
from holdall.sources import streams
from holdall.sources.schemas import ASSIGNMENT_FORMAT, SCHEDULE_FORMAT, MessageFormat
from holdall.sources.tables import KeyedTable
from holdall.sources.topics import open_topic
from holdall.streaming import bags, changelogs, flights, itineraries, loads
from holdall.streaming.base import TRIGGER_INTERVAL, TableReader
from holdall.streaming.deployment import Deployment, open_dashboards
from holdall.streaming.journey_deployment import JourneyDeployment, open_journey_boards

STREAM_JOBS = {
    "deployment": Deployment,
    "journey_deployment": JourneyDeployment,
    "bag_latest": changelogs.BagLatestJob,
    "flight_kpi_alert": changelogs.FlightKpiAlertJob,
    "itinerary_status": changelogs.ItineraryStatusJob,
    "load_bag_events": loads.BagEventsLoad,
    "load_bag_latest": loads.BagLatestLoad,
    "load_flight_kpis": loads.FlightKpisLoad,
    "load_alerts": loads.AlertsLoad,
    "load_itinerary_status": loads.ItineraryStatusLoad,
    "load_schedules": loads.SchedulesLoad,
    "load_assignments": loads.AssignmentsLoad,
    "dedupe": bags.DedupeJob,
    "bag_stage": bags.BagStageJob,
    "load_offload_match": bags.LoadOffloadMatchJob,
    "stalled_bags": bags.StalledBagsJob,
    "event_time_kpis": flights.EventTimeKpiJob,
    "fleet_coverage": flights.FleetCoverageJob,
    "flight_funnel": flights.FlightFunnelJob,
    "notification_changelog": itineraries.NotificationChangelogJob,
    "journey_status": itineraries.JourneyStatusJob,
    "journey_notifications": itineraries.JourneyNotificationJob,
}
_FILE_SOURCES = {
    "messages": streams.MessageFiles,
    "scans": streams.ScanFiles,
    "ndjson": streams.NdjsonFiles,
}
_PLAN_TABLES = {"schedules": SCHEDULE_FORMAT, "assignments": ASSIGNMENT_FORMAT}
_SHOW = {"type": int, "default": 20, "help": "how many result rows to print"}
_IDS = ("bag_id", "flight_id", "customer_id", "itinerary_id")
_TOPICS = ("changelog", "alert_changelog", "topic")


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def position(text: str) -> str | datetime:
    return text if text in (streams.EARLIEST, streams.LATEST) else moment(text)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def policy(text: str) -> tuple[str, CleanupPolicy]:
    topic, spec = setting(text)
    policy_type, age = spec.split(":")
    if policy_type not in ("retain", "compact"):
        raise ValueError(policy_type)
    return topic, (Retain if policy_type == "retain" else Compact)(seconds(age))


class _AsMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


_PAIRS = {"nargs": "+", "action": _AsMapping}
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "output": {
        "help": "folder for tables and checkpoints; give the same one again to resume"
    },
    "as_of": {"type": moment, "help": "the clock: an ISO-8601 time, or 'now'"},
    "since": {"type": moment, "help": "the first time to report on"},
    "run_at": {"type": moment, "nargs": "+", "help": "the clock of each run, in order"},
    "test_from": {"type": moment, "help": "rows before this time train the model"},
    "start_date": {"type": date.fromisoformat, "help": "the schedule's first day"},
    "days": {"type": int, "help": "the schedule's length"},
    "wall_clock": {
        "action": "store_true",
        "help": "window on the wall clock, not on ingest_time",
    },
    "raise_alerts": {"action": "store_true", "help": "also raise the cutoff alerts"},
    "close_after": {
        "type": seconds,
        "help": "seconds after which a window is forgotten",
    },
    "lateness": {"type": seconds, "help": "seconds of disorder to wait for"},
    "memory": {"type": seconds, "help": "seconds for which an event id is remembered"},
    "pass_on": {
        "action": "store_true",
        "help": "also write the first deliveries to a feed",
    },
    "ahead": {"type": seconds, "help": "seconds to look ahead"},
    "prepared": {"help": "the --output of prepare_schedule"},
    "topics": {
        "type": setting,
        "metavar": "FEED=ADDRESS",
        "help": "where to send",
        **_PAIRS,
    },
    "policies": {"type": policy, "metavar": "TOPIC={retain,compact}:SECONDS", **_PAIRS},
    "limit": {"type": int, "help": "the length of the list"},
    **{
        name: {"type": moment, "help": f"the {name} of the range"}
        for name in ("start", "end")
    },
    **{name: {"help": "the id, exactly"} for name in _IDS},
    **{name: {"help": "a folder, or kafka://servers/topic"} for name in _TOPICS},
    **{
        name: {"help": "a Parquet log, or the table that its load keeps"}
        for name in _PLAN_TABLES
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdall", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    run_parser = commands.add_parser(
        "run", help="run a query or job over stored tables"
    )
    choices = run_parser.add_subparsers(required=True, metavar="plan")
    for name, plan in plans.catalog().items():
        command = _add_command(choices, name, plan, _run_plan)
        command.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )

    stream_parser = commands.add_parser("stream", help="run a stream job on a feed")
    choices = stream_parser.add_subparsers(required=True, metavar="job")
    for name, job in STREAM_JOBS.items():
        command = _add_command(choices, name, job, _run_stream)
        add_arg = command.add_argument
        add_arg(
            "--source", required=True, help="a file, a folder, or kafka://servers/topic"
        )
        add_arg(
            "--format",
            choices=_FILE_SOURCES,
            default="messages",
            help="what the files hold",
        )
        add_arg(
            "--start",
            type=position,
            default="earliest",
            help="earliest, latest or a time",
        )
        add_arg(
            "--batch-limit",
            type=int,
            help="the most file bytes or Kafka records in a batch",
        )
        add_arg(
            "--partitions", type=int, help="spread a narrow feed over this many tasks"
        )
        add_arg(
            "--kafka", type=setting, action="append", default=[], metavar="KEY=VALUE"
        )
        add_arg("--state-partitions", type=int, help="fixed by the job's first start")
        add_arg(
            "--every",
            type=seconds,
            default=TRIGGER_INTERVAL,
            help="seconds between batches",
        )
        add_arg(
            "--once", action="store_true", help="work off what has arrived, then stop"
        )
        if hasattr(job, "evaluate"):
            add_arg(
                "--as-of",
                type=moment,
                default="now",
                help="the clock to evaluate with --once",
            )

    board_parser = commands.add_parser(
        "board", help="query the tables of the live pipeline"
    )
    board_parser.add_argument(
        "--tables", required=True, help="the --output of the deployment"
    )
    board_parser.add_argument(
        "--loaded-after", type=moment, help="skip what was loaded up to this time"
    )
    board_parser.add_argument(
        "--since", type=moment, help="skip the scans and windows of earlier dates"
    )
    choices = board_parser.add_subparsers(required=True, metavar="panel")
    for name, panel in _discover_panels(Dashboards).items():
        _add_command(choices, name, panel, _show_panel).set_defaults(page=None)
    for page in (Dashboards.flight, Dashboards.passenger):
        command = choices.add_parser(page.__name__, help=inspect.getdoc(page))
        _add_options(command, page)
        panel_choices = command.add_subparsers(required=True, metavar="panel")
        for name, panel in _discover_panels(Selection).items():
            _add_command(panel_choices, name, panel, _show_panel).set_defaults(
                page=page
            )
    sql_parser = choices.add_parser("sql", help="Any Spark SQL over the five tables.")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--show", **_SHOW)
    sql_parser.set_defaults(action=_show_sql)

    board_parser = commands.add_parser(
        "journeys", help="query the tables of the journey deployment"
    )
    board_parser.add_argument(
        "--tables", required=True, help="the --output of the journey deployment"
    )
    board_parser.add_argument("--assignments", required=True, **_OPTIONS["assignments"])
    choices = board_parser.add_subparsers(required=True, metavar="panel")
    for name, panel in _discover_panels(JourneyBoards).items():
        _add_command(choices, name, panel, _show_journey_panel)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdall").setLevel(logging.INFO)
    options.action(build_session(options.master, dict(options.conf)), options)


def _add_command(
    choices, name: str, target: Callable, action: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    summary = description.splitlines()[0].replace("%", "%%")
    command = choices.add_parser(name, help=summary, description=description)
    _add_options(command, target)
    command.add_argument("--show", **_SHOW)
    command.set_defaults(target=target, action=action)
    return command


def _add_options(command: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        is_required = parameter.default is parameter.empty
        kwargs = {"required": True} if is_required else {"default": parameter.default}
        flag = "--" + parameter.name.replace("_", "-")
        command.add_argument(flag, **_OPTIONS[parameter.name], **kwargs)


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [p for p in parameters if p.name not in ("self", "spark", "source")]


def _get_target_kwargs(
    options: argparse.Namespace, target: Callable | None = None
) -> dict:
    return {
        p.name: getattr(options, p.name)
        for p in _get_cli_parameters(target or options.target)
    }


def _discover_panels(dashboard_cls: type) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: method
        for name, method in inspect.getmembers(dashboard_cls, inspect.isfunction)
        if not name.startswith("_")
        and inspect.signature(method).return_annotation is DataFrame
    }


def _show_panel(spark: SparkSession, options: argparse.Namespace) -> None:
    dashboard = open_dashboards(
        spark, options.tables, options.loaded_after, options.since
    )
    if options.page:
        dashboard = options.page(dashboard, **_get_target_kwargs(options, options.page))
    options.target(dashboard, **_get_target_kwargs(options)).show(
        options.show, truncate=False
    )


def _show_journey_panel(spark: SparkSession, options: argparse.Namespace) -> None:
    assignments = _make_plan_reader(spark, options.assignments, ASSIGNMENT_FORMAT)
    dashboard = open_journey_boards(spark, options.tables, assignments)
    options.target(dashboard, **_get_target_kwargs(options)).show(
        options.show, truncate=False
    )


def _show_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    open_dashboards(
        spark, options.tables, options.loaded_after, options.since
    ).create_views()
    spark.sql(options.statement).show(options.show, truncate=False)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.target(spark, **_get_target_kwargs(options))
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    read_options = {
        name: getattr(options, name) for name in ("start", "batch_limit", "partitions")
    }
    if options.source.startswith("kafka://"):
        source = streams.KafkaSource(
            options.source, dict(options.kafka), **read_options
        )
    else:
        source = _FILE_SOURCES[options.format](options.source, **read_options)
    job_kwargs = _get_target_kwargs(options)
    for name, value in job_kwargs.items():
        if name in _PLAN_TABLES:
            job_kwargs[name] = _make_plan_reader(spark, value, _PLAN_TABLES[name])
        elif name in _TOPICS and value:
            job_kwargs[name] = open_topic(spark, value, dict(options.kafka))
    job = options.target(spark, source, **job_kwargs)
    if not options.once:
        job.run(options.every, options.state_partitions)
        return
    job.drain(options.state_partitions)
    if hasattr(job, "evaluate"):
        job.evaluate(options.as_of)
    job.result().show(options.show, truncate=False)


def _make_plan_reader(
    spark: SparkSession, path: str, form: MessageFormat
) -> TableReader:
    table = KeyedTable(spark, path, form.fields, form.keys)

    def read() -> DataFrame:
        return table.read() if table.has(0) else spark.read.parquet(path)

    return read
