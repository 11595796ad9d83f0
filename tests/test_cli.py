import pytest

from holdall import cli, plans
from holdall.sources.dataset import table_path
from tests.comparing import collect_records
from tests.rows import assignment, append_input_file, make_message, scan, schedule


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Patch `build_session` so the CLI does not reconfigure the shared SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_plan_and_stream_job(capsys):
    for group, names in (("run", plans.catalog()), ("stream", cli.STREAM_JOBS)):
        with pytest.raises(SystemExit):
            cli.main([group, "--help"])
        help_text = capsys.readouterr().out
        assert all(name in help_text for name in names)


def test_plan_reads_settings_from_cli_options(spark, sample_dir, tmp_path):
    date_args = "--start-date 2026-07-01 --days 1"
    cli.main(
        f"run prepare_schedule --data-dir {sample_dir} {date_args} --save {tmp_path}/r".split()
    )
    flights = collect_records(spark.read.parquet(f"{tmp_path}/r"))
    assert {str(row["dep_time"].date()) for row in flights} == {"2026-07-01"}


def test_stream_job_writes_to_configured_changelog(spark, sample_dir, tmp_path):
    source_path = table_path(sample_dir, "scan_messages")
    io_args = f"--source {source_path} --output {tmp_path}/job --changelog {tmp_path}/changelog"
    cli.main(f"stream bag_latest {io_args} --start 2026-03-10T00:00Z --once".split())
    assert spark.read.parquet(f"{tmp_path}/changelog").count() > 0


def test_as_of_job_reads_schedules_written_by_load_job(spark, tmp_path, capsys):
    plan_path = append_input_file(
        tmp_path, "plan_messages", [make_message(schedule("F1"), "schedule")]
    )
    scans_path = append_input_file(tmp_path, "bag_scans", [scan("LoadedOnAircraft")])
    cli.main(
        f"stream load_schedules --source {plan_path} --output {tmp_path}/o --once".split()
    )
    cli.main(
        f"stream flight_funnel --source {scans_path} --format scans --output {tmp_path}/o --once "
        f"--schedules {tmp_path}/o/schedules --as-of 2026-03-10T12:02:03".split()
    )
    last_row = capsys.readouterr().out.strip().splitlines()[-2].replace(" ", "")
    assert last_row.startswith("|F1|") and last_row.endswith("|1|1.0|0|123|")


def test_rejects_invalid_option_value(capsys):
    with pytest.raises(SystemExit):
        cli.main("stream bag_latest --source a --output b --start yesterday".split())
    assert "--start" in capsys.readouterr().err


def test_panels_and_sql_read_deployment_tables(tmp_path, capsys):
    def query_last_row(*args: str) -> str:
        cli.main(["board", "--tables", f"{tmp_path}/live", *args])
        return capsys.readouterr().out.strip().splitlines()[-2].replace(" ", "")

    with pytest.raises(FileNotFoundError, match="tables of a deployment"):
        query_last_row("flight_ids")
    scans = [
        scan("CheckedIn"),
        scan("LoadedOnAircraft", 1),
        scan("Inducted", bag_id="B2"),
    ]
    source_path = append_input_file(
        tmp_path, "scan_messages", [make_message(row) for row in scans]
    )
    cli.main(
        f"stream deployment --source {source_path} --output {tmp_path}/live --once".split()
    )

    assert query_last_row("fleet_headline", "--as-of", "2026-03-10T13:00Z") == "|1|1|0|"
    assert query_last_row("flight", "--flight-id", "F1", "on_plane_pct") == "|50.0|"
    assert query_last_row("passenger", "--customer-id", "C1", "total_bags") == "|2|"
    assert (
        query_last_row(
            "passenger", "--customer-id", "C1", "--flight-id", "F2", "total_bags"
        )
        == "|0|"
    )
    assert "|CheckedIn|" in query_last_row(
        "bag_history", "--bag-id", "B1", "--limit", "1"
    )
    assert (
        query_last_row("sql", "SELECT count(*) FROM bag_events WHERE bag_id = 'B1'")
        == "|2|"
    )


def test_journey_panels_read_journey_deployment_tables(tmp_path, capsys):
    def query_panel(*args: str) -> list[str]:
        cli.main(
            [
                "journeys",
                "--tables",
                f"{tmp_path}/live",
                "--assignments",
                assignments_path,
                *args,
            ]
        )
        return capsys.readouterr().out.replace(" ", "").strip().splitlines()[3:-1]

    def run_deployment(as_of: str, *new_scans: dict) -> None:
        source_path = append_input_file(tmp_path, "bag_scans", list(new_scans))
        io_args = f"--source {source_path} --format scans --output {tmp_path}/live"
        plan_args = f"--assignments {assignments_path} --schedules {schedules_path} --as-of 2026-03-10T{as_of}"
        cli.main(f"stream journey_deployment {io_args} {plan_args} --once".split())
        capsys.readouterr()

    assignment_rows = [assignment("B1", "F1", "F2"), assignment("B2", "F1", "F2")]
    assignments_path = append_input_file(tmp_path, "bag_assignments", assignment_rows)
    schedule_rows = [
        schedule("F1", 60, expected_bags=2),
        schedule("F2", 100, expected_bags=2),
    ]
    schedules_path = append_input_file(tmp_path, "flight_schedules", schedule_rows)
    with pytest.raises(FileNotFoundError, match="journey deployment"):
        query_panel("troubled_itineraries")
    run_deployment("12:01", scan("Inducted"), scan("Inducted", bag_id="B2"))
    run_deployment("12:20", scan("LoadedOnAircraft", 10))

    upcoming = query_panel("upcoming_flights", "--as-of", "2026-03-10T12:20")
    assert upcoming == [
        "|F2|2026-03-1009:40:00|2|0|0.0|2|",
        "|F1|2026-03-1009:00:00|2|1|0.5|1|",
    ]
    assert [row[-7:] for row in query_panel("load_curve", "--flight-id", "F1")] == [
        "|0|0.0|",
        "|1|0.5|",
    ]
    assert "|2|2|2|1|1|1|0.5|1|600|" in query_panel("funnel", "--flight-id", "F1")[0]
    assert query_panel("missing_bags", "--flight-id", "F1")[0].startswith(
        "|B2|I1|C1|INDUCTED|"
    )
    assert query_panel("troubled_itineraries")[0].startswith(
        "|I1|C1|AT_RISK_FOR_CONNECTION|2|"
    )
    bags = query_panel("itinerary_bags", "--itinerary-id", "I1")
    assert bags == ["|B1|0|LOADED|2|false|", "|B2|0|INDUCTED|2|true|"]


def test_parses_topics_and_policies_as_key_value_pairs():
    parse_args = cli.build_parser().parse_args
    maintenance_args = parse_args(
        "run maintain_live_topics --data-dir d --policies alerts=compact:60".split()
    )
    publish_args = parse_args(
        "run publish_and_serve --data-dir d --topics scans=/a schedule=/b".split()
    )
    assert maintenance_args.policies == {"alerts": cli.Compact(cli.seconds("60"))}
    assert publish_args.topics == {"scans": "/a", "schedule": "/b"}
