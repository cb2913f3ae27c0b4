from pathlib import Path

from roadpulse.catalog import discover_queries
from roadpulse.cli import main
from roadpulse.schemas import CAMERA_LOAD_SCHEMA, POLL_RESPONSE_SCHEMA, TABLE_SCHEMAS
from roadpulse.streaming.monitors import CongestionAlerts, IncidentReadings
from tests.support import (
    FRIDAY_EPOCH_S,
    make_response_xml,
    collect_rows,
    write_rows,
    write_tables,
)


def test_cli_pipeline_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str) -> int:
        return main(command.format(tmp_path).split(), spark)

    (tmp_path / "links.txt").write_text("007\n")
    write_rows(
        tmp_path / "responses/1.parquet",
        POLL_RESPONSE_SCHEMA,
        [(1, 1, "007", 200, make_response_xml(24.5, 30), FRIDAY_EPOCH_S)],
    )
    write_rows(
        tmp_path / "cameras.parquet", CAMERA_LOAD_SCHEMA, [(1, "1", "bridge", "url")]
    )

    assert run_cli("init {0}/store --cameras {0}/cameras.parquet") == 0
    assert run_cli("collect {0}/links.txt {0}/responses {0}/topic {0}/collector") == 0
    assert run_cli("ingest {0}/topic {0}/store") == 0
    assert (
        run_cli("ask {0}/store link --set link_id=007 --set limit=5 --save {0}/history")
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/history")) == [
        (1, "007", 24.5, 30, FRIDAY_EPOCH_S)
    ]
    assert run_cli("ask {0}/store cctv_by_id --set camera_id=1") == 0
    assert "bridge" in capsys.readouterr().out
    assert (
        run_cli(
            "watch alerts {0}/store/traffic_data.parquet {0}/alerts --set jam_below=25"
        )
        == 0
    )
    assert collect_rows(CongestionAlerts(spark, tmp_path / "alerts").alerts()) == [
        ("007", FRIDAY_EPOCH_S, 24.5, "raised", 1)
    ]
    write_rows(
        tmp_path / "reports/1.parquet",
        TABLE_SCHEMAS["incident_reports"],
        [(1, 5, "007", None, FRIDAY_EPOCH_S, None, None)],
    )
    assert run_cli("match {0}/store {0}/reports {0}/matches") == 0
    assert collect_rows(IncidentReadings(spark, tmp_path / "matches").table.read()) == [
        (5, "007", 24.5, 30, FRIDAY_EPOCH_S)
    ]
    assert run_cli("run link_latest {0}/store --save {0}/latest") == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/latest")) == [
        ("007", 24.5, 30, FRIDAY_EPOCH_S)
    ]
    write_tables(
        tmp_path / "context",
        road_links=[("007", 1, 2, "Harbour Road", "north", 500, 50)],
    )
    assert (
        run_cli("dashboard {0}/topic {0}/store {0}/context")
        == run_cli("repair {0}/store")
        == 0
    )
    assert run_cli("ask {0}/store overview --set link_id=007") == 0
    assert "Harbour Road" in capsys.readouterr().out
    assert run_cli("retain {0}/store {0}/generations --keep-hours 1") == 0
    assert run_cli(f"run camera_slots {capsys.readouterr().out}") == 0
    assert "bridge" in capsys.readouterr().out

    assert run_cli("ask {0}/store link --set link_id=7") == 1
    assert run_cli("collect {0}/absent.txt {0}/responses {0}/topic {0}/collector") == 1
    assert run_cli("run road_travel_time {0}/store") == 1
    assert run_cli("ask {0}/store recent --set minutes=61") == 2
    assert run_cli("run no_such_job {0}") == 2


def test_runs_job_by_name_with_parameters(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "recent_page",
                awkward_dir,
                "--set",
                "limit=2",
                "--save",
                f"{tmp_path}/page",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/page").count() == 2


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_queries())


def test_every_job_is_documented():
    jobs_markdown = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in jobs_markdown
    ] == []
