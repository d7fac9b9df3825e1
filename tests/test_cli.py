"""End-to-end tests that run each CLI command and check its output."""

from __future__ import annotations

import pytest

from caserelay.cli import SECRET_ENV_VAR, main
from caserelay.plans.receiver.records import ReceivedRecords
from caserelay.storage.ledger import Ledger
from tests.building import (
    body,
    day,
    write_landing_file,
    make_posted_envelopes,
    format_wire_timestamp,
    write_tables,
)
from tests.worked_example import CASES


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up")  # Dummy secret for tests.
    changes = [{"change_id": 1, "id": 1, "landed_at": day(1), "updated_at": day(0)}] * 2
    source = write_tables(tmp_path / "source", **CASES, report_changes=changes)
    write_landing_file(tmp_path / "source", "report_changes", changes)
    write_landing_file(tmp_path / "source", "delivery_log", [])
    envelope = body([{"id": 1, "updated_at": format_wire_timestamp(day(0))}])
    write_landing_file(
        tmp_path / "source",
        "posted_envelopes",
        make_posted_envelopes(("data", envelope)),
    )
    (tmp_path / "source" / "dump.csv").write_text(
        "case_id,nature_of_violence_id\n1,2\n"
    )

    def run_command(line: str) -> str:
        main(
            [
                *line.replace("SOURCE", source).split(),
                "--destination",
                str(tmp_path / "out"),
            ]
        )
        return str(tmp_path / "out")

    return run_command


def command_name(parameter) -> str:
    return parameter.split(" --")[0] if " --" in str(parameter) else ""


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("catch-up --source SOURCE --page-size 4 --max-pages 1", "", 6),
        ("backfill --source SOURCE --month 2022-01", "", 3),
        ("export --source SOURCE --consented", "", 2),
        ("compact --changes SOURCE/report_changes.parquet", "", 1),
        (
            "mirror --changes SOURCE/report_changes.parquet --source SOURCE",
            "records",
            2,
        ),
        ("receive --envelopes SOURCE/posted_envelopes", "records", 1),
        ("load-lookups --landing SOURCE --generation 1", "", 0),
        ("mart --envelopes SOURCE/posted_envelopes --load 1", "facts", 1),
        ("stream records --landing SOURCE --source SOURCE", "", 2),
        ("stream overdue --landing SOURCE", "alerts", 1),
    ],
    ids=command_name,
)
def test_commands_publish_rows_to_ledger(spark, run, line, table, rows):
    assert Ledger(spark, f"{run(line)}/{table}").read().count() == rows


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("validate --source SOURCE", "outcome=accepted", 1),
        ("ingest --envelopes SOURCE/posted_envelopes", "records/outcome=accepted", 1),
        (
            "load-dump --dump SOURCE/dump.csv --table case_natures",
            "outcome=accepted",
            1,
        ),
        (
            "archive --envelopes SOURCE/posted_envelopes --notices SOURCE/erasure*",
            "",
            1,
        ),
        ("report outcome_rates --tables SOURCE", "", 3),
    ],
    ids=command_name,
)
def test_commands_write_parquet_tables(spark, run, line, table, rows):
    assert spark.read.parquet(f"{run(line)}/{table}").count() == rows


def test_export_writes_one_line_per_record(spark, run):
    assert (
        spark.read.text(run("export --source SOURCE --since 2022-01-05")).count() == 1
    )


def test_sync_checkpoints_progress_and_resends_on_request(spark, run):
    run("sync --source SOURCE --site north")
    destination = run(
        "sync --source SOURCE --site north --resend SOURCE/report_changes.parquet"
    )
    commits = Ledger(spark, f"{destination}/data").live()
    assert [commit.notes["rows"]["incident_reports"] for commit in commits] == [9, 2, 0]


def test_sync_and_catch_up_resume_after_backfill(spark, run, tmp_path):
    backfill_dir = run("backfill --source SOURCE")
    reports = [*CASES["incident_reports"], {"id": 9, "updated_at": day(9)}]
    source = write_tables(tmp_path / "source", incident_reports=reports)
    for command in ("sync --site north", "catch-up"):
        destination = tmp_path / command.split()[0]
        line = f"{command} --source {source} --after-backfill {backfill_dir} --destination {destination}"
        main(line.split())
    assert Ledger(spark, f"{tmp_path}/sync/data").latest().notes["rows"] == {
        "incident_reports": 1
    }
    assert [
        row.id for row in Ledger(spark, f"{tmp_path}/catch-up").read().collect()
    ] == [9]


def test_erase_prints_stale_directories(spark, run, tmp_path, capsys):
    write_landing_file(tmp_path / "source", "erasure_notices", [{"case_id": 1}])
    run("receive --envelopes SOURCE/posted_envelopes")
    destination = run("erase --notices SOURCE/erasure_notices --site site")
    assert ReceivedRecords(spark, f"{destination}/records").read().count() == 0
    assert capsys.readouterr().out.startswith(f"{destination}/records/files/")


def test_extracts_records_from_bucketed_copy(spark, run, tmp_path):
    copy_dir = run("bucket --source SOURCE --buckets 3")
    main(
        f"bucket --source {tmp_path}/source --since 2022-01-05 --destination {copy_dir}".split()
    )
    main(
        f"extract --copy {copy_dir} --since 2022-01-04 --destination {tmp_path}/records".split()
    )
    assert spark.read.parquet(f"{tmp_path}/records").count() == 3


def test_repair_prints_inserted_and_replaced_counts(run, capsys):
    run("mirror --changes SOURCE/report_changes.parquet")
    run("repair --source SOURCE")
    assert capsys.readouterr().out == "inserted 7\nreplaced 1\n"


def test_exits_when_secret_is_missing(run, monkeypatch):
    monkeypatch.delenv(SECRET_ENV_VAR)
    with pytest.raises(SystemExit, match=SECRET_ENV_VAR):
        run("sync --source SOURCE --site north")
