"""Test end-to-end pipeline runs and resuming after an interruption."""

import csv
import dataclasses
import re
from pathlib import Path

import pytest

from namesake import Settings, TrigramEmbedder, cli, prepare_records
from namesake.jobs import resolution, resolution_sql
from namesake.jobs.inputs import JobInputs, postal_blocking_key
from namesake.plans.results import BlockedMatches, ResumableRun
from namesake.plans.settings import SettingsError
from namesake.sources.datasets import ATTRIBUTES
from tests.awkward_data import ACME, NON_ASCII, NOON
from tests.support import (
    Stopped,
    SpyJudge,
    assert_matches_sql,
    rows,
    write_tables,
)

WIDE_EMBEDDER = TrigramEmbedder(512)


@pytest.fixture
def paths(tmp_path, work_dir) -> dict[str, str]:
    """Write small master and incoming CSV files. The truncated line is synthetic test data."""
    (tmp_path / "master.csv").write_text(
        'Firm Name,City\nAcme Corporation,Springfield\n"Blue River\nBlue River Wines,Napa\n'
    )
    (tmp_path / "incoming").mkdir()
    incoming_csv = "city,firm name,Staff\nSpringfield,ACME Corp.,12\n"
    (tmp_path / "incoming" / "a.csv").write_text(incoming_csv)
    return {
        "master_path": str(tmp_path / "master.csv"),
        "incoming_path": str(tmp_path / "incoming"),
        "work_dir": work_dir,
    }


def test_settings_are_validated_on_creation(paths, tmp_path):
    with pytest.raises(SettingsError, match="incoming_path, work_dir, embedder"):
        Settings(master_path="a", embedder=None)
    with pytest.raises(SettingsError, match="mode"):
        Settings(**paths, mode="sideways")
    (tmp_path / "typo.toml").write_text('master_pth = "a"')
    with pytest.raises(SettingsError, match="master_pth"):
        Settings.from_toml(str(tmp_path / "typo.toml"))


def test_cli_runs_exports_and_searches(spark, paths, tmp_path, capsys):
    config = paths | {
        "embedder": f"{__name__}:WIDE_EMBEDDER",
        "key": "firm_key",
        "text": "summary",
    }
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in config.items())
    )

    cli.main(["run", str(settings_path), "--export", str(tmp_path / "export")])
    export_dir = Path(capsys.readouterr().out.strip())
    parts = [part.read_text().splitlines() for part in export_dir.glob("*.csv")]
    (match,) = (row for lines in parts for row in csv.DictReader(lines))
    assert match["from"] == "Springfield | ACME Corp. | 12"
    assert match["to"] == "Acme Corporation | Springfield"

    cli.main(["search", str(settings_path), "blue wines", "-k", "1"])
    stdout = capsys.readouterr().out
    assert "Blue River Wines | Napa" in stdout and "Acme" not in stdout


def test_cli_indexes_catalog_table(spark, work_dir, capsys):
    spark.createDataFrame([(1, "acme")], "code int, name string").write.saveAsTable(
        "vendors"
    )
    cli.main(["index", "vendors", "code", "name", work_dir])
    assert "inserted" in capsys.readouterr().out


def test_job_loads_models_from_cli_arguments(spark, small_dir, work_dir, capsys):
    command = ["job", "embed_with_hosted_model", small_dir, "--output", work_dir]
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "Missing settings: embedder" in capsys.readouterr().err
    cli.main([*command, "--embedder", f"{__name__}:WIDE_EMBEDDER"])
    assert spark.read.parquet(work_dir).first().model_name == WIDE_EMBEDDER.name


def test_resumed_run_skips_already_judged_records(spark, small_dir, work_dir):
    inputs = JobInputs(spark, small_dir)
    input_dfs = (
        inputs.records(),
        inputs.masters(),
        inputs.candidates(),
        inputs.verdicts("listwise"),
    )
    run = ResumableRun(spark, work_dir, records_per_commit=200)
    judge = SpyJudge(calls_left=1)
    with pytest.raises(Stopped):
        run.finish(*input_dfs, judge)
    judge.calls_left = None
    results_df = run.finish(*input_dfs, judge)[
        "record_id", "origin", "matched_id", "confidence_score"
    ]

    assert_matches_sql(results_df, small_dir, resolution_sql.RESUME_RESOLUTION)
    assert rows(zip(judge.seen)) == rows(
        results_df.filter("origin = 'judged'").select("record_id")
    )
    last_commit = run.results.latest()
    run.finish(*input_dfs, SpyJudge(calls_left=0))
    assert run.results.latest() == last_commit


def test_exact_matches_bypass_judge(spark, small_dir):
    judge = SpyJudge()
    results_df = resolution.resolve_exact_first(spark, small_dir, judge)
    assert rows(zip(judge.seen)) == rows(
        results_df.filter("method = 'judged'").select("record_id")
    )


def test_refresh_judges_only_changed_blocks(spark, tmp_path, work_dir):
    renamed = ("Acme Holdings", *ACME[1:])
    tables = {
        "master_records": [(1, *ACME), (2, *NON_ASCII)],
        "incoming_records": [
            (10, 1, None, NOON, *ACME),
            (20, 1, None, NOON, *NON_ASCII),
        ],
        "master_changes": [
            (1, 1, "update", NOON, NOON, *renamed),
            (2, 1, "update", NOON, NOON, *NON_ASCII),
        ],
    }
    inputs = JobInputs(spark, write_tables(tmp_path, tables))
    judge = SpyJudge()
    BlockedMatches(spark, work_dir, postal_blocking_key()).resolve(
        inputs.records(), inputs.masters()
    )
    matches = BlockedMatches(spark, work_dir, postal_blocking_key(), judge)
    change_feed_df = prepare_records(inputs.table("master_changes"), ATTRIBUTES)
    updated_df = matches.refresh(inputs.records(), inputs.masters(), change_feed_df)

    assert judge.seen == [10]
    assert rows(updated_df.drop("new_confidence")) == rows([(10, 1, 1, 1.0)])
    assert rows(
        matches.results.read().selectExpr("record_id", "confidence_score < 1")
    ) == rows([(10, True), (20, False)])


def test_refresh_of_skewed_block_judges_only_affected_records(
    spark, tmp_path, work_dir
):
    def make_firm(name: str) -> tuple:
        return (name, None, None, "7", None, None)

    names = [
        f"{stem} {n}"
        for stem in ("acme anvils", "blue wines", "cork optics")
        for n in "xyz"
    ]
    tables = {
        "master_records": [(key, *make_firm(name)) for key, name in enumerate(names)],
        "incoming_records": [
            (key, 1, None, NOON, *make_firm(names[key][:-2])) for key in (0, 3, 6)
        ],
        "master_changes": [
            (1, 1, "delete", NOON, NOON, *make_firm(names[1])),
            (20, 1, "insert", NOON, NOON, *make_firm("blue wines")),
        ],
    }
    inputs = JobInputs(spark, write_tables(tmp_path, tables))
    judge = SpyJudge()
    BlockedMatches(spark, work_dir, postal_blocking_key()).resolve(
        inputs.records(), inputs.masters()
    )
    change_feed_df = prepare_records(inputs.table("master_changes"), ATTRIBUTES)
    matches = BlockedMatches(spark, work_dir, postal_blocking_key(), judge)
    matches.refresh(inputs.records(), inputs.masters(), change_feed_df)
    assert sorted(judge.seen) == [0, 3]


def test_triage_output_is_partitioned_by_decision(spark, small_dir, work_dir):
    decisions_df = resolution.triage_matches(spark, small_dir, work_dir)
    (partition_dir,) = Path(work_dir).glob("**/decision=accept")
    accepted_df = decisions_df.filter("decision = 'accept'").drop("decision")
    assert rows(spark.read.parquet(str(partition_dir))) == rows(accepted_df)
