import tomllib
from pathlib import Path

import pytest

from orderloom.cli import EXIT_REJECTED, main
from orderloom.config import ConfigError, Deployment
from orderloom.plans.tables import LINES, ORDERS, SHIPPERS
from orderloom.streaming.features import OrderFeatureStream
from tests import made_up
from tests.support import write_table, write_tables

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "databases.toml"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner for the shop tables that checks the exit code and returns stdout."""
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        f"staging = '{tmp_path}/staging'\n"
        f"run_log = '{tmp_path}/log'\n"
        f"sources.folder = '{write_tables(tmp_path / 'sources', made_up.make_shop_tables())}'\n"
        f"destination.path = '{tmp_path}/destination'\n"
        "destination.view = 'current_orders'\n"
    )

    def run(*args, status=0):
        assert main(["--config", str(config_path), *map(str, args)], spark) == status
        return capsys.readouterr().out

    return run


def test_refresh_runs_step_by_step(command, tmp_path):
    command("--cutoff", "20160505", "refresh")
    assert command("drift").count("missing") == 3 and command("superseded") == ""
    outputs = [
        command(step, "--run-id", "monday")
        for step in ("extract", "build", "load", "clear")
    ]
    assert "loaded 5" in outputs[2] and list((tmp_path / "staging").iterdir()) == []
    assert command("log").count("monday") == 9 and "load-00000001" in command(
        "superseded"
    )
    assert "merged batch 0" in command(
        "corrections", tmp_path / "corrected", "--until", "20180101"
    )


def test_rejected_refresh_has_distinct_exit_code_and_history_still_loads(
    command, tmp_path
):
    write_table(
        tmp_path / "sources" / f"{SHIPPERS}.parquet", SHIPPERS, [(9, "a"), (9, "b")]
    )
    assert "1 repeated" in command("refresh", status=EXIT_REJECTED)
    assert "repeated_key|    2" in command("history", tmp_path / "quarantine")


def test_reports_are_printed_or_written_to_parquet(spark, command, tmp_path):
    assert "before_cutoff" in command("report", "refresh_reconciliation")
    assert "added" in command("diff", "20160101")
    assert "predicted_cost" in command("predict", "20160503")
    output = command(
        "--cutoff", "20160505", "report", "enrich_orders", "--output", tmp_path / "o"
    )
    assert spark.read.parquet(output.split()[-1]).count() == 2


def test_runs_incremental_merge_compaction_and_backfill(spark, command, tmp_path):
    assert "merged batch 0" in command("incremental", tmp_path / "merged")
    output = command("incremental", tmp_path / "merged", "--compact")
    assert (
        "nothing new" in output and spark.read.parquet(output.split()[-1]).count() == 5
    )
    command("backfill", tmp_path / "months", "--months", "20160501", "20160601")
    assert spark.read.parquet(str(tmp_path / "months")).count() == 5


def test_subset_copies_orders_for_category(spark, command):
    folder = command("subset", "--category", "Grains").split()[-1]
    assert {
        row.orderid for row in spark.read.parquet(f"{folder}/{ORDERS}").collect()
    } == {2, 3}


def test_stream_processes_available_files(spark, command, tmp_path):
    write_table(
        tmp_path / "landing" / "0.parquet", LINES, made_up.make_shop_tables()[LINES]
    )
    command("stream", "features", tmp_path / "job", "--lines", tmp_path / "landing")
    assert OrderFeatureStream(spark, str(tmp_path / "job")).read().count() == 8
    with pytest.raises(SystemExit):
        command("stream", "dataset", tmp_path / "job", "--lines", tmp_path / "landing")


def test_missing_config_file_is_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["--config", str(tmp_path / "absent.toml"), "refresh"])
    assert "cannot read" in capsys.readouterr().err


@pytest.mark.parametrize(
    "text, message",
    [
        ("cutof = '20160501'", "takes no cutof"),
        ("sources.src_order.path = 'x'", "takes no src_order"),
        ("sources.src_orders = {database = 'a', table = 'b'}", r"no \[databases.a\]"),
        ("databases.a.dialect = 'postgres'", "needs url"),
        ("destination = {path = 'x', table = 'y'}", "takes no table"),
    ],
)
def test_config_error_identifies_invalid_setting(spark, text, message):
    with pytest.raises(ConfigError, match=message):
        Deployment.from_settings(spark, tomllib.loads(text))
