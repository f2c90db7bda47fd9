from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.folders import Folder, Workspace, scratch_root
from orderloom.sinks.staging import Staging, scratch_staging
from tests.support import to_multiset, failing_rows


def test_write_overwrites_table_and_preserves_schema_when_empty(spark, tmp_path):
    staging = Staging(spark, str(tmp_path), "a")
    staging.write("Numbers", spark.range(5))
    staging.write("Numbers", spark.range(5).where("id < 0"))
    reloaded_df = Staging(spark, str(tmp_path), "a").read("Numbers")
    assert reloaded_df.dtypes == [("id", "bigint")] and reloaded_df.count() == 0


def test_failed_write_is_not_marked_finished(spark):
    staging = Staging(spark)
    staging.write("Numbers", spark.range(5))
    with pytest.raises(Exception, match="is not true"):
        staging.write("Numbers", failing_rows(spark.range(5)))
    assert not staging.is_finished("Numbers")
    with pytest.raises(FileNotFoundError):
        staging.read("Numbers")


def test_table_is_stale_after_upstream_table_is_restaged(spark):
    staging = Staging(spark)
    for name in ("Parent", "Child"):
        staging.write(name, spark.range(1))
    assert staging.is_finished("Child", "Parent")
    staging.write("Parent", spark.range(2))
    assert not staging.is_finished("Child", "Parent")


def test_clear_removes_only_files_created_by_the_run(spark, tmp_path):
    run_a, run_b, run_c = (Staging(spark, str(tmp_path), run_id) for run_id in "abc")
    for staging in (run_a, run_b, run_c):
        staging.write("Numbers", spark.range(2))
    (tmp_path / "run-b" / "notes.txt").write_text("not the run's")
    run_a.clear()
    run_b.clear()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["run-b", "run-c"]
    assert (tmp_path / "run-b" / "notes.txt").exists() and not run_b.is_finished(
        "Numbers"
    )
    assert to_multiset(run_c.read("Numbers")) == to_multiset([[0], [1]])


def test_rejects_unmanaged_folder_or_mismatched_settings(spark, tmp_path):
    (tmp_path / "run-foreign").mkdir()
    Staging(spark, str(tmp_path), "own", {"cutoff": 1})
    for run_id in ("foreign", "own"):
        with pytest.raises(ValueError, match="not made by a run with settings"):
            Staging(spark, str(tmp_path), run_id, {"cutoff": 2})


@pytest.mark.parametrize("name", ["", "..", "a/../..", "*"])
def test_prevents_path_traversal_in_run_ids_and_table_names(spark, tmp_path, name):
    assert (
        Path(Staging(spark, str(tmp_path), name).folder.path).resolve().parent
        == tmp_path
    )
    with pytest.raises(ValueError):
        Staging(spark).write(name, spark.range(1))


def test_scheduler_run_ids_map_to_distinct_folders(spark, tmp_path):
    first_run_id = "daily 2018-03-01T00:00+01:00"
    second_run_id = "daily 2018-03-01T00:00 01:00"
    Staging(spark, str(tmp_path), first_run_id).write("Numbers", spark.range(1))
    assert Staging(spark, str(tmp_path), first_run_id).is_finished("Numbers")
    assert not Staging(spark, str(tmp_path), second_run_id).is_finished("Numbers")


def test_scratch_staging_uses_checkpoint_dir_and_cleans_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_staging(spark) as staging:
        staging.write("Numbers", spark.range(1))
        raise ZeroDivisionError
    folder = Path(staging.folder.path)
    assert (
        folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        and not folder.exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_logs_row_count_for_each_staged_table_even_if_empty(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "orderloom.sinks.staging"):
        Staging(spark, str(tmp_path)).write_all(
            {"Some": spark.range(7), "None": spark.range(0)}
        )
    assert (
        "staged 7 rows of 1 columns" in caplog.text and "staged 0 rows" in caplog.text
    )


def test_workspace_removes_temp_files_and_retains_results_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), Workspace(spark, "test") as workspace:
        temp_df = workspace.store(spark.range(5))
        retained_df = workspace.keep(spark.range(900).repartition(300))
        raise ZeroDivisionError
    assert not any(Folder(spark, file).exists() for file in temp_df.inputFiles())
    assert (
        retained_df.count() == 900
        and len(retained_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == original_conf
