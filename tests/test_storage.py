"""Storage tests: CLI output, saved patterns, resumable learning and the checkpoint directory."""

from types import SimpleNamespace

import pytest

from tests.support import collect_as_dicts, assert_same_rows
from whytable import (
    Learner,
    cluster,
    explain_file,
    learn_resumably,
    load_patterns,
    save_patterns,
)
from whytable.__main__ import main
from whytable.plans import catalog
from whytable.sources.batch_tables import UpsertTable
from whytable.sources.csv_files import read_export_lines, restore_exports
from whytable.sources.folders import glob_paths, scratch_folder, touch
from whytable.sources.pattern_store import load_named_table, save_named_tables
from whytable.sources.tables import FEATURES, Tables
from whytable.sources.workspace import Workspace

EXPORT_CSV = "id,room type,fn,target\n" + "".join(
    f"{i},{code},{int(code == '01')},0\n"
    for i, code in enumerate(["1", "01", "1", ""] * 5)
)


def test_cli_overwrites_table_and_report(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(EXPORT_CSV)
    for max_patterns in ("2", "1"):
        main(
            [
                str(tmp_path / "in.csv"),
                str(tmp_path),
                "--target",
                "fn",
                "--patterns",
                max_patterns,
            ]
        )
    saved = load_patterns(spark, str(tmp_path), "patterns_fn").collect()
    assert [(row["room type"], row.support) for row in saved] == [(None, 20), ("01", 5)]
    (report,) = (tmp_path / "patterns.csv").glob("*.csv")
    assert [line.split(",")[:3] for line in report.read_text().splitlines()] == [
        ["pattern_id", "room type", "support"],
        ["0", "", "20"],
        ["1", "01", "5"],
    ]
    assert "room type" in capsys.readouterr().out


@pytest.mark.parametrize(
    "content", ["", "id,a\n1,2\n", "id,target\n1,1\n", "id,a,target\n,1,1\n"]
)
def test_rejects_invalid_files_without_writing_output(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(ValueError):
        explain_file(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_save_patterns_skips_write_for_empty_name(spark, tmp_path):
    save_patterns(spark.range(1), str(tmp_path), "")
    assert not list(tmp_path.iterdir())


def test_save_named_tables_overwrites_only_matching_names(spark, tmp_path):
    def save(*rows):
        df = spark.createDataFrame(rows, "name string, pattern_id long")
        return sorted(save_named_tables(df, str(tmp_path / "sets"), "name").collect())

    save(("a", 1), ("a", 2), ("A", 3), ("../a", 4))
    assert save(("a", 5)) == [("../a", 4), ("A", 3), ("a", 5)]
    assert load_named_table(spark, str(tmp_path / "sets"), "../a").collect() == [
        ("../a", 4)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["sets"]


def test_merge_pattern_edits_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        catalog.merge_pattern_edits(spark, awkward_dir, str(tmp_path)) for _ in "12"
    )
    assert_same_rows(
        collect_as_dicts(second_df.drop("status")),
        collect_as_dicts(first_df.drop("status")),
    )
    assert second_df.filter("status = 'inserted'").isEmpty()


def test_exports_preserve_line_order_and_file_names(spark, tmp_path):
    lines_df = spark.range(2, 40).selectExpr(
        "'x.csv' AS file_name", "id AS line_no", "string(id) content"
    )
    restore_exports(lines_df.repartition(4), ["n"], str(tmp_path))
    (restored,) = tmp_path.glob("*/*.txt")
    assert restored.read_text().split() == ["n", *map(str, range(2, 40))]
    (tmp_path / "a b+50%.csv").write_text("n\n")
    names = {row.file_name for row in read_export_lines(spark, str(tmp_path)).collect()}
    assert names == {"x.csv", "a b+50%.csv"}


def test_resume_skips_completed_fits_and_ignores_partial_write(
    spark, awkward_dir, tmp_path
):
    df = Tables(spark, awkward_dir).judged_rows()
    learn_resumably(df, FEATURES, str(tmp_path), Learner(max_patterns=2))
    committed_files = sorted(tmp_path.glob("batch_number=[012]/*.parquet"))
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "batch_number=3").mkdir()
    (tmp_path / "batch_number=3" / "part-0.parquet").write_text("torn")

    resumed = learn_resumably(df, FEATURES, str(tmp_path), Learner(max_patterns=3))
    uninterrupted = Learner(max_patterns=3).learn(df, FEATURES)
    assert_same_rows(
        collect_as_dicts(resumed.to_frame(spark)),
        collect_as_dicts(uninterrupted.to_frame(spark)),
    )
    assert sorted(tmp_path.glob("batch_number=[012]/*.parquet")) == committed_files


def test_upserts_handle_compaction_and_replayed_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    batches = ["1, NULL", "2", "NULL, 3", "1"]
    for batch_id in (0, 1, 2, 2, 3, 3):
        keys = batches[batch_id]
        table.accumulate(
            spark.sql(f"SELECT explode(array({keys})) AS key, 1L AS n"), batch_id
        )
    assert dict(table.read().collect()) == {1: 2, 2: 1, 3: 1, None: 2}
    assert not any("batch_number=1" in path for path in table.read().inputFiles())


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), scratch_folder(spark) as folder:
        touch(spark, f"{folder}/file")
        assert folder.startswith(cluster.get_checkpoint_dir(spark)) and glob_paths(
            spark, folder, "*"
        )
        raise KeyError
    assert not glob_paths(spark, folder, "*")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert cluster.get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_resume_rejects_checkpoint_from_different_input_or_learner(
    spark, awkward_dir, tmp_path
):
    df = Tables(spark, awkward_dir).judged_rows()
    learner = Learner(max_patterns=0)
    learn_resumably(df, FEATURES, str(tmp_path), learner)
    learn_resumably(df.repartition(3), FEATURES, str(tmp_path), learner)
    for other_df, other_learner in [
        (df.filter("p = 0"), learner),
        (df, Learner(threshold=2)),
    ]:
        with pytest.raises(ValueError, match="progress of other"):
            learn_resumably(other_df, FEATURES, str(tmp_path), other_learner)


def test_workspace_removes_tables_on_replace_and_exit(spark):
    with Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(first_df.filter("id > 0"), replacing=first_df)
        old_dir, new_dir = (
            df.inputFiles()[0].rsplit("/", 1)[0] for df in (first_df, second_df)
        )
        assert second_df.count() == 2 and not glob_paths(spark, old_dir, "*")
    assert not glob_paths(spark, new_dir, "*")
