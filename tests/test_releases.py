"""Tests for atomic publishing: failed and interrupted writes, concurrent writers, rollback and custom input paths."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from feedhouse import cli, schemas
from feedhouse.jobs import reports as report
from feedhouse.schemas import Table
from feedhouse.sources.commits import CommitLog
from feedhouse.sources.files import StoragePath
from feedhouse.sources.folders import CsvFolder, NamedInputs, ParquetFolder, open_folder
from tests.compare import get_file_mtimes, rows

NOTES, TAGS = (Table(name, "row_no bigint, note string") for name in ("notes", "tags"))


def make_notes_df(spark, note: str):
    return spark.range(5).selectExpr("id AS row_no", f"'{note}' AS note")


def make_failing_df(spark):
    """Return a DataFrame that raises an error in only the last of its four partitions."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "id AS row_no", "if(id = 7, raise_error('disk full'), 'new') AS note"
    )


def read_note(folder, table_def: Table = NOTES) -> str:
    (note,), *remaining_rows = rows(folder.read(table_def), "note")
    assert remaining_rows == [(note,)] * 4
    return note


def inject_write_failure(monkeypatch, table_name: str, error: BaseException) -> None:
    """Patch the CSV writer to raise `error` after partially writing the given table."""

    def failing_save(folder, df, path, original_save=CsvFolder._save):
        should_fail = Path(path).name.startswith(f"{table_name}.")
        original_save(folder, df.limit(1) if should_fail else df, path)
        if should_fail:
            raise error

    monkeypatch.setattr(CsvFolder, "_save", failing_save)


@pytest.mark.parametrize("kind", [ParquetFolder, CsvFolder])
def test_failed_save_preserves_existing_rows_and_leaves_no_new_files(
    spark, tmp_path, kind
):
    kind(spark, tmp_path).save_all(
        {NOTES: make_notes_df(spark, "old"), TAGS: make_notes_df(spark, "old")}
    )
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="disk full"):
        kind(spark, tmp_path).save_all(
            {NOTES: make_failing_df(spark), TAGS: make_notes_df(spark, "new")}
        )
    reader = kind(spark, tmp_path)
    reader.require(NOTES, TAGS)
    assert (read_note(reader), read_note(reader, TAGS)) == ("old", "old")
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_rejects_empty_input_directory_from_failed_job(spark, tmp_path):
    with pytest.raises(PySparkException):
        make_failing_df(spark).write.parquet(str(tmp_path / "notes.parquet"))
    with pytest.raises(ValueError, match="half-written"):
        ParquetFolder(spark, tmp_path).require(NOTES)


def test_concurrent_writers_preserve_all_tables(spark, tmp_path):
    table_defs = [Table(f"table_{i}", NOTES.ddl) for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda table_def: ParquetFolder(spark, tmp_path).save(
                    table_def, make_notes_df(spark, table_def.name)
                ),
                table_defs,
            )
        )
    reader = ParquetFolder(spark, tmp_path)
    assert [read_note(reader, table_def) for table_def in table_defs] == [
        table_def.name for table_def in table_defs
    ]
    assert reader.release.number == 8


def test_reader_keeps_snapshot_and_stale_commit_is_rejected(spark, tmp_path):
    folder = CsvFolder(spark, tmp_path)
    folder.save_all(
        {NOTES: make_notes_df(spark, "one"), TAGS: make_notes_df(spark, "one")}
    )
    reader = folder.released()
    with pytest.raises(
        ValueError, match="from release 1 to 2"
    ), reader.next_release() as draft:
        folder.save_all(
            {NOTES: make_notes_df(spark, "two"), TAGS: make_notes_df(spark, "two")}
        )
        draft.save(TAGS, reader.read(NOTES))
    assert (read_note(reader, TAGS), read_note(folder, TAGS)) == ("one", "two")


def test_rollback_restores_tables_reports_and_format_one_release_at_a_time(
    spark, tmp_path, capsys
):
    for folder_cls, note in (
        (CsvFolder, "one"),
        (CsvFolder, "two"),
        (ParquetFolder, "three"),
    ):
        folder = folder_cls(spark, tmp_path)
        folder.save(NOTES, make_notes_df(spark, note))
        folder.subfolder("reports").save(TAGS, make_notes_df(spark, note))
    cli.main(["status", str(tmp_path)])
    status_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in status_rows] == [
        "release",
        "notes.parquet",
        "reports/tags.parquet",
        *["superseded"] * 2,
    ]
    assert rows(
        spark.read.csv(status_rows[-2][1], header=True).select("note").distinct()
    ) == [("one",)]

    for release_number, note in ((2, "two"), (1, "one")):
        cli.main(["roll-back", str(tmp_path)])
        folder = open_folder(spark, str(tmp_path))
        assert folder.release.number == release_number
        assert read_note(folder) == read_note(folder.subfolder("reports"), TAGS) == note
    with pytest.raises(ValueError, match="no earlier release"):
        folder.releases.roll_back()
    folder.save(NOTES, make_notes_df(spark, "four"))
    assert (folder.release.number, folder.releases.roll_back().number) == (4, 1)


def test_time_travel_by_release_number_is_read_only(spark, tmp_path, capsys):
    folder = CsvFolder(spark, tmp_path)
    for note in ("one", "two", "three"):
        folder.save(NOTES, make_notes_df(spark, note))
        folder.subfolder("reports").save(TAGS, make_notes_df(spark, note))
    folder.releases.roll_back()
    for release_number, note in enumerate(("one", "two", "three"), start=1):
        assert (
            read_note(folder.released(release_number))
            == read_note(folder.released(release_number).subfolder("reports"), TAGS)
            == note
        )
    cli.main(["status", str(tmp_path), "--release", "1"])
    assert (
        f"release\t1\nnotes.csv\t{folder.released(1).path(NOTES)}\n"
        in capsys.readouterr().out
    )
    for release_number in (0, 4):
        with pytest.raises(FileNotFoundError, match=f"has no release {release_number}"):
            folder.released(release_number)
    with pytest.raises(ValueError, match="from release 1 to 2"):
        folder.released(1).save(NOTES, make_notes_df(spark, "late"))
    assert read_note(folder) == "two"


def test_status_lists_only_interrupted_writes_as_unreleased(
    spark, tmp_path, monkeypatch, capsys
):
    folder = CsvFolder(spark, tmp_path)
    resumed_run = CsvFolder(spark, tmp_path / "run-000001")
    with monkeypatch.context() as patch:
        inject_write_failure(patch, "tags", KeyboardInterrupt())
        for target in (
            folder,
            folder.subfolder("reports"),
            resumed_run,
            CsvFolder(spark, tmp_path / "run-000002"),
        ):
            with pytest.raises(KeyboardInterrupt):
                target.save(TAGS, make_notes_df(spark, "lost"))
    for target in (
        folder,
        folder.subfolder("reports"),
        resumed_run,
        CsvFolder(spark, tmp_path / "another job"),
    ):
        target.save(NOTES, make_notes_df(spark, "kept"))
    folder.publish(resumed_run)
    (tmp_path / "delivered.csv").write_text("note\nkept\n")

    cli.main(["status", str(tmp_path)])
    status_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    orphaned_paths = [
        path
        for prefix in ("", "reports/", "run-000001/")
        for path in tmp_path.glob(f"{prefix}tags.csv-*")
    ]
    assert len(orphaned_paths) == 3
    assert {Path(path) for state, path in status_rows if state == "unreleased"} == {
        *orphaned_paths,
        tmp_path / "run-000002",
    }


def test_rollback_rejects_release_with_missing_files(spark, tmp_path):
    folder = CsvFolder(spark, tmp_path / "whole")
    folder.save(NOTES, make_notes_df(spark, "one"))
    ignore_first_release = shutil.ignore_patterns(folder.path(NOTES).name)
    folder.save(NOTES, make_notes_df(spark, "two"))
    pruned = CsvFolder(
        spark,
        shutil.copytree(
            tmp_path / "whole", tmp_path / "pruned", ignore=ignore_first_release
        ),
    )
    with pytest.raises(FileNotFoundError, match="has lost notes.csv"):
        pruned.releases.roll_back()
    assert read_note(pruned) == "two"


@pytest.mark.parametrize("kind", [ParquetFolder, CsvFolder])
def test_missing_truncated_or_extra_part_file_blocks_read_and_rollback(
    spark, tmp_path, kind
):
    kind(spark, tmp_path / "whole").save(NOTES, make_notes_df(spark, "one"))
    part_file = max(tmp_path.glob("whole/*/part-*"))

    def copy_folder(name: str, *exclude_patterns: str):
        ignore = shutil.ignore_patterns("*.crc", "_SUCCESS", *exclude_patterns)
        return kind(
            spark, shutil.copytree(tmp_path / "whole", tmp_path / name, ignore=ignore)
        )

    assert read_note(copy_folder("without markers")) == "one"
    with_missing_file = copy_folder("lost", part_file.name)
    with_truncated_file = copy_folder("shortened")
    with_extra_file = copy_folder("stray")
    Path(str(with_truncated_file.path(NOTES)), part_file.name).write_bytes(
        part_file.read_bytes()[:-3]
    )
    shutil.copy(part_file, f"{with_extra_file.path(NOTES)}/part-again")
    for folder in (with_missing_file, with_truncated_file, with_extra_file):
        for operation in (
            folder.read,
            folder.require,
            NamedInputs(spark, {}, folder).read,
        ):
            with pytest.raises(ValueError, match="of release 1 is damaged"):
                operation(NOTES)
    with pytest.raises(ValueError, match="is damaged"):
        kind(spark, tmp_path).publish(with_missing_file)
    with_missing_file.save(NOTES, make_notes_df(spark, "two"))
    with pytest.raises(ValueError, match="of release 1 is damaged"):
        with_missing_file.releases.roll_back()
    assert read_note(with_missing_file) == "two"


def test_release_without_file_stats_is_readable(spark, tmp_path):
    make_notes_df(spark, "old").write.parquet(str(tmp_path / "stored"))
    entry = {
        "number": 1,
        "issued": 1,
        "previous": None,
        "tables": {"notes.parquet": "stored"},
    }
    CommitLog(StoragePath(spark, tmp_path / "_releases")).commit(1, entry)
    ParquetFolder(spark, tmp_path).save(TAGS, make_notes_df(spark, "new"))
    assert [
        read_note(ParquetFolder(spark, tmp_path), table_def)
        for table_def in (NOTES, TAGS)
    ] == ["old", "new"]


def test_errors_identify_misspelled_and_missing_inputs(spark, example_dir, tmp_path):
    with pytest.raises(ValueError, match="no input tables named primary_review"):
        NamedInputs(spark, {"primary_review": example_dir})
    with pytest.raises(FileNotFoundError, match="nothing at .*typo"):
        NamedInputs(spark, {"primary_labels": tmp_path / "typo"})
    mismatched_inputs = NamedInputs(
        spark, {"primary_dishes": f"{example_dir}/primary_labels.parquet"}
    )
    with pytest.raises(ValueError, match="lacks the columns dish_id"):
        mismatched_inputs.read(schemas.PRIMARY_DISHES)
    with pytest.raises(FileNotFoundError, match="lacks the tables primary_reviews"):
        mismatched_inputs.require(schemas.PRIMARY_DISHES, schemas.PRIMARY_REVIEWS)
    assert (
        NamedInputs(spark, {}, ParquetFolder(spark, example_dir))
        .read(schemas.PRIMARY_REVIEWS)
        .count()
        == 3
    )
