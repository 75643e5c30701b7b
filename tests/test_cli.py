"""Test the CLI commands not already covered by the job tests."""

import shutil
from pathlib import Path

import pytest

from feedhouse import cli, schemas
from feedhouse.sources.folders import CsvFolder
from tests.compare import rows


@pytest.fixture(scope="module")
def cleaned(spark, example_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    cli.main(
        ["clean", "--raw", example_dir, "--as-of", "2025-05-01", "--output", output_dir]
    )
    return output_dir


def test_merge_rerun_prefixes_ids_once_and_preserves_platform_codes(
    spark, cleaned, tmp_path
):
    for _ in range(2):
        cli.main(["merge", "--cleaned", cleaned, "--output", str(tmp_path)])
    merged = CsvFolder(spark, tmp_path)
    assert rows(merged.read(schemas.MERGED_RATINGS), "unique_id")[0] == ("0_B_1",)
    users = rows(merged.read(schemas.MERGED_USERS))
    assert users == [
        ("BU_7", None, "0", 1),
        ("BU_8", "An", "0", 3),
        ("FU_1", "An", "1", 1),
    ]


@pytest.mark.parametrize(
    ("command", "options", "stored", "size"),
    [
        ("stream-reviews", ["--as-of", "--warehouse"], "review", 4),
        ("stream-ratings", ["--as-of"], "daily_ratings", 2),
        ("stream-labels", ["--as-of"], "feedback_label", 2),
        ("stream-matches", ["--cleaned"], "restaurant_mapping", 2),
        ("stream-quality", [], "feed_quality", 2),
    ],
)
def test_stream_commands_process_available_data_and_stop(
    spark, example_dir, cleaned, tmp_path, command, options, stored, size
):
    for file in Path(example_dir).glob("*ary_*.parquet"):
        (tmp_path / file.name).mkdir()
        shutil.copy(file, tmp_path / file.name)
    option_values = {
        "--as-of": "2025-05-01",
        "--warehouse": cleaned,
        "--cleaned": cleaned,
    }
    args = [f"{option}={option_values[option]}" for option in options]
    cli.main(
        [
            command,
            "--landing",
            str(tmp_path),
            "--output",
            str(tmp_path / "output"),
            *args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/output/{stored}/*").count() == size


def test_import_exports_writes_single_table(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_bytes(b"restaurant_name\ncaf\xe9\n")
    cli.main(
        [
            "import-exports",
            "--exports",
            str(tmp_path / "exports"),
            "--output",
            str(tmp_path / "table"),
        ]
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "table")), "encoding", "restaurant_name"
    ) == [("latin-1", "café")]


def test_query_prints_or_saves_results(spark, example_dir, tmp_path, capsys):
    cli.main(["query", "city_stats", "--raw", example_dir])
    assert "TP. HCM" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "city_stats",
            "--raw",
            example_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "result")), "restaurants") == [(6,)]


def test_missing_rules_directory_raises(spark, example_dir, tmp_path):
    path_args = [
        "--raw",
        example_dir,
        "--rules",
        str(tmp_path / "typo"),
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(FileNotFoundError, match="place_rules"):
        cli.main(["clean", *path_args, "--as-of", "2025-05-01"])
