"""Tests for CSV-to-database delivery: export, quarantine, changes and listing history. All businesses are fictional."""

import csv
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from feedhouse import cli
from feedhouse.jobs import reports as report
from feedhouse.jobs.history import VERSIONS, ListingHistory
from feedhouse.jobs.quarantine import enforce_foreign_keys
from feedhouse.queries import sql, warehouse
from feedhouse.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, get_file_mtimes, rows, table
from tests.crawls import write_dirty_deliveries, make_listing, write_crawl


def records(folder: Path, name: str) -> list[list[str]]:
    """Read a table's part files with the csv module and return the header followed by the sorted records."""
    files = []
    for path in folder.glob(f"release-*/{name}.csv-*/part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            files.append(list(csv.reader(file)))
    return [files[0][0], *sorted(record for lines in files for record in lines[1:])]


@pytest.fixture(scope="module")
def exported(spark, example_dir, tmp_path_factory) -> Path:
    """Clean the example dataset to plain CSV, build and export the warehouse, and return the export directory."""
    cleaned, built, output = (
        str(tmp_path_factory.mktemp(name))
        for name in ("cleaned", "warehouse", "export")
    )
    cli.main(
        [
            "clean",
            "--raw",
            example_dir,
            "--as-of",
            "2025-05-01",
            "--output",
            cleaned,
            "--csv",
        ]
    )
    assert "row_no" not in records(Path(cleaned), "primary_reviews")[0]
    cli.main(["run", "--cleaned", cleaned, "--raw", example_dir, "--output", built])
    mtimes_before = get_file_mtimes(built)
    cli.main(["export", "--warehouse", built, "--output", output])
    assert get_file_mtimes(built) == mtimes_before
    return Path(output)


def test_export_matches_database_schema_and_has_unique_label_ids(exported):
    assert len(list(exported.glob("release-*/*.csv-*"))) == 10
    assert records(exported, "Feedback_label") == [
        ["feedback_label_id", "label", "rating_label", "rating_id"],
        ["1", "food", "4.0", "BR_1"],
        ["2", "food", "4.0", "FR_1"],
    ]
    assert records(exported, "Review")[:2] == [
        ["rating_id", "restaurant_id", "user_id", "rating", "feedback", "review_time"],
        ["BR_1", "B_1", "BU_7", "4.0", 'one,\r\n"two"', "25/04/2025"],
    ]
    assert records(exported, "User")[:2] == [
        ["user_id", "user_name", "platform_id"],
        ["BU_8", "An", "1"],
    ]
    assert records(exported, "Temp")[0] == [
        "UniqueID",
        "restaurant_id",
        "platform_id",
        "restaurant_rating",
    ]


def test_plain_csv_row_numbers_are_derived_from_file_position(spark, tmp_path):
    data_dir = write_crawl(
        tmp_path,
        primary_restaurants=[
            make_listing("1", "Later", "1 A", row_no=90),
            make_listing("2", None, "lost in cleaning", row_no=10),
            make_listing("1", "NA", "1 A", row_no=50),
        ],
        secondary_dishes=[{"dish_id": "5", "restaurant_id": "9", "row_no": 70}],
        secondary_restaurants=[make_listing("9", "Later", "2 B", row_no=-4)],
        primary_reviews=[
            {"rating_id": "1", "row_no": 8},
            {"rating_id": "1", "review_text": "", "row_no": 3},
        ],
        primary_labels=[
            {"rating_id": "2", "row_no": 5},
            {"rating_id": "1", "row_no": 6},
        ],
    )
    assert rows(warehouse.run_from_plain_csv(spark, data_dir)) == [
        ("dish", "secondary", 1, "F_5", "B_1"),
        ("feedback_label", "primary", 2, "BR_1", None),
        ("restaurant", "primary", 2, "B_1", "B_1"),
        ("restaurant", "secondary", 1, "F_9", "F_9"),
        ("review", "primary", 2, "BR_1", "B_1"),
        ("user", "primary", 1, "BU_1", None),
    ]


def test_history_refresh_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, many_tasks
):
    first, second = write_dirty_deliveries(tmp_path, 2)
    for delivery in (second, first, second):
        cli.main(["refresh-history", "--raw", delivery, "--output", str(tmp_path)])
    assert_matches_sql(
        ListingHistory(spark, str(tmp_path)).read(),
        sql.build_statement("listing_history"),
        awkward_dir,
    )


def test_late_arriving_fetch_splits_version_only_after_successful_merge(
    spark, tmp_path, monkeypatch
):
    days = {day: datetime(2025, 3, day) for day in range(1, 4)}

    def merge_delivery(delivery_name, *fetches):
        listings = [
            make_listing("1", name, "1 A", fetched_at=days[day])
            for day, name in fetches
        ]
        delivery = write_crawl(tmp_path / delivery_name, primary_restaurants=listings)
        cli.main(["refresh-history", "--raw", delivery, "--output", str(tmp_path)])

    def read_versions():
        return rows(
            ListingHistory(spark, str(tmp_path)).read(),
            "version",
            "restaurant_name",
            "valid_from",
            "valid_to",
        )

    def fail_on_versions(versioned_table, *args, upsert=VersionedTable.upsert):
        if versioned_table.table == VERSIONS:
            raise OSError("lost the cluster")
        upsert(versioned_table, *args)

    merge_delivery("first", (1, "Phở"), (3, "Phở"))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "upsert", fail_on_versions)
        with pytest.raises(OSError, match="lost the cluster"):
            merge_delivery("late", (2, "overruled"), (2, None))
    assert read_versions() == [(1, "Phở", days[1], None)]
    merge_delivery("empty")
    assert read_versions() == [
        (1, "Phở", days[1], days[2]),
        (2, None, days[2], days[3]),
        (3, "Phở", days[3], None),
    ]
