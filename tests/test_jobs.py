"""End-to-end tests for the batch jobs, using the example dataset and edge-case rows."""

import shutil
from datetime import date

import pytest

from feedhouse import cli, schemas
from feedhouse.jobs import feeds, stages
from feedhouse.jobs import reports as report
from feedhouse.jobs.prices import MenuPrices
from feedhouse.jobs.refresh import STORED_REVIEW, ReviewStore
from feedhouse.plans import constraints
from feedhouse.queries import sql
from feedhouse.queries.crawl import AS_OF, build_views
from feedhouse.sources.folders import ParquetFolder
from feedhouse.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, rows, table
from tests.crawls import write_dirty_deliveries, make_listing, write_crawl


def collect_published_tables(folder) -> dict:
    return {
        table_def.name: rows(df)
        for table_def, df in folder.read_all(schemas.PUBLISHED_TABLES).items()
    }


def test_cleaning_summary(spark, tmp_path):
    raw = write_crawl(
        tmp_path / "raw",
        primary_restaurants=[
            make_listing("1", "A", "1", latitude="10,8"),
            make_listing("1", "A", "1"),
            make_listing("2", None, ""),
        ],
        secondary_restaurants=[
            make_listing("1", None, None),
            make_listing("2", "B", "2 B", city="Singapore"),
        ],
        primary_dishes=[
            {"dish_id": "1", "restaurant_id": "1", "price": "29k"},
            {"restaurant_id": "1.0"},
        ],
        primary_reviews=[
            {"rating_id": "1", "restaurant_id": None, "review_time": "hôm qua"}
        ],
    )
    raw = ParquetFolder(spark, raw)
    cleaned = ParquetFolder(spark, tmp_path / "cleaned")
    feeds.clean_feeds(raw, cleaned, AS_OF)
    assert rows(feeds.cleaning_summary(raw, cleaned)) == [
        ("primary_dishes", 2, 2, 2, 2),
        ("primary_restaurants", 3, 2, 1, 1),
        ("primary_reviews", 1, 1, 2, 0),
        ("secondary_dishes", 0, 0, 0, 0),
        ("secondary_restaurants", 2, 1, 2, 1),
        ("secondary_reviews", 0, 0, 0, 0),
    ]


def test_dish_ids_are_repaired_without_a_category_column(spark, tmp_path):
    output = ParquetFolder(spark, tmp_path)
    dishes = table(spark, "dish_id string, price double", [("B_1.0", 1.0), (None, 2.0)])
    assert rows(stages.repair_dish_ids(dishes, output, output)) == [
        (None, 2.0),
        ("B_1", 1.0),
    ]
    assert rows(output.read(report.REPAIRED_IDS)) == [("dish_id", 1)]


@pytest.mark.parametrize(
    ("given", "repaired"),
    [
        (
            [(1, 0, None), (2, 0, "x"), (3, 7, "y")],
            [(1, 1, "Unknown"), (2, 1, "Unknown"), (3, 7, "y")],
        ),
        ([(1, 0, None), (2, 1, None)], [(2, 1, None)]),
        ([(3, 7, "y")], [(None, 1, "Unknown"), (3, 7, "y")]),
    ],
)
def test_fix_unknown_food_type(spark, given, repaired):
    assert (
        rows(
            constraints.fix_unknown_food_type(
                table(spark, schemas.FOOD_TYPE.ddl, given)
            )
        )
        == repaired
    )


def test_price_refresh_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    first, second, third = write_dirty_deliveries(tmp_path, 3)
    for delivery in (third, first, third, second):
        cli.main(["refresh-prices", "--raw", delivery, "--output", str(tmp_path)])
    assert_matches_sql(
        MenuPrices(spark, str(tmp_path)).read(),
        sql.build_statement("menu_prices"),
        awkward_dir,
    )


def test_incremental_review_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    first, second = write_dirty_deliveries(tmp_path, 2)
    for delivery in (first, second, second):
        cli.main(
            [
                "refresh-reviews",
                "--raw",
                delivery,
                "--as-of",
                AS_OF.isoformat(),
                "--output",
                str(tmp_path),
            ]
        )
    store = ReviewStore(spark, str(tmp_path))
    assert_matches_sql(
        store.reviews(), sql.build_statement("final_reviews"), awkward_dir
    )
    assert_matches_sql(
        store.mapping(), sql.build_statement("match_entities"), awkward_dir
    )
    assert set(rows(store.changes_since(1), "change")) == {("unchanged",)}


def test_new_listing_remaps_existing_reviews_only_after_successful_merge(
    spark, tmp_path, monkeypatch
):
    old = write_crawl(
        tmp_path / "old",
        secondary_restaurants=[make_listing("1", "Phở Hòa", "1 A")],
        secondary_reviews=[
            {"rating_id": "1"},
            {"rating_id": "2", "restaurant_id": "5"},
        ],
    )
    new = write_crawl(
        tmp_path / "new",
        primary_restaurants=[make_listing("9", "phở hòa", "2 B")],
        primary_reviews=[{"rating_id": "1"}],
    )
    store = ReviewStore(spark, str(tmp_path))
    old = build_views(spark, old)
    new = build_views(spark, new)
    first_load = store.merge(old.listings, old.stacked_reviews)

    def fail_on_reviews(versioned_table, *args, upsert=VersionedTable.upsert):
        if versioned_table.table == STORED_REVIEW:
            raise OSError("lost the cluster")
        upsert(versioned_table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "upsert", fail_on_reviews)
        with pytest.raises(OSError, match="lost the cluster"):
            store.merge(new.listings, new.stacked_reviews)
    assert (rows(store.reviews(), "restaurant_id"), rows(store.mapping())) == (
        [("F_1",), ("F_5",)],
        [],
    )

    store.merge(new.listings, new.stacked_reviews)
    changes = rows(
        store.changes_since(first_load), "rating_id", "restaurant_id", "change"
    )
    assert changes == [
        ("BR_1", "B_1", "inserted"),
        ("FR_1", "B_9", "updated"),
        ("FR_2", "F_5", "unchanged"),
    ]
