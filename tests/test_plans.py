"""Tests for the physical plan properties required to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from feedhouse.jobs.refresh import ReviewStore
from feedhouse.operators.joins import skew_join
from feedhouse.queries import analysis, cleaning, warehouse
from feedhouse.queries.crawl import build_views
from tests.compare import get_final_plan, get_initial_plan, rows
from tests.crawls import make_listing, write_crawl

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 499) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(900).groupBy((F.col("id") % 300 + 1).alias("key")).count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(joined_df.groupBy("key").max())

    assert "skew=true" in get_aggregation_plan(
        skew_join(facts_df, lookup_df, "key", how)
    )
    assert "skew=true" not in get_aggregation_plan(facts_df.join(lookup_df, "key", how))


def test_reviews_are_deduplicated_before_their_only_shuffle(spark, example_dir):
    plan = get_final_plan(warehouse.final_reviews(spark, example_dir))
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(rating_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_join_with_large_mapping_shuffles_only_secondary_rows(
    spark, example_dir, many_tasks
):
    plan_prefix, _, join_plan = get_final_plan(
        warehouse.build_reviews(spark, example_dir)
    ).partition("Join")
    assert "Exchange" not in plan_prefix and "concat(BR_" in plan_prefix
    assert "concat(BR_" not in join_plan and "Broadcast" not in join_plan


def test_build_users_prunes_review_text_column(spark, example_dir):
    read_schemas = set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_final_plan(warehouse.build_users(spark, example_dir)),
        )
    )
    assert read_schemas == {"struct<row_no:bigint,user_id:string,user_name:string>"}


@pytest.mark.parametrize(
    "query",
    [
        warehouse.final_restaurants,
        analysis.monthly_review_trend,
        analysis.restaurant_scorecard,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_nodes(
    spark, example_dir, many_tasks, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        get_final_plan(query(spark, example_dir)),
    )


@pytest.mark.parametrize("view", ["reviews", "unique_dishes", "labels"])
def test_large_feed_codegen_stays_below_jit_method_limit(
    spark, example_dir, settings, capsys, view
):
    settings({"spark.sql.adaptive.enabled": "false"})
    getattr(build_views(spark, example_dir), view).explain("codegen")
    method_sizes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    assert max(method_sizes) < JVM_HUGE_METHOD_LIMIT


def test_ids_are_stable_after_shuffle_output_loss(spark, awkward_dir, many_tasks):
    numbered_df = warehouse.sequence_ids(spark, awkward_dir).repartition("label")
    original_rows = rows(numbered_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(numbered_df) == original_rows
    assert [row[0] for row in original_rows] == list(range(1, len(original_rows) + 1))


@pytest.fixture
def written_plans(monkeypatch, settings) -> list[str]:
    """Capture the plan of every DataFrame written as Parquet."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_initial_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_primary_restaurants,
        cleaning.clean_secondary_restaurants,
        warehouse.final_restaurants,
    ],
)
def test_listings_are_never_shuffled_by_place_name(spark, data_root, settings, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    plan = get_initial_plan(query(spark, str(data_root / "sf0.1")))
    assert not re.search(
        r"Exchange hashpartitioning\(.*(city|district|lower)_name", plan
    )


@pytest.mark.parametrize(
    "query", [warehouse.build_platform_ratings, warehouse.final_restaurants]
)
def test_each_listing_feed_is_scanned_once(
    spark, example_dir, many_tasks, written_plans, query
):
    plans = "".join([get_initial_plan(query(spark, example_dir)), *written_plans])
    feeds = ("primary_restaurants", "secondary_restaurants", "primary_categories")
    assert [plans.count(f"/{feed}.parquet") for feed in feeds] == [1, 1, 1]


def test_small_incremental_refresh_does_not_shuffle_history(
    spark, tmp_path, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    listings = [make_listing(str(i), f"Quán {i}", f"{i} A") for i in range(2000)]
    reviews = [{"rating_id": str(i), "restaurant_id": str(i)} for i in range(2000)]
    old_crawl = write_crawl(
        tmp_path / "old",
        primary_restaurants=listings[1:],
        secondary_restaurants=listings,
        secondary_reviews=reviews,
    )
    new_crawl = write_crawl(
        tmp_path / "new",
        primary_restaurants=listings[:1],
        secondary_reviews=[{"rating_id": "new"}],
    )
    store = ReviewStore(spark, str(tmp_path))
    old_crawl = build_views(spark, old_crawl)
    new_crawl = build_views(spark, new_crawl)
    initial_load = store.merge(old_crawl.listings, old_crawl.stacked_reviews)
    written_plans.clear()
    store.merge(new_crawl.listings, new_crawl.stacked_reviews)
    plans = "".join(written_plans)
    history_scan_pattern = (
        r"(.*- (Project|Filter|Sort|Window).*\n)*.*FileScan.*/versions-"
    )
    assert re.search(rf"BroadcastHashJoin.*\n{history_scan_pattern}", plans)
    assert not re.search(rf"Exchange.*\n{history_scan_pattern}", plans)
    changed_df = store.changes_since(initial_load).where("change != 'unchanged'")
    assert rows(changed_df, "rating_id", "restaurant_id") == [
        ("FR_0", "B_0"),
        ("FR_new", "B_1"),
    ]
