"""Test that each streaming job matches its batch result regardless of arrival order, including after a crash."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedhouse import schemas
from feedhouse.queries import sql
from feedhouse.queries.crawl import AS_OF, build_views
from feedhouse.sources.versioned import VersionedTable
from feedhouse.streaming.base import LandingFolder
from feedhouse.streaming.labels import PENDING_LABELS, LabelAdmission
from feedhouse.streaming.listings import RestaurantMatching
from feedhouse.streaming.menus import FeedQuality
from feedhouse.streaming.reviews import DailyRatings, ReviewIngest
from tests.compare import assert_matches_sql, connect_duckdb, get_final_plan, rows
from tests.crawls import generate_dirty_feeds, write_feed

NUM_BATCHES = 3


def write_landing_batch(folder: Path, batch: int, **records: list[dict]) -> None:
    """Write a batch of records to the landing folder, defaulting to a slice of the dirty feeds."""
    records = records or {
        name: feed[batch::NUM_BATCHES] for name, feed in generate_dirty_feeds().items()
    }
    for feed in schemas.RAW_FEEDS:
        (folder / f"{feed.name}.parquet").mkdir(parents=True, exist_ok=True)
        write_feed(
            folder / f"{feed.name}.parquet" / f"{batch}.parquet",
            feed,
            records.get(feed.name, []),
        )


@pytest.fixture
def replay(spark, tmp_path, settings):
    """Replay the dirty feeds in three batches, failing after the second is written but before Spark commits it."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def run(job_factory):
        create_job = partial(
            job_factory,
            LandingFolder(spark, tmp_path / "landing"),
            str(tmp_path / "output"),
        )
        for batch in range(NUM_BATCHES):
            write_landing_batch(tmp_path / "landing", batch)
            job = create_job()
            if batch == 1:
                job._store = partial(store_and_die, job._store)
                with pytest.raises(
                    StreamingQueryException, match="OSError: lost the cluster"
                ):
                    job.catch_up()
            else:
                job.catch_up()
        return job

    return run


def store_and_die(store, batch, batch_id):
    assert "AdaptiveSparkPlan" in get_final_plan(
        batch.distinct()
    ), "hot keys would not be split"
    store(batch, batch_id)
    raise OSError("lost the cluster")


def test_review_ingest(spark, awkward_dir, replay):
    job = replay(
        partial(
            ReviewIngest, mapping=build_views(spark, awkward_dir).mapping, as_of=AS_OF
        )
    )
    assert_matches_sql(job.result(), sql.build_statement("final_reviews"), awkward_dir)
    records = (
        connect_duckdb(awkward_dir).sql(sql.build_statement("merge_reviews")).fetchall()
    )
    batch_ids, received, dropped = zip(*rows(job.report()))
    assert (batch_ids, sum(received), sum(dropped)) == (
        (0, 1, 2),
        len(records),
        sum(None in row for row in records),
    )


def test_daily_ratings(awkward_dir, replay):
    job = replay(partial(DailyRatings, as_of=AS_OF))
    assert_matches_sql(job.result(), sql.build_statement("daily_ratings"), awkward_dir)


def test_label_ingest(awkward_dir, replay):
    job = replay(partial(LabelAdmission, as_of=AS_OF))
    assert_matches_sql(
        job.result(), sql.build_statement("accepted_labels"), awkward_dir
    )
    rejected = f"SELECT * EXCLUDE (accepted) FROM ({sql.build_statement('build_feedback_labels')}) WHERE NOT accepted"
    assert_matches_sql(job.quarantine_waiting(), rejected, awkward_dir)


def test_restaurant_matching(spark, awkward_dir, replay):
    views = build_views(spark, awkward_dir)
    job = replay(
        partial(
            RestaurantMatching,
            catalogue=views.placed_primary,
            place_rules=views.place_rules,
        )
    )
    assert_matches_sql(
        job.result(), sql.build_statement("deciding_matches"), awkward_dir
    )


def test_feed_quality(awkward_dir, replay):
    assert_matches_sql(
        replay(FeedQuality).result(),
        sql.build_statement("daily_menu_quality"),
        awkward_dir,
    )


def test_accepted_labels_are_removed_from_pending_table(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    job = LabelAdmission(
        LandingFolder(spark, tmp_path / "landing"), str(tmp_path / "output"), AS_OF
    )
    orphan_labels = [{"rating_id": f"never {number}"} for number in range(300)]
    batches = [
        ("labels", [{"rating_id": "1"}]),
        ("reviews", [{"rating_id": "1"}]),
        ("labels", orphan_labels),
    ]
    for batch, (feed, records) in enumerate([*batches, batches[1]]):
        write_landing_batch(tmp_path / "landing", batch, **{f"primary_{feed}": records})
        job.catch_up()
    assert rows(job.result(), "rating_id") == [("BR_1",)]
    assert VersionedTable(spark, job.output, PENDING_LABELS).unmerged().count() == len(
        orphan_labels
    )


def test_uses_rocksdb_state_store_and_fails_on_missing_checkpoint(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    landing = LandingFolder(new_session, tmp_path / "landing")
    write_landing_batch(tmp_path / "landing", 0)
    DailyRatings(landing, str(tmp_path / "output"), AS_OF).catch_up()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output" / "_progress" / "offsets" / "0").read_text()
    )

    corrupt_dir = shutil.copytree(
        tmp_path / "output",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("_progress"),
    )
    write_landing_batch(tmp_path / "landing", 1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="belongs to another stream"):
            DailyRatings(landing, str(corrupt_dir), AS_OF).catch_up()
