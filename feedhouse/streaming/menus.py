"""Monitor the data quality of incoming menu feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedhouse.plans import validation
from feedhouse.platforms import PLATFORMS
from feedhouse.schemas import Table, with_fetch_time
from feedhouse.sources.versioned import VersionedTable
from feedhouse.streaming.base import LandingFolder, StreamingJob

FEED_QUALITY = Table(
    "feed_quality",
    "feed string, fetch_date date, records bigint, bad_restaurant_ids bigint, float_dish_ids bigint, "
    "bad_prices bigint, missing_names bigint",
)


class FeedQuality(StreamingJob):
    """Counts malformed ids, unparseable prices and missing names per feed and day. State grows by two rows a day."""

    output_mode = "complete"

    def __init__(self, landing: LandingFolder, output: str):
        super().__init__(landing, output)
        self._days = VersionedTable(self.spark, output, FEED_QUALITY)

    def result(self) -> DataFrame:
        return self._days.read()

    def _stream(self) -> DataFrame:
        dishes = {
            platform: self.landing.stream(with_fetch_time(platform.dishes))
            for platform in PLATFORMS
        }
        return validation.daily_menu_quality(dishes)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.replace(batch_df, batch_id)
