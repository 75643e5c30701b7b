"""Current dish prices, updated incrementally as menus are refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.ids import drop_float_suffix, add_prefix
from feedhouse.functions.numbers import to_number
from feedhouse.plans.merging import PerPlatform, union_feeds
from feedhouse.schemas import Table
from feedhouse.sources.versioned import VersionedTable

MENU_PRICES = Table(
    "menu_prices",
    "dish_id string, price double, last_seen timestamp_ntz, last_row_no bigint, "
    "first_price double, first_seen timestamp_ntz, first_row_no bigint",
    "dish_id",
)


class MenuPrices:
    """Each dish's first and latest price by fetch time, independent of batch arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, MENU_PRICES, _aggregate_first_and_last_prices
        )

    def merge(self, dishes: PerPlatform) -> None:
        """Idempotently merge a batch of raw dishes with their `fetched_at` timestamps."""
        fetches = union_feeds(
            dishes,
            dish_id=lambda platform: drop_float_suffix(
                add_prefix(platform.prefix, "dish_id")
            ),
        )
        valid_prices = fetches.withColumn("price", to_number("price")).dropna(
            subset=["dish_id", "price"]
        )
        fetch_columns = ["price", "fetched_at", "row_no"]
        self._table.upsert(
            valid_prices.select("dish_id", *fetch_columns, *fetch_columns).toDF(
                *MENU_PRICES.columns
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("last_row_no", "first_row_no")


def _aggregate_first_and_last_prices(rows: DataFrame) -> DataFrame:
    first_and_last = rows.groupBy("dish_id").agg(
        F.max(F.struct("last_seen", "last_row_no", "price")).alias("last"),
        F.min(F.struct("first_seen", "first_row_no", "first_price")).alias("first"),
    )
    return first_and_last.select("dish_id", "last.*", "first.*")
