"""Read access to a warehouse published by `jobs.run`."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from feedhouse import schemas
from feedhouse.plans import analysis
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableFolder


class StoredWarehouse:
    """Warehouse tables pinned to the release current at construction. Each table is validated on first access."""

    def __init__(self, folder: TableFolder):
        self.folder = folder.released()

    @cached_property
    def restaurants(self) -> DataFrame:
        """Restaurants enriched with their city, district and food type names."""
        enriched = self._read(schemas.FINAL_RESTAURANT)
        for dimension in (schemas.CITY, schemas.DISTRICT, schemas.FINAL_FOOD_TYPE):
            enriched = analysis.with_name(
                enriched, self._read(dimension), dimension.name
            )
        return enriched

    @cached_property
    def dishes(self) -> DataFrame:
        return self._read(schemas.FINAL_DISH)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._read(schemas.FINAL_REVIEW)

    @cached_property
    def labels(self) -> DataFrame:
        return self._read(schemas.FEEDBACK_LABEL)

    @cached_property
    def platform_ratings(self) -> DataFrame:
        return self._read(schemas.PLATFORM_RATING)

    @cached_property
    def mapping(self) -> DataFrame:
        return self._read(schemas.RESTAURANT_MAPPING)

    def _read(self, table: Table) -> DataFrame:
        self.folder.require(table)
        return self.folder.read(table)
