"""Match newly crawled secondary listings against the primary catalogue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from feedhouse import schemas
from feedhouse.plans import cleaning, matching
from feedhouse.platforms import PRIMARY, SECONDARY
from feedhouse.sources.scratch import materialize
from feedhouse.sources.versioned import VersionedTable
from feedhouse.streaming.base import LandingFolder, StreamingJob

# `row_no` identifies the secondary record that produced the match.
LIVE_MAPPING = replace(
    schemas.RESTAURANT_MAPPING, ddl=f"{schemas.RESTAURANT_MAPPING.ddl}, row_no bigint"
)


class RestaurantMatching(StreamingJob):
    """Maintains the restaurant mapping. A recrawled listing can upgrade its match, but never becomes unmatched."""

    def __init__(
        self,
        landing: LandingFolder,
        output: str,
        catalogue: DataFrame,
        place_rules: DataFrame,
    ):
        """Precompute the match keys for `catalogue`, which holds the cleaned primary listings."""
        super().__init__(landing, output)
        self._place_rules = place_rules
        match_keys = matching.match_keys(matching.served_listings({PRIMARY: catalogue}))
        self._targets = materialize(matching.match_targets(match_keys))
        self._mapping = VersionedTable(
            self.spark, output, LIVE_MAPPING, matching.best_matches
        )

    def result(self) -> DataFrame:
        return self._mapping.read()

    def _stream(self) -> DataFrame:
        listings = cleaning.standardize_secondary_restaurants(
            self.landing.stream(SECONDARY.restaurants), self._place_rules
        )
        return matching.match_keys(matching.served_listings({SECONDARY: listings}))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._mapping.upsert(
            matching.candidate_matches(batch_df, self._targets), batch_id
        )
