"""Definitions of the two source platforms and the cities that the warehouse serves."""

from __future__ import annotations

from dataclasses import dataclass

from feedhouse import schemas
from feedhouse.schemas import Table


@dataclass(frozen=True)
class Platform:
    """A source platform and its feeds. Raw ids collide across platforms, so each has its own id prefixes."""

    name: str
    feed_code: str
    warehouse_id: int
    prefix: str
    review_prefix: str
    user_prefix: str
    restaurants: Table
    dishes: Table
    reviews: Table
    labels: Table


# When both platforms list a restaurant, the primary platform's id is the canonical id.
PRIMARY = Platform(
    name="primary",
    feed_code="0",
    warehouse_id=1,
    prefix="B_",
    review_prefix="BR_",
    user_prefix="BU_",
    restaurants=schemas.PRIMARY_RESTAURANTS,
    dishes=schemas.PRIMARY_DISHES,
    reviews=schemas.PRIMARY_REVIEWS,
    labels=schemas.PRIMARY_LABELS,
)
SECONDARY = Platform(
    name="secondary",
    feed_code="1",
    warehouse_id=2,
    prefix="F_",
    review_prefix="FR_",
    user_prefix="FU_",
    restaurants=schemas.SECONDARY_RESTAURANTS,
    dishes=schemas.SECONDARY_DISHES,
    reviews=schemas.SECONDARY_REVIEWS,
    labels=schemas.SECONDARY_LABELS,
)
PLATFORMS = (PRIMARY, SECONDARY)

# The served cities with their warehouse ids, and the placeholder for an unknown place or food type.
HO_CHI_MINH_CITY = "TP. HCM"
HANOI = "Hà Nội"
SERVED_CITIES = {HO_CHI_MINH_CITY: 1, HANOI: 2}
UNKNOWN = "Unknown"

# The spelling used in the district lookup table, and therefore in the cleaned primary feed.
HO_CHI_MINH_CITY_IN_FULL = "TP. Hồ Chí Minh"
