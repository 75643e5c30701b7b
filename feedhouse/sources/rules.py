"""Load the district lookup and place name normalization rules from stored tables or built-in defaults."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from feedhouse import schemas
from feedhouse.platforms import HANOI, HO_CHI_MINH_CITY, HO_CHI_MINH_CITY_IN_FULL
from feedhouse.schemas import Table
from feedhouse.sources.folders import TableSource

log = logging.getLogger(__name__)

# Known districts by city, with the ids used in the cleaned feeds.
DISTRICT_IDS = {
    HO_CHI_MINH_CITY_IN_FULL: {
        "quận 1": 2,
        "quận 10": 3,
        "quận 11": 4,
        "quận 12": 5,
        "quận 2": 6,
        "quận 3": 7,
        "quận 4": 8,
        "quận 5": 9,
        "quận 6": 10,
        "quận 7": 11,
        "quận 8": 12,
        "quận 9": 13,
        "huyện bình chánh": 15,
        "quận bình thạnh": 16,
        "quận bình tân": 17,
        "quận gò vấp": 22,
        "huyện hóc môn": 28,
        "huyện nhà bè": 31,
        "quận phú nhuận": 32,
        "quận tân bình": 35,
        "quận tân phú": 36,
        "thành phố thủ đức": 41,
    },
    HANOI: {
        "huyện thạch thất": 1,
        "quận ba đình": 14,
        "quận bắc từ liêm": 18,
        "quận cầu giấy": 19,
        "huyện gia lâm": 21,
        "quận hai bà trưng": 23,
        "huyện hoài đức": 24,
        "quận hoàn kiếm": 25,
        "quận hoàng mai": 26,
        "quận hà đông": 27,
        "quận long biên": 29,
        "quận nam từ liêm": 30,
        "huyện thanh trì": 33,
        "quận thanh xuân": 34,
        "quận tây hồ": 38,
        "quận đống đa": 40,
    },
}

# Corrections for the primary platform's district names. None marks an invalid district, whose listings are dropped.
DISTRICT_FIXES = {
    "quận bình chánh": "huyện bình chánh",
    "quận hóc môn": "huyện hóc môn",
    "quận nhà bè": "huyện nhà bè",
    "quận hoài đức": "huyện hoài đức",
    "quận gia lâm": "huyện gia lâm",
    "quận thanh trì": "huyện thanh trì",
    "quận từ liêm": "quận nam từ liêm",
    "quận tân quý": None,
    "quận dương nội": None,
    "Quận Hà Nội": None,
}

# Locations outside Vietnam that the secondary platform covers.
FOREIGN_CITIES = (
    "Bali",
    "Bangkok",
    "California",
    "Chon Buri",
    "Hong Kong City",
    "Jakarta",
    "Kampot",
    "Kuala Lumpur",
    "Manila",
    "New South Wales",
    "New York",
    "Phnom Penh",
    "Preah Sihanouk",
    "Selangor",
    "Siem Reap",
    "Singapore",
    "Victoria",
    "Western Australia",
    "Yangon",
)

# Aliases that the secondary platform uses for the served cities.
CITY_SPELLINGS = {
    HO_CHI_MINH_CITY: ("TP. HCM", "Hồ Chí Minh", "HCM", "TP.HCM", "Tp. Hồ Chí Minh"),
    HANOI: ("Hà Nội", "HN", "Ha Noi"),
}

# District aliases that cannot be derived by abbreviating the prefix of a known name.
IRREGULAR_DISTRICT_SPELLINGS = {
    "thành phố thủ đức": ("thủ đức", "tp. thủ đức"),
    "huyện củ chi": ("huyện củ chi", "h. củ chi"),
}


def read_rules(source: TableSource, table: Table) -> DataFrame:
    """Read `known_districts` or `place_rules` from `source`, falling back to the built-in table if it is missing."""
    if source.has(table):
        return source.read(table)
    log.warning("%s holds no %s; using the built-in table.", source, table.name)
    rows = {
        schemas.KNOWN_DISTRICTS: _iter_known_districts,
        schemas.PLACE_RULES: _place_rules,
    }[table]()
    return source.spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows])
    )


def _iter_known_districts() -> Iterator[tuple]:
    return (
        (name, district_id, city)
        for city, ids in DISTRICT_IDS.items()
        for name, district_id in ids.items()
    )


def _place_rules() -> Iterator[tuple]:
    districts = {
        name: _generate_regular_spellings(name)
        for name, _, _ in _iter_known_districts()
    } | IRREGULAR_DISTRICT_SPELLINGS
    yield from (
        ("district_fix", raw_name, corrected_name)
        for raw_name, corrected_name in DISTRICT_FIXES.items()
    )
    yield from (("foreign_city", city, None) for city in FOREIGN_CITIES)
    for rule_type, places in (
        ("city_alias", CITY_SPELLINGS),
        ("district_alias", districts),
    ):
        yield from (
            (rule_type, alias, name)
            for name, aliases in places.items()
            for alias in aliases
        )


def _generate_regular_spellings(district: str) -> list[str]:
    """Return the full and abbreviated names, e.g. 'quận 1', 'q. 1' and (numbered districts only) 'q.1'."""
    prefix, name = district.split(" ", 1)
    aliases = [district, f"{prefix[0]}. {name}"]
    return [*aliases, f"{prefix[0]}.{name}"] if name.isdigit() else aliases
