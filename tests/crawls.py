"""Small synthetic crawls for tests. All businesses, people and texts are fictional."""

import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedhouse import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

KNOWN_DISTRICTS = [
    ("quận 1", 2, "TP. Hồ Chí Minh"),
    ("quận 3", 7, "TP. Hồ Chí Minh"),
    ("quận tây hồ", 38, "Hà Nội"),
]
PLACE_RULES = [
    ("district_fix", "quận ba", "quận 3"),
    ("district_fix", "quận tân quý", None),
    ("foreign_city", "Singapore", None),
    ("city_alias", "HCM", "TP. HCM"),
    ("city_alias", "HN", "Hà Nội"),
    ("city_alias", "?", None),
    ("district_alias", "q. 1", "quận 1"),
    ("district_alias", "?", None),
]

_LISTING_DEFAULTS = {
    "latitude": "10.8",
    "longitude": "106.7",
    "restaurant_rating": "4.0",
    "review_count": "1",
}
_REVIEW_DEFAULTS = {
    "restaurant_id": "1",
    "user_id": "1",
    "user_name": "An",
    "rating": "4",
    "review_text": "ngon",
}
_LABEL_DEFAULTS = {"feedback_id": "1", "category": "food", "re_rating": "4"}
_FEED_DEFAULTS = {
    "primary_restaurants": {
        **_LISTING_DEFAULTS,
        "district_mapped": "quận 3",
        "city_id": "71",
        "platform_id": "0",
    },
    "secondary_restaurants": {
        **_LISTING_DEFAULTS,
        "city": "HCM",
        "district_raw": "Q.3",
        "platform_id": "1",
    },
    "primary_categories": {},
    "primary_dishes": {
        "item_name": "Phở",
        "category_id": "1",
        "category_name": "Món chính",
        "price": "30000",
    },
    "secondary_dishes": {
        "dish_name": "Phở",
        "dish_type_id": "1",
        "dish_type_name": "Món chính",
        "price": "30000",
    },
    "primary_reviews": {
        **_REVIEW_DEFAULTS,
        "platform_id": "0",
        "review_time": "18:30 25/04/2025",
    },
    "secondary_reviews": {
        **_REVIEW_DEFAULTS,
        "platform_id": "1",
        "review_time": "3/4/2025",
    },
    "primary_labels": _LABEL_DEFAULTS,
    "secondary_labels": _LABEL_DEFAULTS,
}


def write_crawl(folder: Path, **feeds: list[dict]) -> str:
    """Write all raw tables as Parquet. Omitted feeds are empty; omitted fields use default values."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in schemas.RAW_FEEDS:
        write_feed(folder / f"{feed.name}.parquet", feed, feeds.get(feed.name, []))
    for table, rows in (
        (schemas.KNOWN_DISTRICTS, KNOWN_DISTRICTS),
        (schemas.PLACE_RULES, PLACE_RULES),
    ):
        _write(
            folder / f"{table.name}.parquet",
            table,
            [dict(zip(table.columns, row)) for row in rows],
        )
    return str(folder)


def write_feed(path: Path, feed: schemas.Table, records: list[dict]) -> None:
    defaults = {**_FEED_DEFAULTS[feed.name], "fetched_at": datetime(2025, 3, 1)}
    rows = [
        {"row_no": row_no, **defaults, **record}
        for row_no, record in enumerate(records, start=1)
    ]
    _write(path, schemas.with_fetch_time(feed), rows[::-1])


def _write(path: Path, table: schemas.Table, records: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_listing(restaurant_id, name, address, **fields) -> dict:
    return {
        "restaurant_id": restaurant_id,
        "restaurant_name": name,
        "address": address,
        **fields,
    }


def make_example_feeds() -> dict[str, list[dict]]:
    """Build six listings with two matching pairs, plus dishes, reviews and labels that each exercise one rule."""
    return {
        "primary_restaurants": [
            make_listing("1", "Phở Hòa", "12 CMTT, Q. 3", restaurant_rating="4.5"),
            make_listing("2", "Bún Chả", "12 cmtt, q. 3", restaurant_rating="4.0"),
            make_listing("3", "Cơm Tấm", "9 LVD", restaurant_rating="3.5"),
        ],
        "secondary_restaurants": [
            make_listing(
                "1",
                "Cơm Tấm",
                "12 cách mạng tháng tám, quận 3",
                restaurant_rating="4.2",
            ),
            make_listing("2", "BÚN CHẢ", "5 Hàng Mành", restaurant_rating="3.8"),
            make_listing("3", "Lẩu Dê", "7 Lê Lợi", restaurant_rating="4.0"),
        ],
        "primary_categories": [
            {
                "restaurant_id": "1",
                "merchant_category_id": "7.0",
                "merchant_category_name": "NA",
            }
        ],
        "primary_dishes": [
            {"dish_id": "10.0", "restaurant_id": "1.0", "category_id": "5.0"},
            {"dish_id": "10", "restaurant_id": "2"},
            {"dish_id": "11", "restaurant_id": "abc"},
            {"dish_id": "12", "restaurant_id": "99"},
        ],
        "secondary_dishes": [
            {"dish_id": "10", "restaurant_id": "1"},
            {"dish_id": "11", "restaurant_id": "3"},
        ],
        "primary_reviews": [
            {
                "rating_id": "1",
                "user_id": "7",
                "user_name": None,
                "review_text": 'one,\r\n"two"',
            },
            {"rating_id": "2", "user_id": "7", "review_text": ""},
            {"rating_id": "3", "user_id": "8", "review_text": None},
        ],
        "secondary_reviews": [
            {"rating_id": "1", "restaurant_id": "2"},
            {"rating_id": "2", "restaurant_id": "3"},
        ],
        "primary_labels": [{"rating_id": "1"}, {"rating_id": "3"}],
        "secondary_labels": [{"rating_id": "1"}, {"rating_id": None}],
    }


def generate_dirty_feeds(seed: int = 0, size: int = 150) -> dict[str, list[dict]]:
    """Generate feeds from small pools of mostly dirty values, so nulls, ties and duplicate keys are frequent."""
    rng = random.Random(seed)

    def make_ids(count):
        return (
            [str(i) for i in range(count)]
            + ["0"] * (count // 2)
            + ["1.0", "", "x", "9007199254740993"]
        )

    names = [f"Quán {letter * 3}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    names += [
        " QUÁN AAA\xa0",
        "Quan aab",
        unicodedata.normalize("NFD", "Quán ccc"),
        "",
        " ",
        "NA",
    ]
    numbers = [
        "1",
        "2",
        "3.5",
        "4",
        "4.5",
        "5",
        "5.",
        "0",
        "-1",
        " 3",
        "1e1",
        "4,5",
        "nan",
        "inf",
    ]
    texts = ["ngon", "rất tệ", "", "NA", " ", 'a,"b"\r\nc\\', "giá rẻ 😋"]
    dishes = [f"Món {i}" for i in range(9)] + [" MÓN 1 ", ""]
    times = [
        "18:30 25/04/2025",
        "25/04/2025 18:30",
        "3 ngày trước",
        "2 tháng trước",
        "1 năm trước",
        "3/4/2025",
    ]
    times += ["31/02/2025", "2025-02-03T10:00", "13-4-2025", "NaT", "", "hôm qua"]
    listing_pools = {
        "restaurant_id": make_ids(40),
        "restaurant_name": names,
        "latitude": [
            "10.8",
            "10.8001",
            "10.8004",
            "10.81",
            "21.0",
            "0",
            "106.7",
            "10,8",
        ],
        "longitude": ["106.7", "106.7002", "105.8", "0"],
        "address": [f"{i} CMTT, Q. 3" for i in range(150)]
        + ["q.q.1", "D.CMTT", "lvd lvd", "", "\t"] * 3,
        "restaurant_rating": numbers,
        "review_count": ["0", "12", "12.0", "999+", "1e3"],
    }
    districts = ["quận 1", "quận 3", "quận tây hồ"]
    review_pools = {
        "rating_id": make_ids(200),
        "restaurant_id": make_ids(45),
        "user_id": make_ids(30),
        "user_name": texts,
    }
    review_pools |= {"rating": numbers, "review_text": texts, "review_time": times}
    aspects = ["food", "price", "Food", ""]
    label_pools = {
        "feedback_id": make_ids(50),
        "rating_id": make_ids(220),
        "category": aspects,
        "re_rating": numbers,
    }
    dish_pools = {
        "dish_id": make_ids(300),
        "restaurant_id": make_ids(45),
        "price": [*numbers, "30000", "35.000"],
    }
    pools_by_feed = {
        "primary_restaurants": {
            **listing_pools,
            "district_mapped": districts * 3 + ["quận ba", "quận tân quý", "x"],
        },
        "secondary_restaurants": {
            **listing_pools,
            "city": ["HCM", " HN", "TP. HCM", "Hà Nội"] * 4
            + ["TP. Hồ Chí Minh", "Singapore", " Singapore", "?", ""],
            "district_raw": [
                "Quận 1",
                "Q. 1",
                "Q.3",
                "7",
                "q. x",
                "H.Nhà Bè",
                "tp.tp. x",
                "quận",
                "?",
                " ",
            ],
        },
        "primary_categories": {
            "restaurant_id": make_ids(45),
            "merchant_category_id": ["7", "7.0", "8", "9", "0", "x", str(seed % 2)],
            "merchant_category_name": ["Phở", "Cơm", "Unknown", ""],
        },
        "primary_dishes": {
            **dish_pools,
            "item_name": dishes,
            "category_id": ["1", "2.0"],
        },
        "secondary_dishes": {
            **dish_pools,
            "dish_name": dishes,
            "dish_type_id": ["1", "2.0"],
        },
        "primary_reviews": review_pools,
        "secondary_reviews": review_pools,
        "primary_labels": label_pools,
        "secondary_labels": label_pools,
    }

    def generate_record(row_no, pools):
        fields = {
            name: None if rng.random() < 0.03 else rng.choice(values)
            for name, values in pools.items()
        }
        return {
            "row_no": row_no,
            "fetched_at": datetime(2025, 4, 10) + timedelta(days=rng.randrange(10)),
            **fields,
        }

    return {
        feed: [
            generate_record(row_no, pools)
            for row_no in rng.sample(
                range(-50, 5000), size * (1 if "rest" in feed else 3)
            )
        ]
        for feed, pools in pools_by_feed.items()
    }


def write_dirty_deliveries(folder: Path, count: int) -> list[str]:
    feeds = generate_dirty_feeds()
    return [
        write_crawl(folder / str(n), **{feed: feeds[feed][n::count] for feed in feeds})
        for n in range(count)
    ]
