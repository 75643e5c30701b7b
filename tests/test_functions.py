"""Test column expressions against handwritten cases and Python references. The malformed strings are synthetic."""

import random
import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedhouse.functions import dates, geo, ids, numbers, places, text
from tests.compare import table

AS_OF = datetime(2025, 5, 1, 0, 10)


@pytest.fixture
def apply(spark):
    def evaluate(function, inputs) -> dict:
        df = table(spark, "text string", [(value,) for value in inputs])
        return dict(df.select("text", function(F.col("text"))).collect())

    return evaluate


def generate_random_texts(tokens, count, max_tokens):
    rng = random.Random(0)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


def test_to_number(apply):
    cases = {
        "4.5": 4.5,
        "\xa04.5\n": 4.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1e3": 1000.0,
        "35.000": 35.0,
        "1e-999": 0.0,
    }
    cases |= dict.fromkeys(
        [
            "1,000",
            "100+",
            "1d",
            "0x1p3",
            ".",
            "",
            "nan",
            "inf",
            "1e999",
            "9" * 400,
            "٣",
            None,
        ]
    )
    assert apply(numbers.to_number, cases) == cases


def test_to_whole_number_preserves_precision(apply):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        "9007199254740993.0": 9007199254740993,
        "0." + "9" * 60: 0,
        "0" * 60 + "12": 12,
        "1" + "0" * 60 + "e-59": 10,
        "0e" + "9" * 400: 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808E18": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "12a": None,
    }
    assert apply(numbers.to_whole_number, cases) == cases


def test_number_parsing_matches_python_float_and_decimal(apply):
    texts = generate_random_texts([*"0015799..e-+ ", "123456789"], 6000, 7)
    numeric = {
        t: t.strip()
        for t in texts
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d{1,4})? *", t)
    }
    finite = {
        t: value for t, value in numeric.items() if abs(float(value)) < float("inf")
    }
    ints = {t: int(Decimal(value)) for t, value in finite.items()}
    assert len(finite) > 500
    assert apply(numbers.to_number, numeric) == {
        t: float(t) if t in finite else None for t in numeric
    }
    assert apply(numbers.to_whole_number, finite) == {
        t: n if -(2**63) <= n < 2**63 else None for t, n in ints.items()
    }


def test_primary_review_times(apply):
    cases = {
        "18:30 25/04/2025": "25/04/2025",
        "25/04/2025 18:30": "18:30",
        "18:30  25/04/2025": None,
        "18:30-25/04/2025": None,
        "10 phút trước": "01/05/2025",
        "11 phút trước": "30/04/2025",
        "2 giờ trước": "30/04/2025",
        "khoảng 3 ngày trước": "28/04/2025",
        "2 tuần trước": "17/04/2025",
        "2 tháng trước": "02/03/2025",
        "2 tháng trước, 5 phút trước": "01/05/2025",
        "374494 ngày trước": "01/01/1000",
        "374495 ngày trước": None,
        "9" * 400 + " ngày trước": None,
        "vài phút trước": None,
        "1 năm trước": None,
        "2025-04-03T08:00": "03/04/2025",
        "03/04/2025": "04/03/2025",
        None: None,
    }
    assert apply(lambda time: dates.resolve_relative_date(time, AS_OF), cases) == cases


def test_secondary_review_times(apply):
    cases = {
        unchanged: unchanged
        for unchanged in (
            "3/4/2025",
            "31/02/2025",
            "hôm qua",
            "2025-02-30",
            "0999-1-1",
            " ",
        )
    }
    cases |= {
        "2025/04/03": "03/04/2025",
        "3/4/2025 10:00": "04/03/2025",
        "13/4/2025\n": "13/04/2025",
    }
    cases |= {"NaT": None, "": None, None: None}
    assert apply(dates.normalize_date, cases) == cases


def test_general_date_matches_strptime_reference(apply):
    def parse_with_strptime(value):
        date_part = re.split("[ T]", value.strip())[0]
        for date_format in (
            "%Y-%m-%d",
            "%Y/%m/%d",
            "%m/%d/%Y",
            "%d/%m/%Y",
            "%m-%d-%Y",
            "%d-%m-%Y",
        ):
            try:
                parsed = datetime.strptime(date_part, date_format).date()
            except ValueError:
                continue
            return parsed if parsed.year >= 1000 else None
        return None

    parts = ["0", "2", "02", "12", "13", "29", "31", "002", "0999", "1500", "2024"]
    texts = [
        f"{prefix}{first}{separators[0]}{second}{separators[1]}{third}{suffix}"
        for first in parts
        for second in parts
        for third in parts
        for separators, prefix, suffix in (
            ("--", "", ""),
            ("//", "\t", " x\ny"),
            ("-/", "", ""),
            ("--", "", "\t1"),
        )
    ]
    assert apply(dates.general_date, texts) == {
        value: parse_with_strptime(value) for value in texts
    }


def test_date_parsing_ignores_session_time_zone(apply, settings):
    # Samoa skipped 2011-12-30, so the date does not exist in this time zone.
    settings({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert apply(dates.normalize_date, ["2011-12-30"]) == {"2011-12-30": "30/12/2011"}
    cases = {"30/12/2011": date(2011, 12, 30), " 1/1/2011": None}
    assert apply(dates.day_first_date, cases) == cases


def test_normalize_address(apply):
    cases = {
        " 12\xa0 CMTT, P. 5, Q. 3": "12 cách mạng tháng tám, phường 5, quận 3",
        "Q.1": "quận1",
        "D.CMTT": "đườngcmtt",
        "TP. HCM, Ấp. 3": "tp. hcm, ấp. 3",
        "LVT/LVD": "lê văn thiêm/lê văn duyệt",
        " \t": "",
        None: None,
    }
    assert apply(places.normalize_address, cases) == cases


def test_abbreviations_respect_unicode_word_boundaries(apply):
    def expand(address):
        address = " ".join(address.lower().split())
        for abbr, expansion in places.ADDRESS_ABBREVIATIONS.items():
            address = re.sub(
                rf"(?<!\w){re.escape(abbr)}" + ("" if "." in abbr else r"(?!\w)"),
                expansion,
                address,
            )
        return address

    texts = generate_random_texts(
        ["q.", "P.", "d.", "cmtt", "LVD", " ", ",", "ấ", "\u0301", "²", "_", "𝐏", "😋"],
        3000,
        5,
    )
    assert apply(places.normalize_address, texts) == {
        address: expand(address) for address in texts
    }


def test_expand_district_title(spark):
    cases = {
        ("q.gò vấp", "TP. HCM"): "quận gò vấp",
        ("q. hải châu", "Đà Nẵng"): "q. hải châu",
        ("h.đông anh", "Hà Nội"): "huyện đông anh",
        ("tp.huế tp.", None): "thành phố huế",
        ("quận", None): "quận ",
        ("7", "TP. HCM"): "quận 7",
        ("7", "Hà Nội"): "7",
        ("7", None): "7",
    }
    expanded = table(spark, "district string, city string", cases).select(
        F.struct("district", "city"),
        places.expand_district_title("district", city="city"),
    )
    assert dict(expanded.collect()) == cases


def test_normalize_name_preserves_inner_whitespace_and_accents(apply):
    cases = {
        "\u3000Phở  Hòa\xa0\n": "phở  hòa",
        "\u200bA": "\u200ba",
        " ": "",
        None: None,
    }
    assert apply(text.normalize_name, cases) == cases


def test_case_and_accent_folding(apply):
    cases = {
        " Phở \xa0ĐÀ": "pho da",
        unicodedata.normalize("NFD", "Phở"): "pho",
        "\u0301 ": "",
        "½ø": "½ø",
        None: None,
    }
    assert apply(text.fold, cases) == cases


def test_bigrams_do_not_cross_punctuation(apply):
    cases = {
        "Không ngon. Ngon quá đi": [
            "không",
            "ngon",
            "quá",
            "đi",
            "không ngon",
            "ngon quá",
            "quá đi",
        ],
        "?": [],
    }
    assert apply(text.words_and_pairs, cases) == cases


def test_drop_float_suffix_and_composite_key(apply):
    cases = {"B_12.0": "B_12", "B_12.0.0": "B_12.0"} | {
        value: value for value in ("B_120", "B_12.00", "1.0\n", None)
    }
    assert apply(ids.drop_float_suffix, cases) == cases
    keys = apply(
        lambda raw: ids.composite_key(F.lit("0"), ids.add_prefix("B_", raw)),
        ["7", None],
    )
    assert keys == {"7": "0_B_7", None: None}


def test_haversine_distance(spark):
    endpoints = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (None, 1.0, 2.0, 3.0),
    ]
    points = table(spark, "a double, b double, c double, d double", endpoints)
    distances_m = dict(
        points.select("b", geo.haversine_m(*map(F.col, "abcd"))).collect()
    )
    assert distances_m == {
        179.5: pytest.approx(111_194.93),
        20.0: pytest.approx(20_015_086.8),
        1.0: None,
    }
