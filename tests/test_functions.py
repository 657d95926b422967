"""Test column expressions against literal cases and Python's own string handling."""

import csv
import io
import math
import random
import sys

from pyspark.sql import functions as F

from filmlake.functions.csv_text import header_names, split_raw_fields, unquoted
from filmlake.functions.films import mean_genre_score, build_genre_summary
from filmlake.functions.numbers import parse_number, to_bigint, to_int, whole_bigint
from filmlake.functions.text import (
    WHITE_SPACE,
    folded_words,
    match_key,
    normalized_title,
    trigrams,
    trimmed,
)
from filmlake.schemas import GENRE_TYPE


def assert_expression_results(spark, expression, cases, data_type="string"):
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    df = spark.createDataFrame([(value,) for value, _ in cases], f"x {data_type}")
    actual = [row[0] for row in df.select(expression(F.col("x"))).collect()]
    assert actual == [expected for _, expected in cases]


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_trimming(spark):
    cases = {
        f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb",
        WHITE_SPACE: None,
        "": None,
        "à…": "à…",
    }
    assert_expression_results(spark, trimmed, cases)


def test_title_normalization(spark):
    cases = {
        "Dusk-Ferry": "duskferry",
        "Café": "caf",
        "R&B": "randb",
        " a - b\n\x1fc ": "a b c",
        "七人の侍": "",
        None: "",
    }
    assert_expression_results(spark, normalized_title, cases)


def test_unicode_lowercasing_matches_python(spark):
    letters = [
        chr(code_point)
        for code_point in range(0x80, 0x20000)
        if chr(code_point).lower() != chr(code_point)
    ]
    expected = "".join(char for char in "".join(letters).lower() if char.isascii())
    assert_expression_results(spark, normalized_title, {"".join(letters): expected})


def test_match_key_requires_title_and_year(spark):
    cases = {
        ("Blue Hour", 1999.9): "blue hour_1999",
        ("&", -0.5): "and_0",
        ("???", 1999.0): None,
        ("X", math.nan): None,
        ("X", 3e9): None,
        (None, 1999.0): None,
    }
    data_type = "struct<title string, year double>"
    assert_expression_results(
        spark, lambda x: match_key(x.title, x.year), cases, data_type
    )


def test_number_parsing(spark):
    valid_cases = {".5": 0.5, "5.": 5.0, "+2E3": 2000.0, "-0.7": -0.7, "1e-999": 0.0}
    invalid_cases = dict.fromkeys(
        ["inf", "NaN", "0,62", "3d", "1_0", "0x1", ".", "1e", "1e999", "٣", "1\n"]
    )
    assert_expression_results(spark, parse_number, valid_cases | invalid_cases)


def test_integer_casts_truncate_and_return_null_on_overflow(spark):
    cases = {
        1999.9: 1999,
        -0.7: 0,
        2**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        math.inf: None,
    }
    assert_expression_results(spark, to_int, cases, "double")
    assert_expression_results(
        spark,
        to_bigint,
        {2.0**63: None, -(2.0**63): -(2**63), math.nan: None},
        "double",
    )
    assert_expression_results(
        spark, whole_bigint, {7.0: 7, 7.5: None, 1e19: None}, "double"
    )


def test_genre_summary(spark):
    cases = [
        ([], (None, "neutral")),
        ([None], (None, "neutral")),
        ([1, -1], (0.0, "neutral")),
        ([1, 0, 0], (0.3333, "emotionally_positive")),
        ([-1, None], (-1.0, "fear_based")),
        ([1] + [0] * 31, (0.0312, "emotionally_positive")),
        ([1] + [0] * 30_000, (0.0, "emotionally_positive")),
    ]
    genre_cases = [
        ([("Drama", score) for score in scores], summary) for scores, summary in cases
    ]
    assert_expression_results(
        spark,
        lambda x: build_genre_summary(mean_genre_score(x)),
        genre_cases,
        f"array<{GENRE_TYPE}>",
    )


def split_record(text):
    return F.transform(split_raw_fields(text), unquoted)


def test_csv_writer_records_round_trip(spark):
    rng = random.Random(0)
    cases = []
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\r\n\\é', k=rng.randrange(5))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        cases.append((buffer.getvalue().removesuffix("\r\n"), fields))
    assert_expression_results(spark, split_record, cases)


def test_malformed_and_very_long_records(spark):
    # The malformed records are synthetic test data.
    malformed_cases = dict.fromkeys(
        ["", 'a"b', '"a"b', ' "a"', '"a', 'a,"b""', "a\nb", "a\n"]
    )
    long_cases = {
        '"' + '""x' * 100_000 + '"': ['"x' * 100_000],
        '"",' * 50_000: [""] * 50_001,
    }
    assert_expression_results(spark, split_record, malformed_cases | long_cases)


def test_header_names(spark):
    assert_expression_results(
        spark, header_names, {' Id ,"NAME", ': ["id", "name", None], '"id': None}
    )


def test_accent_folding_and_trigrams(spark):
    cases = {"Cérümøá & Co., Ltd.": "cerumoa and co ltd", "Φυη-A": "φυη a"}
    assert_expression_results(spark, folded_words, cases)
    assert_expression_results(
        spark, trigrams, {"ab ab a": ["ab ", "b a", " ab"], "ab": []}
    )
