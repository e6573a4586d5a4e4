"""Test column expressions on edge-case values."""

import sys

from pyspark.sql import functions as F

from evenkeel.functions import keys, paths, skew, text


def assert_maps(frame, column_fn, expected, data_type="string"):
    df = frame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_hash_code_depends_on_data_type(frame):
    assert_maps(
        frame,
        keys.hash_code,
        {None: 42, "": 142593372, "MISSING": 1218343266, "a": 1485273170},
    )
    assert_maps(frame, keys.hash_code, {1: 559580957, None: 42}, "int")
    assert_maps(frame, keys.hash_code, {1: 1712319331}, "bigint")


def test_hash_code_does_not_overflow_on_min_int_hash(frame):
    assert_maps(frame, F.hash, {-1206686999: -(2**31)}, "int")
    assert_maps(frame, keys.hash_code, {-1206686999: 2**31}, "int")


def test_key_text_maps_null_to_sentinel_for_any_type(frame):
    assert_maps(frame, keys.key_text, {None: "MISSING", -7: "-7"}, "bigint")
    assert_maps(frame, keys.key_text, {None: "MISSING", "": "", " a ": " a "})


def test_composite_key_preserves_position_of_empty_and_null_values(frame):
    df = frame([("X", "", None)], "a string, `b.c` string, `d``e` int")
    assert df.select(keys.composite_key(["a", "b.c", "d`e"])).first()[0] == "X__MISSING"


def test_sql_literal_round_trips_special_characters(spark):
    value = "it's a \\ and a \\' and a\nline"
    assert spark.sql(f"SELECT {keys.to_sql_literal(value)}").first()[0] == value


def test_partition_values_are_decoded_once(frame):
    expected = {
        "d=a+b%3Ac": "a+b:c",
        "d=%253A": "%3A",
        "d=c d%2fe": "c d/e",
        "d=100%": "100%",
        "d=%C3%A9": "%C3%A9",
        "d=x=y": "x=y",
        "d=": "",
        "d=__HIVE_DEFAULT_PARTITION__": None,
        "tmp": None,
    }
    assert_maps(frame, paths.level_value, expected)


def test_path_filter_includes_every_partition_level(frame):
    expected = {
        "yr=2025/mon=9": "yr = '2025' AND mon = '9'",
        "d=a%3Ab/tmp": "d = 'a%3Ab' AND tmp = ''",
    }
    assert_maps(frame, paths.path_filter, expected)


def test_whitespace_constant_matches_unicode_whitespace():
    # str.isspace() also treats the four ASCII separator control characters as whitespace.
    whitespace = {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(text.WHITE_SPACE) == whitespace


def test_clean_cell_trims_only_surrounding_whitespace(frame):
    assert_maps(
        frame,
        text.clean_cell,
        {"\xa0a \t b\r\n": "a \t b", " 　": None, "": None, None: None},
    )


def test_parse_number_accepts_only_plain_numbers(frame):
    invalid_values = [
        "",
        ".",
        "1,299.00",
        "40d",
        "0x10",
        "NaN",
        "inf",
        "1e999",
        "1\n",
        None,
    ]
    assert_maps(
        frame,
        text.parse_number,
        {" .5": 0.5, "5.": 5.0, "-1E3": -1000.0} | dict.fromkeys(invalid_values),
    )


def test_quartile_skewness_and_skew_flag(frame):
    expected = {
        (0, 2, 4, 9): (0.0, False),
        (0, 1, 4, 9): (0.5, False),
        (0, 7, 8, 9): (-0.75, True),
        (1, 1, 1, 1): (None, False),
        (1, 1, 1, 5): (None, True),
        (None, None, None, None): (None, False),
    }
    df = frame(list(expected), "p25 long, p50 long, p75 long, max long")
    result_df = df.select("*", skew.quartile_skewness(), skew.is_skewed())
    assert {row[:4]: row[4:] for row in result_df.collect()} == expected
