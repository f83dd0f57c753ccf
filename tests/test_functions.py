"""Edge-case tests for column functions. The corrupt text and markup samples are synthetic."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.functions import (
    arrays,
    formatting,
    markup,
    parsing,
    series,
    shingles,
    text,
)
from tallymill.sources.tables import create_local_df


@pytest.fixture
def check(spark):
    def assert_results(function, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = create_local_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = [row[0] for row in df.select(function(F.col("value"))).collect()]
        assert results == [expected for _, expected in cases]

    return assert_results


def test_split_words_keeps_leading_and_trailing_empty_tokens(check):
    cases = {
        '"Hi, café x_1!': ["", "hi", "caf", "x_1", ""],
        "": [""],
        "!": ["", ""],
        None: None,
    }
    check(text.split_words, cases | {"İK a🚀": ["i", "k", "a", ""], "a\n": ["a", ""]})


def test_fused_words_removes_characters_before_splitting(check):
    check(
        text.fused_words,
        {"C++ U.S. 10th a-b\nc": ["C++", "US", "th", "abc"], " 1 ": [], None: None},
    )


def test_whitespace_words_splits_on_ascii_whitespace_by_default(check):
    check(text.whitespace_words, {" a\xa0b\x0bc,\x03": ["a\xa0b", "c,\x03"]})
    check(
        lambda value: text.whitespace_words(value, unicode=True),
        {"a\xa0b ": ["a", "b"]},
    )


def test_clean_text_trims_after_removing_etx_characters(check):
    check(
        text.clean_text,
        {None: "", " \x03\n": "", "\xa0a\x03b  c \x03\n": "ab  c", "a ": "a"},
    )
    check(text.collapse_whitespace, {" a\n\n\xa0b ": "a b", None: None})


def test_all_contain_keyword_matches_substrings_case_insensitively(check):
    check(
        lambda value: text.all_contain_keyword("Space", value),
        {"AEROSPACE": True, "spa": False, None: False},
    )


def test_parse_decimal_rejects_malformed_and_non_finite_values(check):
    invalid_values = [
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "-1e999",
        "1,2",
        "1.2.3",
        "",
        ".",
        "1e",
        " 1",
    ]
    check(
        parsing.parse_decimal,
        {"+.5": 0.5, "5.": 5.0, "-1E-2": -0.01} | dict.fromkeys(invalid_values),
    )
    padded_cases = {
        " 0.076 ": 0.07599999755620956,
        "1e39": None,
        "\t1": None,
        "1 2": None,
    }
    check(
        lambda value: parsing.parse_decimal(value, "float", padded=True), padded_cases
    )


def test_parse_integer_accepts_only_64_bit_integers(check):
    check(
        parsing.parse_integer,
        {"-7": -7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.0": None},
    )


def test_invalid_timestamps_parse_to_null(check):
    check(
        parsing.parse_timestamp,
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30), "2024": None},
    )
    check(
        lambda day: parsing.parse_day_first_timestamp(day, F.lit("02:30:00")),
        {
            "10/3/2024": datetime(2024, 3, 10, 2, 30),
            "29/2/2023": None,
            "1/1/24": None,
            None: None,
        },
    )
    invalid_times = dict.fromkeys(["24:00:00", "23:59:60", "9:00:00", "09:00"])
    check(
        lambda time_col: parsing.parse_day_first_timestamp(F.lit("1/1/2024"), time_col),
        invalid_times,
    )


def test_parse_long_date_falls_back_to_default(check):
    invalid_dates = [
        None,
        "",
        "2021-03-05",
        "Jan 5, 2020",
        "February 30, 2020",
        " May 1, 2020",
    ]
    cases = {"mARCH 5, 2021": date(2021, 3, 5)} | dict.fromkeys(
        invalid_dates, date(1970, 1, 1)
    )
    check(parsing.parse_long_date, cases)


def test_format_percent_rounds_half_up(check):
    cases = {625: "3.13%", 201: "1.01%", 0: "0.00%", 20_000: "100.00%"}
    check(
        lambda numerator: formatting.format_percent(numerator, F.lit(20_000)),
        cases,
        "bigint",
    )


def test_join_fields_formats_null_as_empty_field(check):
    check(
        lambda value: formatting.join_fields(",", value, F.lit(1)),
        {None: ",1", "a": "a,1"},
    )


def test_shingles(check):
    short_cases = [(["a", "b"], []), ([], []), (None, [])]
    data_type = "array<string>"
    check(
        shingles.ordered_shingles,
        [(list("cbac"), ["c b a", "b a c"]), *short_cases],
        data_type,
    )
    check(
        shingles.sorted_shingles,
        [(list("cbac"), ["a b c"]), (list("aba"), ["a a b"]), *short_cases],
        data_type,
    )
    with pytest.raises(ValueError):
        shingles.ordered_shingles(F.array(), 0)


def test_jaccard_similarity_treats_arrays_as_sets(check):
    check(
        lambda items: arrays.jaccard_similarity(items, F.lit([2, 3])),
        [([1, 1, 2], 1 / 3)],
        "array<int>",
    )
    check(
        lambda items: arrays.jaccard_similarity(items, items),
        [([], None)],
        "array<int>",
    )


def test_tally_matches_python_counter(check):
    samples = [random.Random(size).choices("abcd", k=size) for size in range(12)]
    check(
        arrays.tally,
        [(sample, sorted(Counter(sample).items())) for sample in [*samples, None]],
        "array<string>",
    )


def test_decode_utf8_drops_only_invalid_bytes(check):
    single_bytes = [
        bytes([byte])
        for byte in b"ab\x01\xff\xc3\xa9\xe2\x82\xac\xf0\x9f\x80\xed\xa0\xc0"
    ]
    rng = random.Random(1)
    contents = [
        b"".join(rng.choices([*single_bytes, "�".encode()], k=n % 9))
        for n in range(3000)
    ]
    check(
        markup.decode_utf8,
        {raw: raw.decode(errors="ignore") for raw in contents},
        "binary",
    )


def test_records_end_at_closing_tag_or_end_of_input(check):
    cases = {'<RECAP><rec a=">">x</REC>junk<REC>y': ['<rec a=">">x', "<REC>y"], "": []}
    check(lambda value: markup.split_records(value, "REC"), cases)


def test_parses_very_long_record(check):
    record = "<REC><BODY>" + "word <EM>x</EM> " * 100_000
    cases = {record: "word x " * 100_000}
    check(
        lambda value: markup.extract_element_text(
            markup.split_records(value, "REC")[0], "BODY"
        ),
        cases,
    )


def test_extract_attribute_matches_whole_names_in_opening_tag(check):
    cases = {
        '<REC ALTSPLIT="A" split="B">': "B",
        '<REC ALTSPLIT="A"><X SPLIT="B">': None,
        '<REC NOTE=" SPLIT=" SPLIT="">': "",
    }
    check(lambda record: markup.extract_attribute(record, "SPLIT"), cases)


def test_extract_element_text_decodes_entities_once(check):
    cases = {
        "<title>A &amp;lt; &lt;b> <EM>B</EM>&#2;</TITLE><TITLE>C</TITLE>": "A &lt; <b> B&#2;",
        "<TITLE>open<BODY>end": "openend",
        "<BODY>x</BODY>": "",
    }
    check(lambda record: markup.extract_element_text(record, "TITLE"), cases)


def test_slots_must_be_contiguous_and_divide_evenly_into_buckets(spark):
    assert series.get_slot_columns(["id", "TS2", "TS1"]) == ["TS1", "TS2"]
    with pytest.raises(ValueError):
        series.get_slot_columns(["ts1", "ts3"])
    with pytest.raises(ValueError):
        series.bucket_means(["ts1", "ts2", "ts3", "ts4"], 3)
