"""Tests for cleaning against a row-by-row reference. The malformed fields are synthetic."""

import sys
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.functions.text import WHITE_SPACE, caseless, strip, words
from caretally.model import EXTRACT, RAW_FIELDS
from caretally.operators import cleaning
from tests import by_hand
from tests.awkward import EDGE_CASE_VALUES
from tests.builders import make_extract_row, make_df, make_record, settings

NOISE = st.text(WHITE_SPACE + "\x00+-._0123456789aé~!\x7f\N{HOSPITAL}", max_size=4)


def with_noise(value: str):
    return st.one_of(
        st.just(value), NOISE, st.tuples(NOISE, st.just(value), NOISE).map("".join)
    )


NOISY_RECORDS = st.fixed_dictionaries(
    {name: with_noise(make_record()[name]) for name in RAW_FIELDS}
)


def assert_cleaning_matches_reference(spark, records):
    rows = [make_extract_row(1, line, **fields) for line, fields in enumerate(records)]
    expected = [by_hand.clean(row) for row in rows]
    extract_df = make_df(spark, EXTRACT, rows)
    assert [
        row.asDict()
        for row in cleaning.unsound_rows(extract_df).orderBy("linha").collect()
    ] == [
        {**raw, "defects": row["defects"]}
        for raw, row in zip(rows, expected)
        if row["defects"]
    ]
    parsed_df = cleaning.parse_valid_rows(extract_df)
    parseable_rows = [
        row for row in expected if row["cnes_codigo"] and row["quantidade"] is not None
    ]
    assert [row.asDict() for row in parsed_df.orderBy("linha").collect()] == [
        {column: row[column] for column in parsed_df.columns}
        for row in parseable_rows
        if -(2**31) <= row["quantidade"] < 2**31
    ]


def test_white_space_matches_python_isspace():
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))


def test_strip_handles_all_whitespace_characters(spark):
    texts = [
        f"{prefix}{content}{suffix}"
        for prefix in ["", *WHITE_SPACE]
        for content in ("", "a", "à b…")
        for suffix in ["", *WHITE_SPACE]
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [value for (value,) in df.select(strip(F.col("text"))).collect()] == [
        text.strip() for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_single_field_edge_cases_match_reference(spark, ansi):
    records = [
        make_record(**{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cleaning_matches_reference(spark, [make_record(), *records])


def test_single_character_mutations_of_parsed_fields_match_reference(spark):
    characters = [
        "",
        *"\x00\t\n\x1f !+-./0129:AFaef~\x7f\x85\xa0é\N{FULLWIDTH DIGIT ONE}",
    ]
    parsed_fields = (
        "ano_mes",
        "estabelecimento_cnes",
        "quantidade",
        "cod_carater_atendimento",
    )
    records = [
        make_record(
            **{
                name: valid_value[:index]
                + character
                + valid_value[index + num_replaced :]
            }
        )
        for name, valid_value in make_record().items()
        if name in parsed_fields
        for index, character, num_replaced in product(
            range(len(valid_value) + 1), characters, (0, 1)
        )
    ]
    assert_cleaning_matches_reference(spark, records)


@search_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(NOISY_RECORDS, min_size=10, max_size=20))
def test_noisy_rows_match_reference(spark, records):
    assert_cleaning_matches_reference(spark, records)


def test_every_row_is_either_valid_or_invalid(spark):
    records = [
        make_record(**{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    extract_df = make_df(
        spark,
        EXTRACT,
        [make_extract_row(1, line, **fields) for line, fields in enumerate(records)],
    )
    valid_df, invalid_df = (
        filter_rows(extract_df).select("linha")
        for filter_rows in (cleaning.sound_rows, cleaning.unsound_rows)
    )
    assert sorted(row.linha for row in valid_df.union(invalid_df).collect()) == list(
        range(len(records))
    )


def test_comparison_keys(spark):
    texts = ["ÁGUA  ", " Água", "água\t", "ΟΔΟΣ", "İ", "Sul, Água-SUL nº 4"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    keys = df.select(caseless(F.col("text")), words(F.col("text"))).collect()
    assert [key for key, _ in keys] == [text.rstrip(" ").lower() for text in texts]
    assert keys[-1][1] == ["4", "agua", "nº", "sul"]
