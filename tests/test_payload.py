from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.functions.dates import SchoolYear
from rollbook.functions.descriptors import code_of, extract_namespace
from rollbook.functions.naming import to_table_name, target_table
from rollbook.functions.payload import (
    Field,
    is_json_object,
    project_payload,
    with_parsed_json,
)
from tests.support.inputs import create_df


def read(spark, field, documents):
    raw_df = create_df(spark, "v string", [(text,) for text in documents])
    return {
        row.v: row.asDict(True)[field.name]
        for row in project_payload(raw_df, [field]).collect()
    }


@pytest.mark.parametrize(
    ("value_type", "cases"),
    [
        ("string", {'" 007 "': " 007 ", '""': "", r'"é"': "é", "7": None, "[1]": None}),
        (
            "bigint",
            {
                "9900000001": 9900000001,
                '"-4"': -4,
                '" 4"': None,
                "1.5": None,
                "true": None,
            },
        ),
        ("int", {"7": 7, "9900000001": None, '"n/a"': None, r'"7\n"': None}),
        ("decimal", {"0.25": Decimal("0.25"), '"3"': Decimal(3), "0.125": None}),
        ("double", {'"1.125"': 1.125, '"NaN"': None, '"1e3"': None, '"2d"': None}),
        (
            "date",
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2023-02-29"': None,
                '"2024-1-5"': None,
            },
        ),
        ("boolean", {"true": True, "false": False, '"true"': None, "1": None}),
    ],
)
def test_type_mismatch_parses_as_null(spark, value_type, cases):
    expected = {
        f'{{"x": {json_literal}}}': value for json_literal, value in cases.items()
    }
    expected |= {'{"x": null}': None, '{"X": 1}': None, "[]": None}
    assert read(spark, Field("x", "x", value_type), expected) == expected


def test_valid_document_is_single_json_object_without_duplicate_keys(spark):
    # The malformed documents are synthetic.
    expected = {
        '{"id": "a"}': True,
        ' \t{"id": "a"} ': True,
        "{}": True,
        '{"id": "a", "id": "a"}': False,
        '{"id": "a", "n": {"k": 1, "k": 2}}': False,
        '{"id": "a"} and more': False,
        '{"id": "a"}{"id": "b"}': False,
        '{"id": "a"},{"id": "b"}': False,
        '{"id": "a"}]': False,
        '{"id": "a"},{"end_of_v":0}] junk': False,
        '{"id": "a"': False,
        "{'id': 'a'}": False,
        '[{"id": "a"}]': False,
        "null": False,
        "": False,
    }
    raw_df = create_df(spark, "v string", [(text,) for text in expected])
    assert (
        dict(with_parsed_json(raw_df).select("v", is_json_object()).collect())
        == expected
    )
    ids = read(spark, Field("id", "id"), expected)
    assert not any(ids[text] for text, is_valid in expected.items() if not is_valid)


def test_uses_fallback_path_when_primary_is_missing_or_invalid(spark):
    expected = {
        '{"new": "2010-01-01", "old": {"on": "2011-01-01"}}': date(2010, 1, 1),
        '{"new": "2010-13-01", "old": {"on": "2011-01-01"}}': date(2011, 1, 1),
        '{"old": "2011-01-01"}': None,
    }
    assert (
        read(spark, Field("x", "new", "date", fallbacks=("old.on",)), expected)
        == expected
    )


def test_lists_drop_null_elements_and_preserve_original_positions(spark):
    string_cases = {
        '{"x": ["a", null, 3, "a"]}': ["a", "a"],
        '{"x": "a"}': [],
        "{}": [],
    }
    assert read(spark, Field("x", "x", "list"), string_cases) == string_cases
    struct_cases = {
        '{"x": [null, {"n": "4"}, {}]}': [
            {"list_position": 2, "n": 4},
            {"list_position": 3, "n": None},
        ]
    }
    assert (
        read(spark, Field("x", "x", "list", (Field("n", "n", "int"),)), struct_cases)
        == struct_cases
    )


def test_field_rejects_unknown_type():
    with pytest.raises(ValueError, match="unknown type"):
        Field("x", "x", "money")


def test_descriptors_split_on_first_hash_sign(spark):
    expected = {
        "uri://state.example/Type#Code #7": ("uri://state.example/", "Code #7"),
        "uri://state.example/Type# padded ": ("uri://state.example/", " padded "),
        "Code #7": ("default", "Code #7"),
        "uri://state.example/Type": ("default", "uri://state.example/Type"),
        None: (None, None),
    }
    parsed_df = create_df(spark, "d string", [(d,) for d in expected]).select(
        "d", extract_namespace("d", "default"), code_of("d")
    )
    assert {row[0]: tuple(row[1:]) for row in parsed_df.collect()} == expected


def test_table_names_match_between_python_and_spark(spark):
    expected = {
        "students": "students",
        "studentCTEProgramAssociations": "student_cte_program_associations",
        "studentTitleIPartAProgramAssociations": "student_title_i_part_a_program_associations",
        "section504Plans": "section504_plans",
    }
    assert {name: to_table_name(name) for name in expected} == expected
    names_df = create_df(
        spark, "name string, is_delete boolean", [(name, False) for name in expected]
    )
    assert dict(names_df.select("name", target_table()).collect()) == expected


@pytest.mark.parametrize(
    ("year", "check_date"),
    [
        (SchoolYear(), date(2024, 3, 1)),
        (SchoolYear(check_day=(12, 1)), date(2023, 12, 1)),
        (SchoolYear(start_month=1, check_day=(12, 1)), date(2024, 12, 1)),
    ],
)
def test_check_date_falls_within_school_year(spark, year, check_date):
    dates_df = create_df(spark, "api_year int", [(2024,)]).withColumns(
        {"on": year.check_date(), "after": F.date_add(year.check_date(), 1)}
    )
    year_columns = [year.first_year_checked_from(column) for column in ("on", "after")]
    assert tuple(dates_df.select("on", *year_columns).first()) == (
        check_date,
        2024,
        2025,
    )
