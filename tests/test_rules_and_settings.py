from pathlib import Path

import pytest

from rollbook.plans.load import load_rules, get_rule_report_table
from rollbook.settings import DEFAULTS, MetricBand, load_settings
from rollbook.sources.location import Location
from rollbook.sources.rules import RULE_LAYOUTS, RuleBook, read_rule_files
from tests.support.inputs import multiset, rows

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_every_rule_file_line_is_loaded_or_reported(spark, tmp_path, warehouse):
    # The errors in these lines are synthetic test data.
    expected_by_line = {
        "Year 1,one": ("bad_value", None),
        "Year 1,1": ("loaded", "Year 1"),
        '"Year 1",2': ("duplicate_key", "Year 1"),
        " year 1,-3": ("loaded", " year 1"),
        '"Mixed, ""ages""",null': ("loaded", 'Mixed, "ages"'),
        "   ": ("blank", None),
        "Year 2": ("bad_shape", None),
        "Year 2,2,": ("bad_shape", None),
        '"Year 2,2': ("bad_shape", None),
        ",1.5": ("bad_value", None),
        "null,4": ("no_key", None),
    }
    rules_dir = tmp_path / "rules"
    rules_dir.mkdir()
    (rules_dir / "grade_levels.csv").write_bytes(
        "\r\n".join(["level,number", *expected_by_line, ""]).encode()
    )
    (rules_dir / "calendar_events.csv").write_text("namespace,code,is_school_day")
    (rules_dir / "notes.csv").write_text("not\na rule table\n")
    layouts = {name: RULE_LAYOUTS[name] for name in ("grade_levels", "calendar_events")}

    rule_book = RuleBook(lambda: read_rule_files(Location(spark, rules_dir)), layouts)
    loaded_rules = load_rules(warehouse, rule_book)

    assert rows(
        get_rule_report_table(warehouse).read(), "line_number status rule_key"
    ) == multiset(
        *(
            (line_number, *expected)
            for line_number, expected in enumerate(expected_by_line.values(), 2)
        )
    )
    assert rows(
        loaded_rules["grade_levels"], "grade_level grade_level_integer"
    ) == multiset(("Year 1", 1), (" year 1", -3), ('Mixed, "ages"', None))
    header_only = warehouse.table("seed", "calendar_events").read()
    assert header_only.isEmpty() and header_only.dtypes[-1] == (
        "is_school_day",
        "boolean",
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        voiding_withdraw_codes = []
        letter_scale = [{ letter_grade = "pass", exclude_from_gpa = true }]
        [attendance]
        chronic_min_days = 10
        bands = [{ lower = -1, upper = 101, level = 1, label = "All", color = "grey" }]
        [switches]
        disabled_program_families = ["cte"]
        [pivot_columns]
        student_indicators = {}
        [resources.busRoutes]
        key = [{ name = "route", path = "routeNumber", type = "int" }]
        fields = [{ name = "stops", path = "stops", type = "list", fields = [
            { name = "street", path = "street" },
        ] }]
        """)
    settings = load_settings(path)
    assert settings.voiding_withdraw_codes == ()
    assert settings.letter_scale == (("pass", None, True, False, None),)
    assert (
        settings.attendance.chronic_min_days,
        settings.attendance.chronic_threshold,
    ) == (10, 90)
    assert settings.attendance.bands == (MetricBand(-1, 101, 1, "All", "grey"),)
    assert settings.switches.disabled_domains == ("assessment",)
    assert set(DEFAULTS.pivot_columns) - set(settings.pivot_columns) == {
        "student_indicators"
    }
    assert settings.resource("busRoutes").fields[0].fields[0].name == "street"
    assert settings.resource("students") == DEFAULTS.resource("students")


@pytest.mark.parametrize("text", ["chronic = 90", "[attendance]\nchronic = 90"])
def test_unknown_setting_raises_error(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    with pytest.raises((ValueError, TypeError), match="chronic"):
        load_settings(path)


def test_loads_example_settings():
    assert load_settings(EXAMPLES_DIR / "settings.toml").extension(
        "studentSchoolAssociations"
    )
