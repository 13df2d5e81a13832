"""Tests that ad hoc SQL queries use the same tables, cohorts and business rules as the reports."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pawledger import MonthRange, Rules, Shelter
from pawledger.adhoc.console import SqlConsole, describe_sql_catalog
from pawledger.adhoc.views import COHORTS
from pawledger.catalog import QUERIES
from tests.support.compare import assert_same_frames, collect_sorted_rows
from tests.support.plans import get_executed_plan

# 4 January 2025 is a Saturday.
EXPECTED_RESULTS = {
    "sundays_crossed('2025-01-04', '2025-01-05')": 1,
    "sundays_crossed(date'2025-01-05', timestamp_ntz'2025-01-11 23:59:59')": 0,
    "sundays_crossed(date'2025-01-05', date'2025-01-04')": -1,
    "sundays_crossed(date'1969-12-27', date'1970-01-04')": 2,
    "sundays_crossed(NULL, date'2025-01-05')": None,
    "calendar_days(timestamp_ntz'2025-03-08 23:59:59', timestamp_ntz'2025-03-09 00:00:00')": 1,
    "age_group('Cat', date'2025-01-04', date'2025-05-17')": "Kitten",
    "age_group('Dog', date'2025-01-05', date'2025-05-18')": "Puppy",
    "age_group('Dog', date'2025-01-04', date'2025-05-18')": "Adult",
    "month_start(date'2024-02-29')": date(2024, 2, 1),
    "month_end(timestamp_ntz'2024-02-01 08:00:00')": date(2024, 2, 29),
    "before_month_close(timestamp_ntz'2025-03-31 00:00:00')": True,
    "before_month_close(timestamp_ntz'2025-03-31 00:00:01')": False,
    "kitten_band(2) || kitten_band(3)": "0-2 wks3-6 wks",
    "kitten_band(21)": None,
    "species_bucket('Rabbit')": "Special Species",
    "surgery_category('Orchidectomy, cryptorchid')": "Neuter",
}


@pytest.fixture(scope="module")
def console(spark, awkward_dir) -> SqlConsole:
    return SqlConsole(Shelter.from_folder(spark.newSession(), awkward_dir))


def test_sql_functions_handle_boundary_values(console):
    assert (
        dict(
            zip(
                EXPECTED_RESULTS,
                console.ask(f"SELECT {', '.join(EXPECTED_RESULTS)}").first(),
            )
        )
        == EXPECTED_RESULTS
    )


def test_age_group_matches_reports_without_python_udfs(console):
    result_df = console.ask(
        "SELECT count(*), count_if(c.age_group = AGE_GROUP(c.species, a.date_of_birth, month_start(exam_date))) "
        "FROM Infection_Cases c JOIN animal a USING (animal_id) WHERE disease = :disease",
        {"disease": "uri"},
    )
    case_count, match_count = result_df.first()
    assert case_count == match_count > 0
    assert "Python" not in get_executed_plan(result_df)


def test_query_can_group_by_sql_function(console):
    result_df = console.ask(
        "SELECT age_group(species, birth_date, exam_date), count(*) FROM infection_cases GROUP BY 1"
    )
    assert [group for group, _ in collect_sorted_rows(result_df)] == [
        "Adult",
        "Kitten",
        "Puppy",
    ]


def test_cohort_views_include_catalog_query_columns(console, awkward_dir):
    for name in COHORTS:
        columns = console.ask(
            "SELECT * FROM IDENTIFIER(:cohort)", {"cohort": name}
        ).columns
        assert name in describe_sql_catalog()
        assert name not in QUERIES or set(
            QUERIES[name](console.shelter.spark, awkward_dir).columns
        ) <= set(columns)


@pytest.mark.parametrize("name", ["surgery_waits", "dental_surgeries"])
def test_cohort_view_matches_catalog_query_rows(console, awkward_dir, name):
    assert_same_frames(
        console.ask(f"TABLE {name}"), QUERIES[name](console.shelter.spark, awkward_dir)
    )


def test_cohort_views_use_console_month_range_and_rules(records, shelter_of):
    for performed_at in ("2025-02-10", "2025-03-10", "2025-03-31 09:00"):
        records.treatment(records.animal(), "Biopsy", performed_at)
    shelter = shelter_of(records)
    march = MonthRange.single(date(2025, 3, 1))
    default_df, whole_last_day_df = (
        SqlConsole(shelter, march, rules).ask(
            "FROM surgeries_performed SELECT count(*)"
        )
        for rules in (Rules(), Rules(whole_last_day=True))
    )
    assert (default_df.first()[0], whole_last_day_df.first()[0]) == (1, 2)


def test_parameter_binding_prevents_sql_injection(console):
    # Synthetic SQL injection payloads.
    for payload in (
        "x' OR '1' = '1",
        "'; DROP VIEW animal; --",
        "\\' OR true --",
        "${spark.app.name}",
        ":name {0}",
    ):
        result_df = console.ask(
            "SELECT :name, count(*) FROM animal WHERE name = :name", {"name": payload}
        )
        assert tuple(result_df.first()) == (payload, 0)


def test_datetime_parameter_is_bound_without_time_zone(console):
    # This timestamp falls in a DST gap in the session time zone.
    result_df = console.ask(
        "SELECT :time AS time", {"time": datetime(2025, 3, 9, 0, 30)}
    )
    assert collect_sorted_rows(result_df) == [("2025-03-09 00:30:00",)]


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW animal", "WITH a AS (SELECT 1) INSERT INTO b TABLE a", "SELEC 1"],
)
def test_rejects_non_query_statements(console, statement):
    with pytest.raises(ValueError, match="not a query"):
        console.ask(statement)
