"""Test analysis and audit queries on small datasets, with hand-computed results for boundary and tie cases.

March 2, 9 and 16, 2025 are Sundays.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from pawledger.catalog import QUERIES
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.records import at

MARCH_FILTER = "report_month = '2025-03-01'"


@pytest.fixture
def expect(spark, records, shelter_of, tmp_path):
    """Return a helper that runs a query on the current records and asserts on the filtered, projected result."""

    def assert_query_result(
        query_name: str, columns: str, expected_rows: list[tuple], where: str = "true"
    ) -> None:
        result_df = QUERIES[query_name](spark, records.write(tmp_path))
        assert_same_rows(
            collect_sorted_rows(result_df.filter(where).selectExpr(*columns.split())),
            expected_rows,
        )

    return assert_query_result


def stay(
    records, animal_id: int, location: str, start_time: str, end_time: str
) -> None:
    records.move(animal_id, location, start_time)
    records.visit(animal_id, start_time, end_time, "Adoption")


def test_timeline_breaks_timestamp_ties_by_kind_then_detail(records, expect):
    records.visit(1, "2025-03-01 10:00", "2025-03-05", "Adoption")
    records.visit(1, "2025-03-05", kind="[Return]")
    for location in (404, "Ward", "Ward"):
        records.move(1, location, "2025-03-01 10:00")
    records.status(1, "Evaluate", "2025-03-01 10:00")
    records.diagnosis(1, "Fleas", "2025-03-02")
    records.treatment(1, "Biopsy", None)
    expect(
        "animal_timeline",
        "event_number event_kind detail days_since_previous intakes_so_far",
        [
            (1, "intake", "Stray", None, 1),
            (2, "move", "Ward", 0, 1),
            (3, "move", None, 0, 1),
            (4, "status", "Evaluate", 0, 1),
            (5, "diagnosis", "Fleas", 1, 1),
            (6, "intake", "[Return]", 3, 2),
            (7, "outcome", "Adoption", 0, 2),
        ],
    )


def test_treatment_asof_join_matches_strictly_earlier_records(records, expect):
    records.treatment(1, "Biopsy", "2025-03-10 10:00")
    records.treatment(1, "Biopsy", None)
    records.visit(1, "2025-03-01")
    duplicate_intake_key = records.visit(1, "2025-03-01")
    records.visit(1, "2025-03-05", kind="Seized")
    records.visit(1, "2025-03-10 10:00")
    for stage, timestamp in (
        ("Evaluate", "2025-03-09"),
        ("Available", "2025-03-09"),
        ("Adopted", "2025-03-10 10:00"),
    ):
        records.status(1, stage, timestamp)
    for location in ("Ward", "Yard"):
        records.move(1, location, "2020-01-01")
    expected_rows = [
        (duplicate_intake_key, 9, "Available", records.place("Yard")),
        (None, None, None, None),
    ]
    expect(
        "treatment_context_asof",
        "in_primary_key days_since_intake stage location_id",
        expected_rows,
    )


def test_location_stay_ends_at_next_move_or_outcome(records, expect):
    for location, day in (
        ("Ward", "01"),
        ("Yard", "01"),
        ("Yard", "04"),
        ("Ward", "10"),
    ):
        records.move(1, location, f"2025-03-{day}")
    for outcome_date in ("2025-03-06", "2025-03-10"):
        records.visit(1, "2025-03-01", outcome_date, "Adoption")
    records.move(2, "Ward", "2025-03-01")
    ward_id = records.place("Ward")
    yard_id = records.place("Yard")
    expect(
        "location_stays",
        "animal_id day(start_time) location day(end_time) stay_days next_location_id",
        [
            (1, 1, "Yard", 4, 3, yard_id),
            (1, 4, "Yard", 6, 2, ward_id),
            (1, 10, "Ward", 10, 0, None),
            (2, 1, "Ward", *[None] * 3),
        ],
    )


def test_adjacent_stays_do_not_increase_peak_occupancy(records, expect):
    stay(records, 1, "Ward", "2024-12-30", "2025-01-05")
    stay(records, 2, "Ward", "2025-01-05", "2025-01-09")
    stay(records, 3, "Yard", "2025-03-01", "2025-03-05")
    stay(records, 4, "Yard", "2025-03-04 23:59", "2025-03-08")
    expect(
        "location_peak_occupancy",
        "location occupancy_year peak_animals peak_time animals",
        [
            ("Ward", 2024, 1, "2024-12-30 00:00:00", 1),
            ("Ward", 2025, 1, "2025-01-01 00:00:00", 2),
            ("Yard", 2025, 2, "2025-03-04 23:59:00", 2),
        ],
    )


def test_transition_duration_is_measured_between_stage_starts(records, expect):
    for stage, day in (
        ("Evaluate", 1),
        ("Evaluate", 3),
        ("Released", 5),
        ("Available", 5),
        ("Released", 6),
    ):
        records.status(1, stage, f"2025-03-0{day}")
    for animal_id, stage, day in ((2, "Available", "02"), (3, "Released", "11")):
        records.status(animal_id, "Evaluate", "2025-03-01")
        records.status(animal_id, stage, f"2025-03-{day}")
    expect(
        "stage_transitions",
        "*",
        [
            ("Available", "Released", 1, 1, 1.0, 1.0),
            ("Evaluate", "Available", 2, 2, 2.5, 2 / 3),
            ("Evaluate", "Released", 1, 1, 10.0, 1 / 3),
        ],
    )


def test_episode_allows_gaps_of_at_most_72_hours(records, expect):
    for exam_id, timestamp in (
        (1, "2025-03-01"),
        (1, "2025-03-01"),
        (2, "2025-03-04"),
        (3, "2025-03-07 00:00:01"),
    ):
        records.diagnosis(1, "Fleas", timestamp, exam_id=exam_id)
    expected_rows = [(1, 1, 4, 3, 2), (2, 7, 7, 1, 1)]
    expect(
        "diagnosis_episodes",
        "episode_number day(first_time) day(last_time) diagnoses exams",
        expected_rows,
    )


def test_cooccurrence_counts_animals_with_a_known_condition(records, expect):
    for animal_id, condition in (
        (1, "Mites"),
        (1, "Mites"),
        (1, "Fleas"),
        (2, "Fleas"),
        (3, "Fleas"),
        (5, 404),
    ):
        records.diagnosis(animal_id, condition, "2025-03-01")
    records.diagnosis(4, "Mites", None)
    expect("condition_cooccurrence", "*", [("Fleas", "Mites", 1, 3, 2, 4 / 6, 1 / 4)])


def test_census_includes_start_and_end_dates_and_merges_overlapping_visits(
    records, expect
):
    cat_id = records.animal()
    records.visit(cat_id, "2025-03-01 23:00", "2025-03-02", "Adoption")
    records.visit(cat_id, "2025-03-02", "2025-03-03", "Adoption")
    records.visit(records.animal(), "2025-03-03")
    records.visit(records.animal(), "2025-03-02", None, "Adoption")
    expect(
        "daily_census",
        "day(census_date) in_care arrivals departures",
        [(28, 0, 0, 0), (1, 1, 1, 0), (2, 1, 0, 0), (3, 2, 1, 1), (4, 1, 0, 0)],
        "species = 'Cat' AND census_date BETWEEN '2025-02-28' AND '2025-03-04'",
    )


def test_monthly_flow_counts_intakes_and_outcomes_in_their_own_calendar_months(
    records, expect
):
    rabbit_id = records.animal("Rabbit")
    records.visit(rabbit_id, "2025-03-31 23:59", "2025-04-01", "Adoption")
    records.visit(rabbit_id, "2025-03-01", "2025-03-05", "Died", kind="TransferIn")
    records.visit(rabbit_id, None, "2025-03-06", "ReturnToOwner", kind="[Return]")
    records.visit(rabbit_id, "2025-03-02", "2025-03-07", None, kind="OwnerSurrender")
    records.visit(rabbit_id, "2025-03-02", "2025-03-07", "Died", kind="Seized")
    expect(
        "monthly_intake_outcome_flow",
        "transfers_in strays returned surrenders live_releases deaths other_outcomes live_release_percent",
        [
            (1, 1, 0, 1, 1, 1, 1, 50.0),
            (0, 0, 0, 0, 1, 0, 0, 100.0),
            (0, 0, 0, 0, 0, 0, 0, None),
        ],
        "species = 'Special Species' AND report_month BETWEEN '2025-03-01' AND '2025-05-01'",
    )


def test_adoption_return_windows_include_their_last_day(records, expect):
    for days, kind in (
        (0, "[Return]"),
        (5, "Stray"),
        (30, "[Return]"),
        (31, "OwnerSurrender"),
        (365, "[Return]"),
    ):
        cat_id = records.animal()
        records.register(cat_id, "Adoption", "2025-03-01 12:00")
        records.visit(cat_id, at("2025-03-01 12:00") + timedelta(days), kind=kind)
    for days in (90, 91, 366):
        cat_id = records.animal()
        for timestamp in ("2025-03-01 12:00", "2025-03-01 15:00"):
            records.register(cat_id, "Adoption", timestamp)
        records.visit(cat_id, at("2025-03-01 23:00") + timedelta(days), kind="[Return]")
    expect("adoption_returns", "*", [("2025-03-01", "Cat", 8, 1, 3, 5, 62.5)])


def test_censored_kittens_remain_at_risk_on_their_outcome_date(records, expect):
    for outcome_date, outcome in (
        ("2025-03-05", "Died"),
        ("2025-03-08", "PreEuthanasia"),
        (None, None),
        ("2025-03-05", "Adoption"),
    ):
        kitten_id = records.animal(born="2025-03-01")
        records.visit(kitten_id, "2025-03-03", outcome_date, outcome)
    records.visit(kitten_id, "2025-03-06", "2025-03-07", "Died")
    expected_rows = [
        ("0-2 wks", 2, 4, 1, 1, 0.75),
        ("0-2 wks", 5, 2, 1, 0, 0.375),
        ("0-2 wks", 318, 1, 0, 1, 0.375),
    ]
    expect("kitten_survival_curve", "*", expected_rows)


def test_length_of_stay_quantiles_are_not_interpolated(records, expect):
    for outcome_day in ("02", "03", "04", "11"):
        cat_id = records.animal()
        records.visit(cat_id, "2025-03-01", f"2025-03-{outcome_day}", "Adoption")
    records.move(cat_id, "Fosters", "2025-03-05")
    records.move(cat_id, "Ward", "2025-03-09")
    expect(
        "length_of_stay_summary",
        "*",
        [("2025-03-31", "Outcomed", "Cat", 4, 1, 4.0, 3.0, 2, 6)],
    )


def test_rolling_incidence_uses_12_month_window(records, expect):
    for month, is_infected in (
        ("2024-03", True),
        ("2024-04", False),
        ("2024-04", False),
        ("2025-03", True),
        ("2025-03", False),
    ):
        cat_id = records.animal()
        records.visit(cat_id, f"{month}-01")
        records.diagnosis(
            cat_id, "URI, feline" if is_infected else "Fleas", f"{month}-10"
        )
    expect(
        "infection_incidence_history",
        "report_month infected healthy infection_percent rolling_percent infected_change",
        [
            ("2024-03-01", 1, 1, 100.0, 100.0, 1),
            ("2025-02-01", 0, 0, None, 100 / 3, 0),
            ("2025-03-01", 1, 2, 50.0, 25.0, 0),
        ],
        "disease = 'uri' AND species = 'Cat' AND report_month IN ('2024-03-01', '2025-02-01', '2025-03-01')",
    )


def test_infection_rate_counts_distinct_animals_and_care_days(records, expect):
    cat_id = records.animal()
    records.visit(cat_id, "2025-02-27", "2025-03-10", "Adoption")
    records.visit(cat_id, "2025-03-05", "2025-03-15", "Died")
    for certainty in ("suspected", "confirmed"):
        records.diagnosis(cat_id, f"Parvovirus, feline, {certainty}", "2025-03-12")
    records.visit(records.animal(), "2025-03-27")
    records.visit(records.animal(born=None), "2025-03-01")
    where = f"disease = 'parvo' AND {MARCH_FILTER}"
    expected_rows = [("Cat", 20, 1, 50.0), ("Dog", 0, 0, None)]
    expect(
        "infection_rate_per_care_days",
        "species care_days case_animals rate_per_1000",
        expected_rows,
        where,
    )


def test_infection_cases_are_deduplicated_and_use_outcome_of_same_visit(
    records, expect
):
    late_entry_id, rediagnosed_id, long_stay_id, post_outcome_id, sick_at_intake_id = (
        records.animal() for _ in range(5)
    )
    records.visit(late_entry_id, "2025-03-01", "2025-03-12", "Died")
    records.diagnosis(
        late_entry_id, "URI, feline", "2025-03-10", date_created=at("2025-03-14")
    )
    records.visit(rediagnosed_id, "2025-03-01", "2025-04-05", "PreEuthanasia")
    records.diagnosis(rediagnosed_id, "Parvovirus, feline, suspected", "2025-03-30")
    records.diagnosis(rediagnosed_id, "Parvovirus, feline, confirmed", "2025-04-02")
    records.visit(
        long_stay_id, "2024-03-01", at("2024-03-09") + timedelta(400), "Adoption"
    )
    records.diagnosis(long_stay_id, "Ringworm, confirmed", "2024-03-09")
    records.visit(post_outcome_id, "2025-03-01", "2025-03-05", "Adoption")
    records.diagnosis(post_outcome_id, "Diarrhea", "2025-03-06")
    records.visit(post_outcome_id, "2025-03-20", "2025-03-21", "Died")
    records.visit(sick_at_intake_id, "2025-03-01", "2025-03-03", "Died")
    records.diagnosis(sick_at_intake_id, "Diarrhea", "2025-03-02")
    expect(
        "infection_case_outcomes",
        "disease case_year cases live_releases deaths mean_days_to_outcome fatality_percent",
        [
            ("uri", 2025, 1, 0, 1, 2.0, 100.0),
            ("parvo", 2025, 1, 0, 1, 6.0, 100.0),
            ("ringworm", 2024, 1, 1, 0, 400.0, 0.0),
        ],
    )


def test_alert_requires_at_least_three_animals_and_count_strictly_above_threshold(
    records, expect
):
    def add_diagnoses(condition: str, timestamp, animal_ids: tuple[int, ...]) -> None:
        for animal_id in animal_ids:
            records.diagnosis(animal_id, condition, timestamp)

    for weeks_back in range(9):
        add_diagnoses(
            "URI, feline", at("2025-03-09") - timedelta(weeks=weeks_back), (1, 2, 3)
        )
    add_diagnoses("Ringworm, confirmed", "2025-01-11 23:59", (1, 2, 3, 4))
    add_diagnoses("Ringworm, confirmed", "2025-03-15 23:59", (1, 2, 3))
    add_diagnoses("Diarrhea", "2025-01-12", (1, 2, 3, 4))
    add_diagnoses("Diarrhea", "2025-03-09", (1, 2, 3))
    add_diagnoses("Parvovirus, canine", "2025-03-09", (1, 2, 2))
    expect(
        "infection_weekly_alerts",
        "disease animals baseline_mean baseline_sd alert",
        [
            ("uri", 3, 3.0, 0.0, False),
            ("ringworm", 3, 0.0, 0.0, True),
            ("diarrhea", 3, 0.5, math.sqrt(2), False),
            ("parvo", 2, 0.0, 0.0, False),
        ],
        "week_start = '2025-03-09'",
    )


def test_infection_is_attributed_to_location_at_exposure_time(records, expect):
    for animal_id, location in (
        (1, "Ward"),
        (2, "Ward"),
        (2, "Ward"),
        (3, "Yard"),
        (4, "Pen"),
        (5, 404),
    ):
        records.move(animal_id, location, "2025-03-01")
        records.diagnosis(animal_id, "URI, feline", "2025-03-10 10:00")
    records.move(1, "Yard", "2025-03-06 10:00")
    records.move(2, "Yard", "2025-03-06 10:01")
    expected_rows = [("Yard", 2, 2, 1), ("Ward", 2, 1, 2), ("Pen", 1, 1, 2)]
    expect(
        "infection_by_location",
        "location diagnoses animals location_rank",
        expected_rows,
    )


def test_followup_window_covers_surgery_date_through_day_30(records, expect):
    for animal_id in (1, 2, 3):
        records.treatment(animal_id, "Biopsy", "2025-03-10 12:00")
        records.diagnosis(animal_id, "Anesthetic arrest", "2025-03-09 23:59")
        records.diagnosis(animal_id, "Anesthetic arrest", "2025-04-10")
    records.diagnosis(1, "Ranula", "2025-03-10 08:00")
    records.diagnosis(1, "Anesthetic arrest", "2025-03-10 08:00")
    records.diagnosis(2, "Ranula", "2025-04-09 23:59")
    expect(
        "complication_followup_30_days",
        "animal_id complications first_complication days_to_first in_later_month",
        [
            (1, 2, "Ranula", 0, False),
            (2, 1, "Ranula", 30, True),
            (3, 0, None, None, None),
        ],
    )


def test_expected_complications_use_baseline_rate_across_all_surgeons(records, expect):
    vole_id = records.person("Ada", "Vole")
    wren_id = records.person("Bo", "Wren")
    stoat_id = records.person(None, "Stoat")
    records.treatment(records.animal(), "Biopsy", "2025-03-03", performed_by=stoat_id)
    for surgeon_id in (None, wren_id, vole_id, vole_id):
        cat_id = records.animal()
        records.treatment(
            cat_id, "Ovariohysterectomy", "2025-03-03", performed_by=surgeon_id
        )
    records.diagnosis(cat_id, "Surgical complication", "2025-03-05")
    expect(
        "surgeon_complication_rates",
        "surgeon_name surgeries complications complication_percent expected observed_to_expected",
        [
            ("Ada Vole", 2, 1, 50.0, 0.5, 2.0),
            ("Bo Wren", 1, 0, 0.0, 0.25, 0.0),
            (None, 1, 0, 0.0, 0.0, None),
        ],
    )


def test_month_without_surgeries_resets_missed_goal_streak(records, expect):
    for month, wait_days in ((1, 9), (2, 8), (2, 9), (4, 9), (5, 8)):
        cat_id = records.animal()
        records.visit(cat_id, f"2025-0{month}-01")
        records.status(cat_id, "Evaluate", f"2025-0{month}-02")
        records.treatment(
            cat_id, "Ovariohysterectomy", f"2025-0{month}-{1 + wait_days:02}"
        )
    expect(
        "surgery_wait_goal_attainment",
        "month(report_month) surgeries mean_wait_days within_goal_percent months_missed_in_a_row",
        [
            (1, 1, 9.0, 0.0, 1),
            (2, 2, 8.5, 50.0, 2),
            (4, 1, 9.0, 0.0, 1),
            (5, 1, 8.0, 100.0, 0),
        ],
    )


def test_problem_lists_split_only_on_commas_not_followed_by_space(records, expect):
    for code, problems in (
        ("1", "Dehiscence, dental,Fleas"),
        ("1", " FLEAS ,fleas,"),
        ("2", "Fleas"),
        (None, "Fleas"),
    ):
        records.patient(code, master_problems=problems)
    expect(
        "clinic_problem_counts",
        "*",
        [("dehiscence, dental", 1, 0, 1), ("fleas", 3, 2, 2)],
    )


def test_january_rule_uses_previous_year_instead_of_current_year(records, expect):
    for timestamp in ("2025-09-01", "2025-09-30 23:59", "2026-01-31"):
        records.visit(1, timestamp)
    records.visit(2, "2025-09-02", kind="Seized")
    september_rows = [
        (as_of, rule, "2025-09-01", 2, 1)
        for as_of in ("2025-09-15", "2026-01-15")
        for rule in ("plain", "january")
    ]
    october_rows = [
        ("2026-01-15", rule, "2025-10-01", 0, 0) for rule in ("plain", "january")
    ]
    expected_rows = [
        *september_rows,
        *october_rows,
        ("2026-01-15", "plain", "2026-01-01", 1, 1),
    ]
    expect(
        "report_month_axis",
        "*",
        expected_rows,
        "month(report_month) IN (9, 10) OR year(report_month) = 2026",
    )


def test_trailing_year_to_date_and_full_year_window_boundaries(records, expect):
    timestamps = (
        "2024-02-29",
        "2024-03-01",
        "2025-02-28 12:00",
        "2025-03-01",
        "2025-03-31",
        "2025-03-31 00:01",
        "2025-12-31",
    )
    for timestamp in timestamps:
        records.treatment(1, "Biopsy", timestamp)
    expect(
        "surgery_period_windows",
        "surgery_type trailing_12 year_to_date whole_year",
        [("Biopsy", 2, 3, 5)],
        MARCH_FILTER,
    )


def test_month_end_cutoffs_differ_at_start_of_last_day(records, expect):
    for timestamp in (
        "2025-03-30 23:59",
        "2025-03-31",
        "2025-03-31",
        "2025-03-31 00:01",
        None,
    ):
        records.status(1, "Evaluate", timestamp)
    expect("month_end_cutoff_audit", "*", [("status", "2025-03-01", 4, 3, 1, 25.0)])


def test_repeat_intakes_reference_first_and_previous_keys(records, expect):
    third_key = records.visit(1, "2025-03-01 10:01:30.900", kind=None)
    first_key = records.visit(1, "2025-03-01 10:00")
    second_key = records.visit(1, "2025-03-01 10:00")
    records.visit(1, "2025-03-02")
    expect(
        "same_day_repeat_intakes",
        "in_primary_key kept_key previous_key seconds_after_previous type_differs",
        [
            (second_key, first_key, first_key, 0, False),
            (third_key, first_key, second_key, 90, True),
        ],
    )


def test_euthanasia_reconciliation_compares_earliest_date_from_each_source(
    records, expect
):
    for animal_id in (1, 2, 3, 4):
        records.visit(animal_id, "2025-03-01", "2025-03-05 00:01", "PreEuthanasia")
    records.visit(5, "2025-03-01", "2025-03-05", "Died")
    for animal_id, timestamp in (
        (1, "2025-03-05 23:59"),
        (2, "2025-03-04 23:59"),
        (2, "2025-03-05"),
        (3, None),
        (5, None),
    ):
        records.register(animal_id, "Euthanasia", timestamp)
    expect(
        "euthanasia_reconciliation",
        "animal_id visit_rows register_rows days_apart finding",
        [
            (1, 1, 1, 0, "agreed"),
            (2, 1, 2, -1, "dates_differ"),
            (3, 1, 1, None, "undated"),
            (4, 1, 0, None, "visit_only"),
            (5, 0, 1, None, "register_only"),
        ],
    )


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(
    records, expect
):
    for name in (
        "biopsy",
        "biopsy",
        "Biopsy ",
        "Biopsy ",
        " BIOPSY",
        "Biopsy\t",
        "Dewormer",
    ):
        records.treatment(1, name, "2025-03-01")
    expected_rows = [
        (spelling, "biopsy", count, "Biopsy ")
        for spelling, count in (("biopsy", 2), ("Biopsy ", 2), (" BIOPSY", 1))
    ]
    expect(
        "label_variant_audit", "spelling folded row_count usual_spelling", expected_rows
    )


def test_forecast_includes_intakes_from_eleven_years_earlier(records, expect):
    for intake_date in ("2014-06-01", "2024-03-01"):
        records.visit(records.animal(), intake_date)
    expected_rows = [(3, 1, 0.5), (6, 0, 0.5)]
    expect(
        "intake_forecast",
        "month(forecast_month) last_year_intakes forecast_intakes",
        expected_rows,
        "forecast_intakes > 0",
    )


def test_ringworm_report_zero_fills_empty_groups_and_treats_20_weeks_as_adult(
    records, expect
):
    # Age in weeks counts the Sundays after birth and before March 2025: 20 from Saturday 2024-10-12, 19 from the next day.
    for species, birth_date in (("Cat", "2024-10-12"), ("Dog", "2024-10-13")):
        animal_id = records.animal(species, birth_date)
        records.visit(animal_id, "2025-03-01")
        records.diagnosis(animal_id, "Ringworm, confirmed", "2025-03-20")
    expected_rows = [
        ("Cat", "Adult", 1),
        ("Cat", "Kitten", 0),
        ("Dog", "Adult", 0),
        ("Dog", "Puppy", 1),
    ]
    expect(
        "ringworm_report",
        "species age_group weight",
        expected_rows,
        f"outcome = 'Infected' AND {MARCH_FILTER}",
    )


def test_empty_kitten_age_group_is_zero_filled_for_each_outcome(records, expect):
    records.visit(records.animal(born="2025-03-01"), "2025-03-03", "2025-03-05", "Died")
    where = f"{MARCH_FILTER} AND age_group IN ('0-2 wks', '3-6 wks')"
    expected_rows = [
        ("0-2 wks", "Died", 1),
        ("3-6 wks", "Alive", 0),
        ("3-6 wks", "Died", 0),
        ("3-6 wks", "Euthanised", 0),
    ]
    expect("kitten_mortality_rows", "age_group outcome weight", expected_rows, where)


def test_surgery_wait_report_fills_missing_year_to_date_months_for_observed_categories(
    records, expect
):
    cat_id = records.animal()
    records.visit(cat_id, "2025-07-01")
    records.status(cat_id, "Evaluate", "2025-07-02")
    records.treatment(cat_id, "Ovariohysterectomy", "2025-07-11")
    placeholder_rows = [
        (str(date(2025, month, 1)), "Spay", None, 8, 0)
        for month in range(1, 10)
        if month != 7
    ]
    expected_rows = [("2025-07-01", "Spay", 10, 8, 1), *placeholder_rows]
    expect(
        "surgery_wait_report",
        "report_month surgery_category wait_days goal_days from_10_to_20",
        expected_rows,
    )
