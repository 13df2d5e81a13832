"""Example-based tests for the reports' business rules, covering boundary values and each optional rule."""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import partial

import pytest

from pawledger import MonthRange, Rules, plain_sql
from pawledger import vocabulary as vocab
from pawledger.cohorts import (
    clinic,
    dental,
    euthanasia,
    infection,
    inventory,
    kittens,
    stays,
    surgery,
    waits,
)
from pawledger.cohorts.surgical_records import build_surgical_records
from pawledger.defaults import HISTORY_MONTHS
from pawledger.session import run_concurrently
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql, tuples
from tests.support.records import at

MARCH = MonthRange.single(date(2025, 3, 1))
WHOLE_LAST_DAY_RULES = Rules(whole_last_day=True)


def adapt_surgical_cohort(cohort):
    """Wrap a surgical cohort function so that it takes the same arguments as the other cohorts."""
    return lambda *args, **kwargs: cohort(build_surgical_records(*args, **kwargs))


def collect_animal_ids(df) -> list[int]:
    return [animal_id for (animal_id,) in collect_sorted_rows(df, "animal_id")]


def test_infection_counts_as_acquired_from_incubation_period_to_one_year_after_intake(
    records, shelter_of
):
    for days in (3, 4, 365, 366):
        records.animal(animal_id=days)
        records.visit(days, at("2025-03-10 23:00") - timedelta(days))
        records.diagnosis(days, "URI, feline", "2025-03-10 01:00")
    assert collect_animal_ids(infection.cases(shelter_of(records), MARCH)) == [4, 365]


def test_month_cutoff_is_start_of_last_day_unless_whole_last_day_is_set(
    records, shelter_of
):
    for animal_id, timestamp in ((1, "2025-03-31 00:00"), (2, "2025-03-31 00:01")):
        records.animal(animal_id=animal_id)
        records.visit(animal_id, "2025-03-01")
        records.diagnosis(animal_id, "Diarrhea", timestamp)
        records.treatment(animal_id, "Biopsy", timestamp)
    shelter = shelter_of(records)
    for cohort in (infection.cases, adapt_surgical_cohort(surgery.performed)):
        assert collect_animal_ids(cohort(shelter)) == [1]
        assert collect_animal_ids(cohort(shelter, rules=WHOLE_LAST_DAY_RULES)) == [1, 2]


def test_intake_cohort_excludes_animals_that_arrive_with_the_disease(
    records, shelter_of
):
    diagnoses = {
        1: ("Parvovirus, canine", 3),
        2: ("Parvovirus, canine", 4),
        3: ("Panleukopenia, feline, confirmed", 1),
    }
    diagnoses |= {4: ("Parvovirus, canine", 0), 5: ("Kennel cough", 1)}
    for animal_id, (condition, days) in diagnoses.items():
        records.animal(animal_id=animal_id)
        records.visit(animal_id, "2025-03-05 10:00")
        records.diagnosis(
            animal_id, condition, at("2025-03-05 10:00") + timedelta(days)
        )
    records.visit(records.animal(animal_id=6), "2025-03-05", step="Pending")
    records.visit(records.animal(animal_id=7, born=None), "2025-03-05")
    assert collect_animal_ids(
        infection.intake_cohort(shelter_of(records), MARCH, [vocab.PARVO])
    ) == [2, 3, 4, 5]


def test_inventory_uses_latest_listed_stage_of_recent_visit(records, shelter_of):
    histories = {
        1: (
            "2025-02-01",
            [("Surgery Needed", "2025-02-10", "A"), ("Evaluate", "2025-02-10", "A")],
        ),
        2: (
            "2025-02-01",
            [("Evaluate", "2025-02-10", "A"), ("Released", "2025-03-01", "I")],
        ),
        3: (
            "2025-02-01",
            [("Foster Needed", "2025-02-10", "A"), ("Available", "2025-02-20", "I")],
        ),
        4: ("2024-02-29", [("Evaluate", "2025-02-10", "A")]),
        5: (
            "2025-02-01",
            [("Evaluate", "2025-02-10", "A"), ("Released", "2025-02-10", "I")],
        ),
    }
    for animal_id, (intake_date, status_changes) in histories.items():
        visit_id = records.visit(records.animal(animal_id=animal_id), intake_date)
        for change in status_changes:
            records.status(animal_id, *change, visit_id)
    shelter = shelter_of(records)
    in_care = collect_sorted_rows(
        inventory.inventory(shelter, MARCH), "animal_id", "stage"
    )
    assert in_care == [(1, "Evaluate"), (3, "Foster Needed"), (5, "Evaluate")]
    assert collect_animal_ids(
        inventory.inventory(shelter, MARCH, Rules(inactive_wins=True))
    ) == [1, 3]


def test_death_replaces_alive_row_of_its_age_band_and_drops_later_bands(
    records, shelter_of
):
    kitten_id = records.animal(born="2025-03-17")
    records.visit(kitten_id, "2025-03-20", "2025-05-01", "Adoption")
    expected = [("0-2 wks", "Alive"), ("3-6 wks", "Alive")]
    assert (
        collect_sorted_rows(
            kittens.mortality_rows(shelter_of(records), MARCH), "age_group", "outcome"
        )
        == expected
    )
    records.register(kitten_id, "Euthanasia", "2025-03-31 12:00")
    mortality_df = kittens.mortality_rows(shelter_of(records), MARCH)
    assert collect_sorted_rows(mortality_df, "age_group", "outcome") == [
        ("0-2 wks", "Euthanised")
    ]


def test_kitten_deaths_fall_back_to_register_only_without_recent_fatal_visit(
    records, shelter_of
):
    kitten_id = records.animal(born="2025-01-01")
    records.visit(kitten_id, "2025-01-20", "2025-03-03", "Died")
    records.register(kitten_id, "Euthanasia", "2025-03-05")
    shelter = shelter_of(records)
    assert collect_sorted_rows(kittens.deaths(shelter, MARCH), "outcome") == [("Died",)]
    assert collect_sorted_rows(
        kittens.deaths(shelter, MARCH, Rules(kitten_lookback_months=1)), "outcome"
    ) == [("Euthanised",)]


def test_kittens_without_outcome_are_excluded_unless_count_open_kittens_is_set(
    records, shelter_of
):
    records.visit(records.animal(born="2025-02-10"), "2025-03-20")
    shelter = shelter_of(records)
    assert kittens.alive_bands(shelter, MARCH).isEmpty()
    assert collect_sorted_rows(
        kittens.alive_bands(shelter, MARCH, Rules(count_open_kittens=True)), "age_group"
    ) == [("7-12 wks",)]


def test_foster_days_end_at_next_move_or_end_of_stay(records, shelter_of):
    cat_id = records.animal()
    visit_id = records.visit(cat_id, "2025-02-10 09:00", outcome="Adoption")
    records.register(cat_id, "Adoption", "2025-03-20 15:00")
    records.status(cat_id, "Released", "2025-03-20 15:00", "I", visit_id)
    moves = {
        "02-12": "Fosters",
        "02-15": "Ward",
        "02-25": "Fosters",
        "03-25": "Fosters",
    }
    for day, location in moves.items():
        records.move(cat_id, location, f"2025-{day} 12:00")
    shelter = shelter_of(records)
    year = MonthRange.of_years(2025, 2025)
    open_stays_df = stays.open_stays(shelter, year, Rules(open_stay_label="In care"))
    columns = ("report_date", "outcome", *stays.STAY_LENGTH_COLUMNS)
    assert collect_sorted_rows(open_stays_df, *columns) == [
        ("2025-02-28", "In care", 18, 3 + 3, 12, "New Intake")
    ]
    outcomed_rows = collect_sorted_rows(stays.outcomed_stays(shelter, year), *columns)
    assert outcomed_rows == [
        ("2025-03-31", "Adoption", 38, 3 + 23, 12, "Already in Shelter")
    ]


def test_surgeries_in_same_exam_are_categorized_as_multiple_and_count_once_as_dental(
    records, shelter_of
):
    cat_id = records.animal()
    for name in ("Dental Extraction", "Dental Extraction", "Dental COHAT (Lv 1-3)"):
        records.treatment(cat_id, name, "2025-03-04 10:00", exam_id=1)
    records.treatment(cat_id, "Dental Extraction", "2025-03-09", exam_id=2)
    shelter = shelter_of(records)
    assert collect_sorted_rows(
        surgery.performed(build_surgical_records(shelter)),
        "surgery_date",
        "refined_category",
        "occurrence",
    ) == [
        ("2025-03-04", "Multiple", 1),
        ("2025-03-04", "Multiple", 1),
        ("2025-03-09", "Dental", 3),
    ]
    dental_rows = collect_sorted_rows(
        dental.surgeries(build_surgical_records(shelter)), "surgery_date", "combined"
    )
    assert dental_rows == [("2025-03-04", True), ("2025-03-09", False)]


def test_surgeries_exclude_only_animals_that_were_always_off_site(records, shelter_of):
    for animal_id, locations in {
        1: [],
        2: ["Off Site Clinic"],
        3: ["Off Site Clinic", "Ward"],
        4: [None],
    }.items():
        records.treatment(records.animal(animal_id=animal_id), "Biopsy", "2025-03-04")
        for location in locations:
            records.move(animal_id, location, "2025-03-01")
    actual = collect_sorted_rows(
        surgery.performed(build_surgical_records(shelter_of(records))),
        "animal_id",
        "first_location",
    )
    assert actual == [(1, None), (3, "Ward"), (4, None)]


def test_complication_up_to_two_days_before_surgery_takes_precedence_in_dashboard(
    records, shelter_of
):
    for animal_id, diagnosis_date in {1: "2025-03-08", 2: "2025-03-07"}.items():
        records.treatment(
            records.animal(animal_id=animal_id), "Orchidectomy", "2025-03-10"
        )
        records.diagnosis(animal_id, "Surgical complication", diagnosis_date)
    shelter = shelter_of(records)
    dashboard_df = surgery.build_dashboard_rows(
        surgery.performed(build_surgical_records(shelter)),
        surgery.complications(build_surgical_records(shelter)),
    )
    assert collect_sorted_rows(dashboard_df, "animal_id", "comp_type") == [
        (1, "Comp"),
        (2, "NoComp"),
    ]


def test_dental_complications_are_deduplicated_across_month_or_per_animal(
    records, shelter_of
):
    for animal_id, day in {1: 3, 2: 4, 3: 9}.items():
        records.treatment(
            records.animal(animal_id=animal_id), "COHAT", f"2025-03-0{day}"
        )
        records.diagnosis(animal_id, "Ranula", f"2025-03-0{day} 12:00")
        records.diagnosis(animal_id, "Surgical complication", f"2025-03-0{day} 13:00")
    shelter = shelter_of(records)
    assert collect_animal_ids(
        dental.complications(build_surgical_records(shelter))
    ) == [3]
    assert collect_animal_ids(
        dental.complications(
            build_surgical_records(shelter, rules=Rules(dental_gaps_per_animal=True))
        )
    ) == [1, 2, 3]


def test_wait_starts_at_latest_intake_strictly_before_surgery(records, shelter_of):
    cat_id = records.animal()
    for intake_time in ("2025-01-05", "2025-03-01", "2025-03-11 09:00"):
        records.visit(cat_id, intake_time)
    records.treatment(cat_id, "Ovariohysterectomy", "2025-03-11 09:00")
    records.status(cat_id, "Evaluate", "2025-03-01")
    records.status(cat_id, "Post -Op", "2025-03-11 10:00")
    shelter = shelter_of(records)
    actual = collect_sorted_rows(
        waits.add_wait_bands(waits.waits(shelter)),
        "wait_days",
        "goal_days",
        "stage",
        *waits.WAIT_BAND_COLUMNS,
    )
    assert actual == [(10, 8, "Post -Op", 0, 1, 0)]
    assert waits.waits(
        shelter, rules=Rules(wait_intakes_from=date(2025, 3, 2))
    ).isEmpty()


def test_delayed_euthanasias_cover_days_4_to_21_and_deduplicate_intakes(
    records, shelter_of
):
    for days in (3, 4, 21, 22):
        records.animal(animal_id=days)
        records.visit(days, "2025-03-01 09:00")
        records.visit(days, "2025-03-01 11:00")
        records.register(days, "Euthanasia", at("2025-03-01") + timedelta(days))
    actual = collect_sorted_rows(
        euthanasia.delayed_euthanasias(shelter_of(records)), "animal_id", "intake_time"
    )
    assert actual == [(4, "2025-03-01 09:00:00"), (21, "2025-03-01 09:00:00")]


def test_clinic_products_are_classified_and_excluded_first_line_is_not_replaced(
    records, shelter_of
):
    invoice_lines = [
        ("1", "Spay and COHAT"),
        ("2", "COHAT Neuter"),
        ("3", "Spay Pre-Anesthetic"),
        ("3", "Spay"),
        ("4", None),
    ]
    for line in invoice_lines:
        records.invoice(*line)
    records.patient("1", master_problems="Incision complications")
    records.patient("2", master_problems="Fleas", animal_name="TNR 7")
    shelter = shelter_of(records)
    complications_df = clinic.complications(
        clinic.surgeries(shelter.table("clinic_invoice")),
        shelter.table("clinic_animal"),
    )
    assert collect_sorted_rows(
        complications_df, "animal_code", "surgery_type", "comp"
    ) == [("1", "Dental", "SIC"), ("2", "Neuter", "No Comp")]


@pytest.mark.parametrize(
    ("name", "cohort"),
    [
        ("infection_cases", infection.cases),
        ("infection_intake_cohort", infection.intake_cohort),
        ("surgery_complications", adapt_surgical_cohort(surgery.complications)),
        ("stay_cohorts", partial(stays.all_stays, months=HISTORY_MONTHS)),
    ],
)
def test_whole_last_day_matches_reference_sql_with_end_of_day_bounds(
    awkward, awkward_dir, name, cohort
):
    month_end_pattern = r"(last_day\([\w.]+\)|\w+\.month_end)::TIMESTAMP"
    expected = run_sql(
        re.sub(
            month_end_pattern,
            r"(\1 + TIME '23:59:59.999999')",
            plain_sql.statement(name),
        ),
        awkward_dir,
    )
    assert_same_rows(
        tuples(
            cohort(awkward, rules=WHOLE_LAST_DAY_RULES).select(*expected.column_names)
        ),
        tuples(expected),
    )


MONTHLY_COHORTS = {
    "cases": infection.cases,
    "population": infection.population,
    "kittens": kittens.mortality_rows,
    "stays": stays.all_stays,
    "complications": adapt_surgical_cohort(surgery.complications),
    "waits": waits.waits,
}


@pytest.mark.parametrize("name", MONTHLY_COHORTS)
def test_single_month_matches_full_history_filtered_to_that_month(awkward, name):
    cohort = MONTHLY_COHORTS[name]
    february = MonthRange.single(date(2025, 2, 1))
    in_february = february.covers("report_date" if name == "stays" else "report_month")
    dfs = [
        cohort(awkward, february),
        cohort(awkward, HISTORY_MONTHS).filter(in_february),
    ]
    single_month_rows, filtered_history_rows = run_concurrently(
        awkward.spark, tuples, dfs
    )
    assert single_month_rows
    assert_same_rows(single_month_rows, filtered_history_rows)
