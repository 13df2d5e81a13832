"""Tests for fuzzy name matching, cohort attrition, string collation and infection care analytics."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.analytics.infection_care import case_treatments, stay_comparison
from pawledger.audits.attrition import audit_attrition, visit_fates
from pawledger.audits.mistyped import find_nearest_surgery_names, correct_surgery_names
from pawledger.audits.text_comparison import compute_collation_impact
from pawledger.cohorts import infection
from pawledger.functions.text import collation_safe_min_max
from pawledger.sources.spellings import (
    DATABASE_COLLATION,
    with_collation,
    get_min_spellings,
)
from tests.support.compare import assert_same_frames, collect_sorted_rows
from tests.support.plans import sum_plan_metric


def test_misspelled_names_match_nearest_surgery_by_edit_distance(records, shelter_of):
    records.code("surgery", "Biopsi")
    # These names are deliberately misspelled.
    expected_matches = {
        " BIOPSY : left ear": ("Biopsy", 0),
        "Biops🐾": ("Biopsi", 1),
        "Bopsé": ("Biopsi", 2),
        "Bio": (None, None),
        "cohta": (None, None),
        "COHAT\t": ("COHAT", 1),
        "Ovariohistrectomy": ("Ovariohysterectomy", 2),
        "": (None, None),
    }
    for name in (*expected_matches, "Biopsy", "COHAT", None):
        for animal in (1, 1, 2):
            records.treatment(animal, name, "2025-03-04")
    shelter = shelter_of(records)
    assert collect_sorted_rows(find_nearest_surgery_names(shelter)) == sorted(
        (name, 3, 2, *match) for name, match in expected_matches.items()
    )
    corrected_df = correct_surgery_names(shelter, max_edits=1).surgeries()
    assert collect_sorted_rows(corrected_df.groupBy("medication").count()) == [
        ("Biopsi", 3),
        ("Biopsy", 6),
    ]


def test_attrition_reports_first_matching_exclusion_rule(
    spark, records, shelter_of, tmp_path
):
    cat = records.animal()
    infected_cat = records.animal()
    records.diagnosis(infected_cat, "URI, feline", "2025-03-13")
    expected_reasons = {
        records.visit(records.animal("Rabbit"), "2025-03-31", kind=None): "other_type",
        records.visit(404, "2025-03-31"): "other_species",
        records.visit(records.animal(born=None), "2025-03-31"): "no_birth_date",
        records.visit(cat, "2025-03-31", step="Pending"): "month_end",
        records.visit(infected_cat, "2025-03-10", step="Pending"): "not_completed",
        records.visit(infected_cat, "2025-03-01"): "arrived_infected",
        records.visit(cat, "2025-03-20"): "repeat_intake",
    }
    records.visit(cat, "2025-03-20")
    records.visit(cat, None)
    counts_df = audit_attrition(
        shelter_of(records), str(tmp_path), diseases=[vocab.URI]
    )
    assert collect_sorted_rows(counts_df, "reason", "visits") == [
        (reason, 1) for reason in sorted([*expected_reasons.values(), "counted"])
    ]
    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/visits/left_out=true"),
                "in_primary_key",
                "reason",
            )
        )
        == expected_reasons
    )


def test_counted_visits_match_intake_cohort(awkward):
    counted_df = visit_fates(awkward).filter("reason = 'counted'")
    assert_same_frames(counted_df, infection.intake_cohort(awkward).drop("species"))


def test_collation_affects_matching_grouping_and_max_intake_type(records, shelter_of):
    records.code("surgery", "BIOPSY ")
    cat = records.animal()
    other_cat = records.animal("cat ")
    for animal, intake_type in (
        (cat, "[Return]"),
        (cat, "Stray"),
        (other_cat, "STRAY  "),
        (other_cat, " Stray"),
        (other_cat, "Stráy"),
    ):
        records.visit(animal, "2025-03-01", kind=intake_type)
    for animal, condition in (
        (cat, "URI, feline"),
        (cat, "uri, FELINE"),
        (other_cat, "URI, feline"),
    ):
        records.diagnosis(animal, condition, "2025-03-20")
    for name in ("Biopsy", "biopsy", "Biopsy\t"):
        records.treatment(cat, name, "2025-03-31 09:00")
    assert collect_sorted_rows(
        compute_collation_impact(shelter_of(records)).drop("report_month")
    ) == [
        ("case_sources", "Stray", 0, 2, 2),
        ("case_sources", "[Return]", 1, 0, -1),
        ("cases", "URI, feline", 1, 2, 1),
        ("intakes", "Stray", 1, 2, 1),
        ("intakes", "[Return]", 1, 1, 0),
        ("surgeries", "BIOPSY ", 0, 2, 2),
        ("surgeries", "Biopsy", 1, 0, -1),
    ]


def test_collated_group_by_join_and_min_max_match_python_reference(records, shelter_of):
    def normalize(text: str) -> str:
        return text.lower().rstrip(" ")

    rng = random.Random(1)
    names = ["".join(rng.choices("aAéÉ[ ", k=rng.randrange(4))) for _ in range(400)]
    for name in names:
        records.animal(name=name)
    shelter = shelter_of(records)
    animals_df = with_collation(shelter).table("animal")
    spellings_df = get_min_spellings(
        shelter.table("animal"), "name", DATABASE_COLLATION
    )
    result_df = animals_df.groupBy("name").count().join(spellings_df, "name")
    counts = Counter(map(normalize, names))
    assert dict(collect_sorted_rows(result_df, "spelling", "count")) == {
        min(n for n in names if normalize(n) == key): counts[key] for key in counts
    }
    min_max = animals_df.agg(
        collation_safe_min_max(F.min, "name"), collation_safe_min_max(F.max, "name")
    ).first()
    assert list(map(normalize, min_max)) == [min(counts), max(counts)]


def test_doses_are_attributed_to_every_case_within_two_weeks(records, shelter_of):
    treated = records.animal()
    untreated = records.animal()
    for animal, day in (
        (treated, "2025-03-25"),
        (treated, "2025-04-02"),
        (untreated, "2025-03-25"),
    ):
        records.visit(animal, "2025-03-01")
        records.diagnosis(animal, "URI, feline", f"{day} 12:00")
    for time in (
        "2025-03-24 23:00",
        "2025-03-25 08:00",
        "2025-03-25 08:00",
        "2025-04-08 23:00",
        "2025-04-17",
        None,
    ):
        records.treatment(treated, "Doxycycline", time)
    assert collect_sorted_rows(case_treatments(shelter_of(records))) == [
        ("uri", 2025, "Cat", "Doxycycline", 3, 2, 3, 200 / 3, 3.0)
    ]


def test_cases_are_not_broadcast_per_treatment_day(records, shelter_of):
    num_cases = 50
    for _ in range(num_cases):
        animal = records.animal()
        records.visit(animal, "2025-03-01")
        records.diagnosis(animal, "URI, feline", "2025-03-25 12:00")
        for minute in range(60):
            records.treatment(animal, "Doxycycline", f"2025-04-01 08:{minute:02}")
    treatments_df = case_treatments(shelter_of(records))
    assert (
        sum_plan_metric(treatments_df, "BroadcastExchange", "numOutputRows")
        < 2 * num_cases
    )
    assert collect_sorted_rows(treatments_df) == [
        (
            "uri",
            2025,
            "Cat",
            "Doxycycline",
            num_cases,
            num_cases,
            60 * num_cases,
            100.0,
            7.0,
        )
    ]


def test_controls_are_in_care_and_healthy_on_onset_day(records, shelter_of):
    # Only the first two animals are cases, and the second is also a control for the first.
    for stay_days, onset_days in (
        (20, 5),
        (12, 10),
        (5, None),
        (4, None),
        (30, 0),
        (7, 8),
    ):
        animal = records.animal()
        records.visit(animal, "2025-03-01 10:00", f"2025-03-{1 + stay_days:02} 09:00")
        if onset_days is not None:
            records.diagnosis(
                animal, "URI, feline", f"2025-03-{1 + onset_days:02} 08:00"
            )
    assert collect_sorted_rows(stay_comparison(shelter_of(records))) == [
        ("uri", 2025, "Cat", 2, 1, 20.0, (12 + 5 + 7) / 3)
    ]
