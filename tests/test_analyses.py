"""Tests for analyses with no plain SQL equivalent, checked against brute-force results and error bounds."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pawledger import plain_sql
from pawledger import vocabulary as vocab
from pawledger.analytics import contacts, diagnoses, stages
from pawledger.operators.months import shift_month
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_queries,
    run_sql,
    tuples,
)
from tests.support.records import at


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    graph_queries = (
        "ringworm_contact_rings",
        "outbreak_clusters",
        "clinic_patient_linkage",
        "stage_time_to_release",
    )
    approx_queries = (
        "approx_animals_by_stage",
        "approx_stay_quantiles",
        "approx_catch_all_records",
    )
    return run_queries(
        spark, data_dir, *graph_queries, *approx_queries, "surgery_audit_sample"
    )


def fetch_rows(sql: str, data_dir: str, *cte_names: str) -> list[tuple]:
    prefix = (
        "WITH "
        + ", ".join(f"{name} AS ({plain_sql.statement(name)})" for name in cte_names)
        if cte_names
        else ""
    )
    return tuples(run_sql(f"{prefix} {sql}", data_dir))


def grouped(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_ringworm_contact_rings_match_brute_force(results, data_dir):
    contacts_sql = """
        SELECT a.animal_id, b.animal_id FROM room_stays a JOIN room_stays b
        ON a.location_id = b.location_id AND a.start_time < b.end_time AND b.start_time < a.end_time"""
    cases = fetch_rows(
        "SELECT animal_id FROM disease_diagnoses WHERE disease = 'ringworm'",
        data_dir,
        "disease_diagnoses",
    )
    adjacency = brute_force.build_adjacency(
        fetch_rows(contacts_sql, data_dir, "room_stays")
    )
    rings = brute_force.nearest((animal for (animal,) in cases), adjacency)
    expected = [(animal, ring, case) for animal, (ring, case) in rings.items()]
    assert_same_rows(tuples(results["ringworm_contact_rings"]), expected)


def test_outbreak_clusters_match_brute_force(results, data_dir):
    diagnosis_locations_sql = """
        SELECT d.exam_condition_id, d.animal_id, d.disease, d.date_time_diagnosed,
               CASE WHEN s.location NOT IN ('Fosters', 'Off Site Clinic') THEN s.location_id END
        FROM disease_diagnoses d
        ASOF LEFT JOIN location_stays s ON s.animal_id = d.animal_id AND d.date_time_diagnosed >= s.start_time
        WHERE d.date_time_diagnosed IS NOT NULL"""
    cases = fetch_rows(
        diagnosis_locations_sql, data_dir, "disease_diagnoses", "location_stays"
    )
    by_animal = grouped(
        ((disease, animal), (id_, time.date()))
        for id_, animal, disease, time, _ in cases
    )
    by_room = grouped(
        ((disease, room), (id_, time.date()))
        for id_, _, disease, time, room in cases
        if room
    )
    edges = [
        (src, dst)
        for group in (*by_animal.values(), *by_room.values())
        for (src, src_date), (dst, dst_date) in combinations(group, 2)
        if abs((src_date - dst_date).days) <= 14
    ]
    cluster_ids = brute_force.components((row[0] for row in cases), edges)
    animals, times = (
        grouped((cluster_ids[row[0]], row[field]) for row in cases) for field in (1, 3)
    )
    expected = [
        (
            id_,
            animal,
            disease,
            cluster_ids[id_],
            len(set(animals[cluster_ids[id_]])),
            min(times[cluster_ids[id_]]),
        )
        for id_, animal, disease, _, _ in cases
    ]
    assert_same_rows(tuples(results["outbreak_clusters"]), expected)


def test_clinic_patient_linkage_matches_brute_force(results, data_dir):
    patients_sql = """
        SELECT animal_code, animal_name, species, owner_first_name, owner_last_name
        FROM clinic_animal WHERE animal_code IS NOT NULL"""
    rows = fetch_rows(patients_sql, data_dir)
    by_match_key = grouped(
        (tuple((name or "").strip(" ").lower() for name in names), code)
        for code, *names in rows
    )
    edges = [
        pair
        for match_key, codes in by_match_key.items()
        if all(match_key)
        for pair in combinations(codes, 2)
    ]
    patient_ids = brute_force.components({row[0] for row in rows}, edges)
    component_sizes = Counter(patient_ids.values())
    expected = [
        (code, patient_id, component_sizes[patient_id])
        for code, patient_id in patient_ids.items()
    ]
    assert_same_rows(tuples(results["clinic_patient_linkage"]), expected)


def test_exposures_count_more_sources_than_fit_in_one_bitmask(records, shelter_of):
    for animal in range(1, 151):
        records.move(animal, "Ward", "2025-03-01")
        records.move(animal, "Isolation", "2025-03-03")
        records.visit(animal, "2025-03-01", "2025-03-05", "Died")
        if animal > 1:
            records.diagnosis(animal, "Parvovirus, canine", "2025-03-02")
    exposures_df = contacts.find_parvo_exposures(shelter_of(records))
    assert Counter(
        collect_sorted_rows(exposures_df, "source_animals", "rooms", "fell_ill")
    ) == {(149, 2, False): 1, (148, 2, True): 149}


def test_no_exposures_without_overlapping_room_stays(records, shelter_of):
    for animal, intake_time, outcome_time in (
        (1, "2025-03-01", "2025-03-05"),
        (2, "2025-03-05", "2025-03-09"),
    ):
        records.move(animal, "Ward", intake_time)
        records.visit(animal, intake_time, outcome_time, "Died")
        records.diagnosis(animal, "Parvovirus, canine", intake_time)
    assert contacts.find_parvo_exposures(shelter_of(records)).isEmpty()


def test_rechecks_do_not_extend_washout_period(records, shelter_of):
    for day in ("01-01", "01-16", "01-31", "02-15", "02-21", "02-21"):
        records.diagnosis(1, "Diarrhea", at(f"2025-{day}"))
    cases = collect_sorted_rows(
        diagnoses.find_incident_cases(shelter_of(records)),
        "case_number",
        "case_date",
        "rechecks",
    )
    assert cases == [(1, "2025-01-01", 1), (2, "2025-01-31", 1), (3, "2025-02-21", 1)]


def test_time_to_release_satisfies_markov_chain_equations(results, data_dir):
    transitions_sql = (
        "SELECT from_stage, to_stage, probability, mean_days FROM stage_transitions"
    )
    transitions = fetch_rows(transitions_sql, data_dir, "stage_transitions")
    solution = {
        stage: estimates
        for stage, *estimates in tuples(results["stage_time_to_release"])
    }
    assert set(solution) == {
        stage for transition in transitions for stage in transition[:2]
    }
    for stage, estimates in solution.items():
        outgoing = [
            transition[1:]
            for transition in transitions
            if transition[0] == stage != vocab.RELEASED
        ]
        steps = sum(
            probability * (1 + solution[to_stage][0])
            for to_stage, probability, _ in outgoing
        )
        days = sum(
            probability * (mean_days + solution[to_stage][1])
            for to_stage, probability, mean_days in outgoing
        )
        assert estimates == pytest.approx([steps, days])


def test_time_to_release_is_null_when_closed_cycle_is_reachable(spark):
    transitions = [("a", "Released", 1.0, 2.0), ("Released", "x", 1.0, 9.0)]
    transitions += [("b", "a", 0.5, 1.0), ("b", "dead end", 0.5, 3.0)]
    transitions += [
        ("c", "a", 0.9, 1.0),
        ("c", "x", 0.1, 1.0),
        ("x", "y", 1.0, 1.0),
        ("y", "x", 1.0, 1.0),
    ]
    df = spark.createDataFrame(
        transitions,
        "from_stage string, to_stage string, probability double, mean_days double",
    )
    assert collect_sorted_rows(stages.estimate_time_to_release(df)) == [
        *[("Released", 0.0, 0.0), ("a", 1.0, 2.0), ("b", 1.5, 3.0), ("c", None, None)],
        *[("dead end", 0.0, 0.0), ("x", None, None), ("y", None, None)],
    ]


def test_approx_animals_by_stage_are_within_five_percent(results, data_dir):
    months_sql = """
        SELECT label, date_trunc('month', last_updated)::DATE, list(animal_id)
        FROM history_status JOIN ref_code ON code_id = stage_id WHERE last_updated IS NOT NULL GROUP BY ALL"""
    animal_ids = {
        (stage, month): animals
        for stage, month, animals in fetch_rows(months_sql, data_dir)
    }
    estimates = tuples(results["approx_animals_by_stage"])
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(animals)) for key, animals in animal_ids.items()
    )
    for stage, month, _, *counts in estimates:
        for estimate, window_months in zip(counts, (1, 12)):
            exact = len(
                {
                    animal
                    for lag in range(window_months)
                    for animal in animal_ids.get((stage, shift_month(month, -lag)), ())
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_stay_quantiles_are_within_half_percent_rank_error(results, data_dir):
    hours_sql = """
        SELECT species, outcome_type, list_sort(list(epoch(tout_date_created - tin_date_created) / 3600))
        FROM txn_visit JOIN known_animals USING (animal_id)
        WHERE outcome_type IS NOT NULL AND tout_date_created >= tin_date_created GROUP BY ALL"""
    durations = {
        (species, outcome): hours
        for species, outcome, hours in fetch_rows(hours_sql, data_dir, "known_animals")
    }
    estimates = tuples(results["approx_stay_quantiles"])
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(hours)) for key, hours in durations.items()
    )
    for species, outcome, n, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            low = max(math.floor((probability - 0.005) * n), 1)
            high = min(math.ceil((probability + 0.005) * n), n)
            assert (
                durations[species, outcome][low - 1] - 1e-9
                <= estimate
                <= durations[species, outcome][high - 1] + 1e-9
            )


def test_catch_all_records_match_keys_with_at_least_one_percent_of_rows(
    results, data_dir
):
    expected = []
    for table in (
        "history_status",
        "history_location",
        "exam_condition",
        "exam_treatment",
        "clinic_invoice",
    ):
        key = "animal_code" if table == "clinic_invoice" else "animal_id"
        counts = Counter(
            str(value)
            for (value,) in fetch_rows(
                f"SELECT {key} FROM {table} WHERE {key} NOTNULL", data_dir
            )
        )
        expected += [
            (table, value, n, counts.total())
            for value, n in counts.items()
            if 100 * n >= counts.total()
        ]
    assert expected
    assert_same_rows(tuples(results["approx_catch_all_records"]), expected)


def test_surgery_audit_sample_is_reproducible(results, data_dir):
    strata_sql = """
        SELECT performed_by, year(status_date_time), list(exam_treatment_id) FROM exam_treatment
        WHERE medication IN (SELECT label FROM ref_code WHERE kind = 'surgery')
          AND performed_by IS NOT NULL AND status_date_time IS NOT NULL GROUP BY ALL"""
    expected = []
    for surgeon, year, ids in fetch_rows(strata_sql, data_dir):
        sample = sorted(
            ids, key=lambda id_: hashlib.sha256(f"audit:{id_}".encode()).hexdigest()
        )[:5]
        expected += [
            (id_, surgeon, year, n, len(ids), len(ids) / len(sample))
            for n, id_ in enumerate(sample, start=1)
        ]
    assert_same_rows(tuples(results["surgery_audit_sample"]), expected)
