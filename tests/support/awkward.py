"""Generate a small synthetic shelter dataset dominated by edge cases.

Timestamps cluster around month ends and report thresholds, so ties and exact boundary values are
common. Any optional field may be null, foreign keys may be orphaned, rows are duplicated, and events
are skewed toward one animal and one location. The malformed dates and unusual strings are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pawledger import vocabulary as vocab
from pawledger.cohorts.clinic import PROBLEM_CLASSES
from pawledger.operators.months import shift_month
from tests.support.records import SURGERIES, Records

NONEXISTENT_ID = 999_999_999
DAY_OFFSETS = (
    -366,
    -365,
    -153,
    -31,
    -9,
    -4,
    -2,
    -1,
    -1,
    -1,
    0,
    0,
    0,
    1,
    2,
    3,
    4,
    7,
    8,
    14,
    15,
    20,
    21,
    29,
    30,
    45,
)
LARGE_DAY_OFFSETS = (-1827, -1826, -1825, 60, 90, 120, 364, 365, 366)
TIMES_OF_DAY = (
    *[timedelta()] * 3,
    timedelta(milliseconds=1),
    timedelta(hours=9),
    timedelta(seconds=86_399),
)
AGES_IN_DAYS = (-10, 0, 6, 13, 20, 27, 44, 50, 88, 137, 140, 146, 400, 2000)
INTAKE_TYPES = (*vocab.SHELTER_INTAKES * 3, "ServiceIn", "stray ", "STRAY")
OUTCOMES = (
    *vocab.LIVE_OUTCOMES,
    *vocab.FATAL_OUTCOMES,
    "Adoption",
    "Missing",
    "adoption",
    None,
)
STAGES = (
    "Evaluate",
    "Evaluate",
    "Post -Op",
    "Released",
    "Bite Quarantine",
    "Surgery Needed",
    "Available",
)
CONDITIONS = (
    *(condition for disease in vocab.DISEASES for condition in disease.conditions),
    *vocab.ALL_COMPLICATIONS * 3,
    *("Fleas", "fleas ", "Diarrhea, chronic"),
)
MEDICATIONS = (
    *SURGERIES,
    *SURGERIES[:2],
    "COHAT",
    "Dewormer",
    "dewormer",
    "Orchidectomy ",
)
LOCATIONS = (
    *["Fosters"] * 6,
    *["Off Site Clinic"] * 4,
    *["Ward"] * 8,
    "fosters ",
    *(f"Pen {n}" for n in range(30)),
)
PRODUCTS = (
    *(
        "Spay - Standard",
        "Neuter - Standard",
        "COHAT Level 1",
        "Spay and COHAT",
        "Spay/Neuter Deposit",
    )
    * 2,
    *(
        "Spay tNr",
        "Neuter Pre-Anesthetic",
        'Cone 10"',
        "Spay 50\\100 ml\\",
        'Neuter, "late"\nsee note',
    ),
    *("Spay\r\nsecond line", "Neuter\rsecond line", ' Spay \\"x\\" ', "", "#1", '""'),
)
PET_NAMES = (
    "Mox",
    " mox",
    "MOX ",
    "Ünï 小豆",
    "ünï 小豆",
    "Pip",
    "Bo",
    "TNR 4",
    "Queensview 2",
    "CATNIP",
    "",
    " ",
)
PROBLEMS = (
    *(text for texts in PROBLEM_CLASSES.values() for text in texts),
    *(
        "fleas,FLEAS",
        " Fleas ,,Otitis",
        "Dehiscence, dental",
        "surgical complication",
        ",",
        "ÖDEM,Ödem",
    ),
)
MALFORMED_TIMESTAMPS = (
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-3-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "",
)
MALFORMED_DATES = ("2025-02-30", "2025-3-1", " 2025-03-01", "never")


class _EdgeCaseGenerator:
    def __init__(self, seed: int, animals: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.records = records = Records()
        self.free_ids = iter(self.random.sample(range(1_000, 200_000), 150_000))
        names = (("Ada", "Vole"), ("Ada", "Vole"), ("Ben", None), ("Cy", "Wren"))
        self.staff = [records.person(*name) for name in names] + [NONEXISTENT_ID]
        self.twin_condition = records.add(
            "ref_code", kind="condition", label="URI, feline"
        )
        self.twin_place = records.add("ref_locations", location="Fosters")
        records.add("ref_code", kind="surgery", label="Biopsy")
        skewed_animal_id = records.animal(
            "Cat", "2024-11-20", animal_id=next(self.free_ids), name="Group", sex="U"
        )
        for i in range(animals):
            self.anchor = self._month_start()
            self._history(self._animal())
            if i % 3 == 0:
                self._history(skewed_animal_id)
        self._clinic(animals)
        for table in (
            "intake_status_history",
            "outcome_record",
            "history_status",
            "history_location",
        ):
            records.rows[table] += self.random.sample(
                records.rows[table], len(records.rows[table]) // 10
            )
        for rows in records.rows.values():
            self.random.shuffle(rows)

    def _maybe(self, value, null_rate: float = 0.05):
        return None if self.random.random() < null_rate else value

    def _month_start(self) -> datetime:
        recent_offset = self.random.randrange(18)
        month = shift_month(
            date(2024, 8, 1), self.pick([*[recent_offset] * 8, -5, -67, -91])
        )
        return datetime(month.year, month.month, 1)

    def _time(self, null_rate: float = 0.04) -> datetime | None:
        offsets = LARGE_DAY_OFFSETS if self.random.random() < 0.12 else DAY_OFFSETS
        return self._maybe(
            self.anchor + timedelta(days=self.pick(offsets)) + self.pick(TIMES_OF_DAY),
            null_rate,
        )

    def _entered(self, event_time: datetime | None) -> datetime | None:
        return event_time if self.random.random() < 0.6 else self._time()

    def _some(self, max_count: int) -> range:
        return range(self.random.randint(0, max_count))

    def _animal(self) -> int:
        if self.random.random() < 0.03:
            return next(self.free_ids)
        return self.records.animal(
            self._maybe(
                self.pick(
                    [*["Cat"] * 8, *["Dog"] * 4, "Rabbit", "Bird", NONEXISTENT_ID]
                ),
                0.02,
            ),
            self._maybe(
                self.anchor
                - timedelta(days=self.pick(AGES_IN_DAYS))
                + self.pick(TIMES_OF_DAY)
            ),
            animal_id=next(self.free_ids),
            name=self._maybe(self.pick(PET_NAMES)),
            sex=self._maybe(self.pick("MFUU")),
        )

    def _history(self, animal_id: int) -> None:
        records = self.records
        pick = self.pick
        maybe_null = self._maybe
        random_time = self._time
        visit_ids = [NONEXISTENT_ID, None]
        for _ in self._some(4):
            intake_time = random_time()
            outcome_time = random_time(0.25)
            if intake_time and outcome_time and self.random.random() < 0.85:
                intake_time, outcome_time = sorted((intake_time, outcome_time))
            row = {
                "in_primary_key": next(self.free_ids),
                "intake_sub_type": maybe_null(pick(["Found", "Moving"])),
            }
            intake_status = pick([*["Completed"] * 6, "Pending", None])
            visit_ids += [
                records.visit(
                    animal_id,
                    intake_time,
                    outcome_time,
                    pick(OUTCOMES),
                    maybe_null(pick(INTAKE_TYPES)),
                    intake_status,
                    **row,
                )
            ] * 4
        for _ in self._some(3):
            records.register(
                animal_id,
                pick(["Adoption", "Adoption", "Euthanasia"]),
                random_time(0.1),
            )
        for _ in self._some(10):
            records.status(
                animal_id,
                maybe_null(pick([*STAGES * 2, NONEXISTENT_ID])),
                random_time(),
                maybe_null(pick("AAAAIIa")),
                pick(visit_ids),
            )
        for _ in self._some(6):
            records.move(
                animal_id,
                maybe_null(pick([*LOCATIONS, self.twin_place, NONEXISTENT_ID])),
                random_time(),
            )
        for _ in self._some(9):
            diagnosis_time = random_time()
            condition = maybe_null(
                pick([*CONDITIONS, self.twin_condition, NONEXISTENT_ID])
            )
            row = {"exam_condition_id": next(self.free_ids), "exam_id": pick((1, 2, 3))}
            records.diagnosis(
                animal_id,
                condition,
                diagnosis_time,
                date_created=self._entered(diagnosis_time),
                **row,
            )
        treatment_time = random_time()
        for _ in self._some(8):
            treatment_time = pick([treatment_time, random_time()])
            row = {
                "exam_treatment_id": next(self.free_ids),
                "exam_id": pick((1, 1, 2)),
                "treatment_id": maybe_null(1),
            }
            row |= {
                "performed_by": maybe_null(pick(self.staff)),
                "assistant_id": maybe_null(pick(self.staff), 0.5),
            }
            site = maybe_null(
                pick(
                    [
                        *["Main Shelter"] * 8,
                        "Rescue Clinic",
                        "Mobile Unit",
                        NONEXISTENT_ID,
                    ]
                )
            )
            records.treatment(
                animal_id,
                maybe_null(pick(MEDICATIONS)),
                treatment_time,
                site,
                date_created=self._entered(treatment_time),
                **row,
            )

    def _clinic(self, num_patients: int) -> None:
        pick, maybe_null = self.pick, self._maybe
        patient_codes = [
            *map(str, range(num_patients)),
            *["500000"] * (num_patients // 3),
            "7.0",
            " 7",
            "",
        ]
        quarters = ("2025-03-31", "2025-06-30", "2025-09-30", "2025-12-31 (2) 100%+")
        invoice_files = [
            *(f"Invoice Lines-{day}.csv" for day in quarters),
            "Invoice (old).csv",
            "Invoice Lines-x.txt",
        ]
        for _ in range(num_patients * 4):
            self.anchor = self._month_start()
            valid_timestamp = f"{self._time(0):%Y-%m-%d %H:%M:%S}"
            self.records.invoice(
                maybe_null(pick(patient_codes)),
                maybe_null(pick(PRODUCTS)),
                line_id=next(self.free_ids),
                source_file=pick(invoice_files),
                invoice_date=maybe_null(
                    pick([*[valid_timestamp] * 30, *MALFORMED_TIMESTAMPS])
                ),
                department=maybe_null("Surgery"),
                business_name=maybe_null(
                    pick([*["North"] * 9, "Vendor Software Support"])
                ),
                patient_name=maybe_null(pick(PET_NAMES)),
                species=maybe_null(pick(["Cat", "Dog", "Special Species"])),
                staff_member=maybe_null(
                    pick([*["Dr. Vole"] * 6, "dr. vole ", "", "Vendor Support"]), 0.3
                ),
                case_owner=maybe_null("Dr. Wren", 0.3),
            )
        for _ in range(num_patients * 2):
            self.records.patient(
                maybe_null(pick(patient_codes)),
                line_id=next(self.free_ids),
                source_file=f"Animals-{pick(quarters)}.csv",
                animal_name=maybe_null(pick(PET_NAMES)),
                species=maybe_null(pick(["Cat", "cat ", "Dog"])),
                owner_first_name=maybe_null(pick(["Jo", "JO", "Al"])),
                owner_last_name=maybe_null(
                    f"Family {self.random.randrange(num_patients // 20)}"
                ),
                master_problems=maybe_null(pick(PROBLEMS), 0.4),
                last_visit=maybe_null(
                    pick(
                        [
                            *["2025-01-05", "2025-06-30", "2024-02-29"] * 3,
                            *MALFORMED_DATES,
                        ]
                    )
                ),
            )


def generate_edge_case_records(seed: int = 1, animals: int = 900) -> Records:
    """Generate edge-case records. The output is deterministic for a given seed."""
    return _EdgeCaseGenerator(seed, animals).records
