"""Public clinic surgeries and their complications, derived from the invoice and patient exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import classify, differs, first_match
from pawledger.functions.dates import month_of, parse_time
from pawledger.functions.labels import species_group
from pawledger.functions.text import matches_pattern
from pawledger.operators.densify import compute_group_percentages
from pawledger.operators.groups import first_per_group, stack
from pawledger.operators.months import MonthRange
from pawledger.operators.skew import hot_key_join

# Product name keywords that identify a surgery, in priority order.
SURGERY_TYPE_BY_KEYWORD = {
    "Neuter": vocab.NEUTER,
    "COHAT": vocab.DENTAL,
    "Spay": vocab.SPAY,
}

# Staff and business names that identify the software vendor's test records.
TEST_STAFF = "Vendor Support"
TEST_BUSINESS = "Vendor Software Support"

# Regex patterns for trap-neuter-return (TNR) patients and products, and for pre-surgical exams.
FERAL_PATIENT_MARKER = "TNR"
FERAL_RECORD_PATTERN = "^Queensv|TNR"
FERAL_VARIANTS_PATTERN = "TN|(?i:tnr)"
PRE_SURGICAL_EXAM = "Pre-Anestheti"

# Complication categories, matched against the full text of a patient's problem list.
NO_PROBLEMS = "No Complications"
NO_COMPLICATION = "No Comp"
OTHER_PROBLEMS = "Others"
PROBLEM_CLASSES = {
    "SIC": ("Surgical complication", "Incision complications"),
    "Anest": ("Anesthetic complication",),
    vocab.MULTIPLE: (
        "Surgical complication,Pyometra,Dehiscence, dental,COHAT 1-2",
        "Vomiting,Surgical complication,Anesthetic arrest,Anemia",
        "Vomiting,Surgical complication,Arrest, anesthetic,Anemia",
    ),
    NO_COMPLICATION: (NO_PROBLEMS,),
}

PATIENT_SURGERY_KEYS = ("animal_code", "surgery_type")
SURGERY_DETAIL_COLUMNS = (
    "invoice_time",
    "department",
    "business_name",
    "animal_code",
    "patient_name",
    "species",
    "product_name",
    "staff",
    "surgery_type",
)


def surgeries(invoice_lines: DataFrame) -> DataFrame:
    """Return each patient's first spay, neuter and dental invoice line, excluding TNR and test records."""
    return get_first_surgery_lines(invoice_lines).filter(is_reported())


def get_first_surgery_lines(
    invoice_lines: DataFrame, order: str = "line_id"
) -> DataFrame:
    """Deduplicate surgery lines to the first by ``order`` for each patient and surgery type.

    Does not apply the ``is_reported`` filter. Supports both batch and streaming DataFrames.
    """
    product = F.col("product_name")
    surgery_type = first_match(
        (product.contains(keyword), label)
        for keyword, label in SURGERY_TYPE_BY_KEYWORD.items()
    )
    candidates = (
        invoice_lines.withColumns(
            {
                "staff": staff(),
                "surgery_type": surgery_type,
                "invoice_time": parse_time("invoice_date"),
            }
        )
        .filter(F.col("surgery_type").isNotNull() & (F.col("staff") != TEST_STAFF))
        .filter(
            differs("business_name", TEST_BUSINESS)
            & ~matches_pattern("patient_name", FERAL_PATIENT_MARKER)
        )
        .select(*dict.fromkeys(("line_id", *SURGERY_DETAIL_COLUMNS, order)))
    )
    return first_per_group(candidates, PATIENT_SURGERY_KEYS, [order]).select(
        *candidates.columns
    )


def is_reported() -> Column:
    """Return a predicate that excludes TNR variants and pre-surgical exams.

    It is applied after deduplication, so an excluded first line is not replaced by a later one for that patient.
    """
    return ~(
        matches_pattern("patient_name", FERAL_VARIANTS_PATTERN)
        | matches_pattern("product_name", FERAL_VARIANTS_PATTERN)
        | matches_pattern("product_name", PRE_SURGICAL_EXAM)
    )


def staff() -> Column:
    """Return the vet on an invoice line, falling back to the case owner."""
    return F.coalesce("staff_member", "case_owner")


def complications(surgeries_df: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """Return one row per surgery and patient problem list, or a single no-complication row if there is no list.

    Uses an inner join plus an anti join, because a left join's outer side could not be split for a skewed
    ``animal_code``.
    """
    non_null_lines = patient_lines.dropna(subset=["animal_code", "master_problems"])
    problems = non_null_lines.filter(
        ~matches_pattern("animal_name", FERAL_RECORD_PATTERN)
    ).select(
        "animal_code", "master_problems", F.col("line_id").alias("patient_line_id")
    )
    unmatched_surgeries = surgeries_df.join(
        problems.select("animal_code").distinct(), "animal_code", "left_anti"
    )
    return (
        stack(
            hot_key_join(problems, surgeries_df, ["animal_code"]), unmatched_surgeries
        )
        .fillna({"master_problems": NO_PROBLEMS})
        .withColumn(
            "comp", classify("master_problems", PROBLEM_CLASSES, default=OTHER_PROBLEMS)
        )
        .select(
            "line_id",
            "patient_line_id",
            *SURGERY_DETAIL_COLUMNS,
            "master_problems",
            "comp",
        )
    )


def compute_complication_shares(
    complications_df: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute the percentage of spays and of neuters with and without complications, by species group and month."""
    derived_columns = {
        "species_group": species_group("species"),
        "surgery_month": month_of("invoice_time"),
        "comp_type": F.when(
            F.col("comp") == NO_COMPLICATION, NO_COMPLICATION
        ).otherwise(vocab.COMP),
    }
    sterilisations = complications_df.filter(
        F.col("surgery_type").isin(vocab.SPAY, vocab.NEUTER)
        & months.covers("invoice_time")
    )
    return compute_group_percentages(
        sterilisations.withColumns(derived_columns),
        group=["species_group", "surgery_type", "surgery_month"],
        kind="comp_type",
        count="surgeries",
    )
