"""Case lists for veterinary review, and restatements of published months caused by late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.cohorts import dental, surgery
from pawledger.cohorts.surgical_records import build_surgical_records
from pawledger.functions.columns import differs
from pawledger.functions.dates import month_of
from pawledger.operators.groups import stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.session import run_concurrently
from pawledger.sources.shelter import Shelter

CASE_COLUMNS = (
    "report_month",
    "animal_id",
    "exam_treatment_id",
    "exam_condition_id",
    "surgery_type",
    "surgery_date",
    "complication",
    "occurrence",
    "name",
    "date_of_birth",
    "species",
    "sex",
    "site_group",
    "surgeon_name",
    "assistant_name",
)
ROW_ID_COLUMNS = ("exam_treatment_id", "exam_condition_id")
ROW_CONTEXT_COLUMNS = ("report_month", "animal_id", "surgery_type")

# Maps each cohort that can be restated to its builder function and the columns to compare.
RESTATED_COHORTS = {
    "surgeries_performed": (surgery.performed, surgery.PERFORMED_COLUMNS),
    "surgery_complications": (surgery.complications, surgery.COMPLICATION_COLUMNS),
    "dental_surgeries": (dental.surgeries, dental.SURGERY_COLUMNS),
    "dental_complications": (dental.complications, dental.COMPLICATION_COLUMNS),
}


def write_case_lists(
    shelter: Shelter,
    output_dir: str,
    months: MonthRange = ALL_MONTHS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write both complication numerators and the dental denominator to Parquet, and return the written rows."""
    spark = shelter.spark
    storage.claim_output_folder(spark, output_dir)
    records = build_surgical_records(shelter, months, rules, shared=True)
    case_lists = {
        "surgery_numerator": records.with_occurrence(surgery.complications(records)),
        "dental_numerator": records.with_occurrence(dental.complications(records)),
        "dental_denominator": dental.surgeries(records),
    }

    def write_case_list(name: str) -> DataFrame:
        df = case_lists[name].select(
            *(column for column in CASE_COLUMNS if column in case_lists[name].columns)
        )
        return storage.replace_parquet(
            df, f"{output_dir}/{name}", output_dir
        ).withColumn("dataset", F.lit(name))

    return stack(*run_concurrently(spark, write_case_list, case_lists)).select(
        "dataset", *CASE_COLUMNS
    )


def find_restatements(
    shelter: Shelter, months: MonthRange = ALL_MONTHS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the surgical cohort rows that differ from their state at the end of their report month.

    ``change`` is added, withdrawn or changed. For changed rows, ``changed_columns`` lists the columns that differ.
    """
    sources = [shelter, exclude_late_entries(shelter, months)]
    current_records, published_records = run_concurrently(
        shelter.spark,
        lambda source: build_surgical_records(source, months, rules, shared=True),
        sources,
    )
    diff_dfs = (
        _diff_rows(
            build_cohort(published_records), build_cohort(current_records), columns
        ).withColumn("dataset", F.lit(name))
        for name, (build_cohort, columns) in RESTATED_COHORTS.items()
    )
    return stack(*diff_dfs).select(
        "dataset", *ROW_ID_COLUMNS, *ROW_CONTEXT_COLUMNS, "change", "changed_columns"
    )


def exclude_late_entries(shelter: Shelter, months: MonthRange = ALL_MONTHS) -> Shelter:
    """Return the shelter data without treatments and diagnoses created after the end of their event month.

    No surgical cohort uses data beyond a row's month, so this single view reproduces every month as published.
    """

    def drop_late_rows(df: DataFrame, event_time_col: str) -> DataFrame:
        return df.filter(
            F.col("date_created") < F.add_months(month_of(event_time_col), 1)
        )

    return shelter.with_tables(
        exam_treatment=drop_late_rows(
            shelter.table("exam_treatment", months), "status_date_time"
        ),
        exam_condition=drop_late_rows(
            shelter.table("exam_condition"), "date_time_diagnosed"
        ),
    )


def _diff_rows(
    published_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_keys = [
        name for name in (*ROW_ID_COLUMNS, *ROW_CONTEXT_COLUMNS) if name in columns
    ]
    value_cols = sorted(set(columns) - set(join_keys))
    before_df = published_df.select(*join_keys, F.struct(*value_cols).alias("was"))
    after_df = current_df.select(*join_keys, F.struct(*value_cols).alias("now"))
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(differs(f"was.{name}", F.col(f"now.{name}")), name)
            for name in value_cols
        ),
    )
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("now"), "withdrawn")
        .when(changed_cols != "", "changed")
    )
    return (
        before_df.join(after_df, join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change"),
            F.when(change_type == "changed", changed_cols).alias("changed_columns"),
        )
        .dropna(subset="change")
    )
