"""Wait times from intake to spay, neuter or dental surgery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import classify, flag, translate
from pawledger.functions.dates import Cutoff, days_between, month_of, weeks_between
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.densify import (
    find_empty_cells,
    expand_dimensions,
    build_observed_grid,
)
from pawledger.operators.groups import first_per_group, stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize

# Younger animals are excluded: they wait because they are too small for surgery, not because of limited capacity.
MIN_INTAKE_AGE_WEEKS = 7

WAIT_KEYS = ("report_month", "animal_id", "surgery_category")
WAIT_BAND_COLUMNS = ("lt_10", "from_10_to_20", "gt_20")


def waits(
    shelter: Shelter, months: MonthRange = ALL_MONTHS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first surgery per month, animal and category, with the days since the latest prior intake."""
    cutoff = rules.cutoff(Cutoff.BEFORE_LAST_DAY)
    sort_columns = ("surgery_time", "medication")
    surgeries = materialize(
        _get_tracked_surgeries(shelter, months, cutoff), "measured-surgeries"
    )
    shelter = shelter.sieved(surgeries, "animal", "txn_visit", "history_status")
    animals = shelter.animals_of_known_age(*vocab.CATS_AND_DOGS, vocab.RABBIT)
    return (
        _join_latest_intake(surgeries, shelter, months, rules)
        .transform(first_per_group, [*WAIT_KEYS, "intake_date"], sort_columns)
        .join(
            _get_surgical_stage_times(shelter, months, cutoff),
            ["animal_id", "report_month"],
        )
        .join(animals.drop("name"), "animal_id")
        .withColumn("intake_age", weeks_between("birth_date", "intake_date"))
        .filter(F.col("intake_age") >= MIN_INTAKE_AGE_WEEKS)
        .transform(first_per_group, WAIT_KEYS, sort_columns)
        .join(animals.select("animal_id", "name"), "animal_id")
        .withColumns(
            {
                "wait_days": days_between("intake_time", "surgery_time"),
                "goal_days": _goal_days(),
            }
        )
        .select(
            *WAIT_KEYS,
            "name",
            "species",
            "birth_date",
            "medication",
            "surgery_time",
            "intake_type",
            "intake_time",
            "intake_age",
            "stage",
            "stage_time",
            "wait_days",
            "goal_days",
        )
    )


def add_wait_bands(waits_df: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column per wait band to the output of ``waits`` and select the report columns."""
    wait_days = F.col("wait_days")
    band_flags = dict(
        zip(
            WAIT_BAND_COLUMNS,
            (
                flag(wait_days < 10),
                flag(wait_days.between(10, 20)),
                flag(wait_days > 20),
            ),
        )
    )
    return waits_df.withColumns(
        {"surgery_date": F.to_date("surgery_time"), **band_flags}
    ).select(
        "report_month",
        "surgery_category",
        "species",
        "animal_id",
        "name",
        "medication",
        "intake_type",
        "intake_time",
        "intake_age",
        "stage",
        "stage_time",
        "surgery_date",
        "wait_days",
        "goal_days",
        *WAIT_BAND_COLUMNS,
    )


def fill_month_gaps(
    df: DataFrame, months: MonthRange, within: Sequence[str] = ()
) -> DataFrame:
    """Pad the output of ``add_wait_bands`` with a row for each missing month of an observed category and species.

    If ``within`` is given, each group of those columns is filled independently.
    """
    grid = expand_dimensions(
        build_observed_grid(df, ["surgery_category", "species"], within),
        report_month=months.as_array(),
    )
    fill_values = {
        "surgery_date": F.col("report_month"),
        "goal_days": _goal_days(),
        **dict.fromkeys(WAIT_BAND_COLUMNS, F.lit(0)),
    }
    return stack(df, find_empty_cells(df, grid).withColumns(fill_values))


def _goal_days() -> Column:
    return translate("surgery_category", vocab.WAIT_GOAL_DAYS)


def _get_tracked_surgeries(
    shelter: Shelter, months: MonthRange, cutoff: Cutoff
) -> DataFrame:
    tracked_types = [name for names in vocab.WAIT_SURGERIES.values() for name in names]
    return (
        shelter.table("exam_treatment", months)
        .filter(
            F.col("medication").isin(tracked_types) & cutoff.admits("status_date_time")
        )
        .select(
            "animal_id", "medication", F.col("status_date_time").alias("surgery_time")
        )
    )


def _join_latest_intake(
    surgeries: DataFrame, shelter: Shelter, months: MonthRange, rules: Rules
) -> DataFrame:
    """As-of join each surgery to the animal's latest intake strictly before it, dropping unmatched surgeries."""
    intakes = shelter.intakes(months.widened(before=None)).filter(
        F.col("intake_time") >= rules.wait_intakes_from
    )
    intakes = intakes.withColumn(
        "intake", F.struct("in_primary_key", "intake_type", "intake_time")
    )
    return (
        AsOfLookup(intakes, ["animal_id"], "intake_time", strict=True)
        .for_distinct(surgeries, "surgery_time", intake=F.max("intake"))
        .filter(F.col("intake").isNotNull())
        .select(*surgeries.columns, "intake.intake_type", "intake.intake_time")
        .withColumns(
            {
                "report_month": month_of("surgery_time"),
                "surgery_category": classify("medication", vocab.WAIT_SURGERIES),
                "intake_date": F.to_date("intake_time"),
            }
        )
    )


def _get_surgical_stage_times(
    shelter: Shelter, months: MonthRange, cutoff: Cutoff
) -> DataFrame:
    """Return the earliest post-op stage time per animal and month, falling back to the earliest evaluation time."""

    def min_stage_time(stage: str) -> Column:
        return F.min(F.when(F.col("stage") == stage, F.col("last_updated")))

    post_op_time = min_stage_time(vocab.POST_OP)
    return (
        shelter.stages(months)
        .filter(
            F.col("stage").isin(vocab.POST_OP, vocab.EVALUATE)
            & cutoff.admits("last_updated")
        )
        .groupBy("animal_id", month_of("last_updated").alias("report_month"))
        .agg(
            F.when(post_op_time.isNotNull(), vocab.POST_OP)
            .otherwise(vocab.EVALUATE)
            .alias("stage"),
            F.coalesce(post_op_time, min_stage_time(vocab.EVALUATE)).alias(
                "stage_time"
            ),
        )
    )
