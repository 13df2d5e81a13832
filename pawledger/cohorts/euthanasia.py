"""Cats and dogs euthanised several days after intake, listed so that the decision can be reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between, descending_time_key, month_of
from pawledger.operators.groups import first_per_group
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.sources.shelter import Shelter

MIN_STAY_DAYS = 4
MAX_STAY_DAYS = 21


def delayed_euthanasias(shelter: Shelter, months: MonthRange = ALL_MONTHS) -> DataFrame:
    """Return one row per month and animal euthanised 4 to 21 days after an intake, with the closest such intake.

    Duplicate intakes on the same day resolve to the earliest one.
    """
    daily_euthanasias = (
        shelter.register(vocab.EUTHANASIA_RECORD, months)
        .groupBy("animal_id", F.to_date("record_time").alias("euthanasia_date"))
        .agg(F.min("record_time").alias("euthanasia_time"))
    )
    intake_sort_key = F.struct(
        descending_time_key(F.to_date("intake_time")),
        "intake_time",
        "in_primary_key",
        "intake_type",
    )
    closest_intake = RangeAggregate(
        F.min, intake_sort_key, -MAX_STAY_DAYS, -MIN_STAY_DAYS
    )
    return (
        RangeLookup(
            shelter.intakes(months.widened(before=1)), ["animal_id"], "intake_time"
        )
        .for_distinct(daily_euthanasias, "euthanasia_date", intake=closest_intake)
        .filter(F.col("intake").isNotNull())
        .select(
            "animal_id", "euthanasia_time", "intake.intake_type", "intake.intake_time"
        )
        .withColumns(
            {
                "report_month": month_of("euthanasia_time"),
                "days_to_euthanasia": days_between("intake_time", "euthanasia_time"),
            }
        )
        .transform(
            first_per_group,
            ["animal_id", "report_month"],
            ["days_to_euthanasia", "intake_time"],
        )
        .join(shelter.animals(*vocab.CATS_AND_DOGS), "animal_id")
        .select(
            "report_month",
            "animal_id",
            "name",
            "species",
            "date_of_birth",
            "sex",
            "intake_type",
            "intake_time",
            "euthanasia_time",
            "days_to_euthanasia",
        )
    )
