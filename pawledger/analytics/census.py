"""Shelter population metrics: daily census, monthly intakes and outcomes, and adoption returns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import flag, named
from pawledger.functions.dates import days_between, date_sequence, month_of
from pawledger.functions.labels import species_bucket
from pawledger.functions.ratios import percent
from pawledger.operators.densify import expand_dimensions, build_grid, zero_fill_counts
from pawledger.operators.groups import stack
from pawledger.operators.intervals import Sessionizer
from pawledger.operators.months import MonthRange, shift_month
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.sources.shelter import Shelter

# Maps each intake type to the name of its count column.
INTAKE_COLUMNS = dict(
    zip(vocab.SHELTER_INTAKES, ("transfers_in", "strays", "returned", "surrenders"))
)
RETURN_HORIZONS = (30, 90, 365)


def daily_census(
    shelter: Shelter, months: MonthRange, animals: DataFrame | None = None
) -> DataFrame:
    """Count animals in care, arrivals and departures per day and species bucket, optionally limited to ``animals``.

    Each animal's visits are merged into continuous intervals. Only the interval endpoints are counted; a running
    sum over the calendar fills in the days between them.
    """
    first_day = F.lit(months.first)
    end_exclusive = F.lit(shift_month(months.last, 1))
    is_open = F.isnull("outcome_time") & F.isnull("outcome_type")
    visits = shelter.intakes(months.widened(before=None, after=1)).withColumns(
        {
            "came": F.to_date("intake_time"),
            "left": F.when(is_open, end_exclusive).otherwise(F.to_date("outcome_time")),
        }
    )
    care_intervals = (
        Sessionizer(["animal_id"], "came", "left", timedelta(days=1))
        .merged(visits.filter(F.col("came") <= F.col("left")))
        .filter(F.col("chain_end") >= first_day)
        .join(
            _select_species_buckets(shelter.animals() if animals is None else animals),
            "animal_id",
        )
    )
    # An interval that starts before the first day is clipped to that day and does not count as an arrival.
    is_arrival = F.col("opens") & (F.col("chain_start") >= first_day)
    event_date = F.when(F.col("opens"), F.greatest("chain_start", first_day)).otherwise(
        F.col("chain_end")
    )
    daily_changes = (
        expand_dimensions(care_intervals, opens=[True, False])
        .groupBy(event_date.alias("census_date"), "species")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~F.col("opens")).alias("departures"),
        )
    )
    date_spine = date_sequence(first_day, F.date_sub(end_exclusive, 1))
    grid = build_grid(
        shelter.spark, census_date=date_spine, species=vocab.SPECIES_BUCKETS
    )
    running_window = Window.partitionBy("species").orderBy("census_date")
    in_care = F.sum(F.col("opened") - F.col("departures")).over(running_window) + F.col(
        "departures"
    )
    return zero_fill_counts(daily_changes, grid).select(
        *grid.columns, in_care.alias("in_care"), "arrivals", "departures"
    )


def compute_monthly_flow(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Compute intakes by type, outcomes by category and the live release rate per month and species bucket."""
    outcome = F.col("outcome_type")
    is_live = flag(outcome.isin(*vocab.LIVE_OUTCOMES))
    is_fatal = flag(outcome.isin(*vocab.FATAL_OUTCOMES))
    intake_flags = {
        column: flag(F.col("intake_type") == intake_type)
        for intake_type, column in INTAKE_COLUMNS.items()
    }
    outcome_flags = {
        "live_releases": is_live,
        "deaths": is_fatal,
        "other_outcomes": 1 - is_live - is_fatal,
    }
    sum_exprs = [F.sum(name).alias(name) for name in (*intake_flags, *outcome_flags)]
    intake_visits = shelter.intakes(months)
    outcome_visits = shelter.intakes().filter(months.covers("outcome_time"))
    intakes = intake_visits.select(
        "animal_id", month_of("intake_time").alias("report_month"), *named(intake_flags)
    )
    outcomes = outcome_visits.select(
        "animal_id",
        month_of("outcome_time").alias("report_month"),
        *named(outcome_flags),
    )
    counts = (
        stack(intakes, outcomes)
        .groupBy("animal_id", "report_month")
        .agg(*sum_exprs)
        .join(_select_species_buckets(shelter.animals()), "animal_id")
        .groupBy("report_month", "species")
        .agg(*sum_exprs)
    )
    grid = build_grid(
        shelter.spark, report_month=months.as_array(), species=vocab.SPECIES_BUCKETS
    )
    live_release_rate = percent(
        "live_releases", F.col("live_releases") + F.col("deaths")
    )
    return zero_fill_counts(counts, grid).withColumn(
        "live_release_percent", live_release_rate
    )


def adoption_returns(shelter: Shelter) -> DataFrame:
    """Count adoptions and returns within 30, 90 and 365 days, by adoption month and species bucket."""
    adoptions = (
        shelter.register(vocab.ADOPTION_RECORD)
        .groupBy("animal_id", F.to_date("record_time").alias("adoption_date"))
        .agg(F.min("record_time").alias("adoption_time"))
    )
    returns = shelter.visits().filter(F.col("intake_type").isin(*vocab.RETURN_INTAKES))
    days_to_return = F.when(F.col("same_day") > F.col("adoption_time"), 0).otherwise(
        days_between("adoption_date", "later")
    )
    return (
        RangeLookup(returns, ["animal_id"], "intake_time")
        .for_distinct(
            adoptions,
            "adoption_date",
            same_day=RangeAggregate(F.max, "intake_time", 0, 0),
            later=RangeAggregate(F.min, "intake_time", 1, RETURN_HORIZONS[-1]),
        )
        .join(_select_species_buckets(shelter.animals()), "animal_id")
        .groupBy(month_of("adoption_date").alias("adoption_month"), "species")
        .agg(
            F.count("*").alias("adoptions"),
            *(
                F.count_if(days_to_return <= days).alias(f"back_in_{days}")
                for days in RETURN_HORIZONS
            ),
        )
        .withColumn(
            "return_percent", percent(f"back_in_{RETURN_HORIZONS[-1]}", "adoptions")
        )
    )


def _select_species_buckets(animals: DataFrame) -> DataFrame:
    return animals.select("animal_id", species_bucket("species").alias("species"))
