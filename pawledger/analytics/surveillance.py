"""Disease surveillance: incidence time series, weekly alerts and exposure locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.analytics.census import daily_census
from pawledger.cohorts import infection
from pawledger.functions.dates import days_between, date_sequence, month_of, week_start
from pawledger.functions.labels import age_group
from pawledger.functions.ratios import percent
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.densify import build_grid, zero_fill_counts
from pawledger.operators.groups import rank_by_count, stack
from pawledger.operators.months import MonthRange
from pawledger.operators.skew import hot_key_join
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize

DISEASE_NAMES = [disease.name for disease in vocab.DISEASES]
SERIES_KEYS = ("disease", "report_month", "species")

# A week triggers an alert when at least ALERT_MIN_ANIMALS animals are infected and the count is more than
# ALERT_STDDEV_THRESHOLD standard deviations above the baseline mean.
BASELINE_WEEKS = 8
ALERT_MIN_ANIMALS = 3
ALERT_STDDEV_THRESHOLD = 2


def compute_incidence_history(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly incidence by disease and species, with a rolling 12-month rate and year-over-year change."""
    cases = infection.cases(shelter, months, rules=rules).withColumn(
        "is_case", F.lit(True)
    )
    at_risk = infection.population(shelter, months, rules=rules).withColumn(
        "is_case", F.lit(False)
    )
    counts = (
        stack(cases, at_risk)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if("is_case").alias("infected"),
            F.count_if(~F.col("is_case")).alias("healthy"),
        )
    )
    series_window = Window.partitionBy("disease", "species").orderBy("report_month")
    rolling_window = series_window.rowsBetween(-11, 0)
    rolling_percent = percent(
        F.sum("infected").over(rolling_window), F.sum("healthy").over(rolling_window)
    )
    return zero_fill_counts(
        counts, _build_series_grid(shelter.spark, months)
    ).withColumns(
        {
            "infection_percent": percent("infected", "healthy"),
            "rolling_percent": F.when(
                F.count("*").over(rolling_window) == 12, rolling_percent
            ),
            "infected_change": F.col("infected")
            - F.lag("infected", 12).over(series_window),
        }
    )


def compute_rate_per_care_days(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute infected animals per 1,000 care days. Unlike incidence, this rate accounts for length of stay."""
    case_animals = (
        infection.cases(shelter, months, rules=rules)
        .groupBy(*SERIES_KEYS)
        .agg(F.count_distinct("animal_id").alias("case_animals"))
    )
    care_days = (
        daily_census(
            shelter, months, shelter.animals_of_known_age(*vocab.CATS_AND_DOGS)
        )
        .groupBy(month_of("census_date").alias("report_month"), "species")
        .agg(F.sum("in_care").alias("care_days"))
    )
    rate = F.try_divide(1000.0 * F.col("case_animals"), "care_days").alias(
        "rate_per_1000"
    )
    return (
        zero_fill_counts(case_animals, _build_series_grid(shelter.spark, months))
        .join(care_days, ["report_month", "species"])
        .select(*SERIES_KEYS, "care_days", "case_animals", rate)
    )


def summarize_case_outcomes(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Summarize the outcomes of infections acquired in ``months``, by disease, year, species and age group.

    A case is one cat or dog, disease and visit, dated by its first shelter-acquired diagnosis. It takes the outcome
    of that visit, even if that falls after ``months``. The fatality rate's denominator is live releases plus deaths.
    """
    animals = shelter.animals_of_known_age(*vocab.CATS_AND_DOGS)
    outcome = F.col("visit.outcome_type")
    return (
        _get_acquired_diagnoses(shelter)
        .groupBy("animal_id", "disease", "visit")
        .agg(F.min("date_time_diagnosed").alias("onset"))
        .filter(months.covers("onset"))
        .transform(
            hot_key_join,
            animals,
            ["animal_id"],
            sizes=shelter.infections().groupBy("animal_id").count(),
        )
        .withColumns(
            {
                "case_year": F.year("onset"),
                "age_group": age_group("species", "birth_date", "onset"),
            }
        )
        .groupBy("disease", "case_year", "species", "age_group")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(outcome.isin(*vocab.LIVE_OUTCOMES)).alias("live_releases"),
            F.count_if(outcome.isin(*vocab.FATAL_OUTCOMES)).alias("deaths"),
            F.avg(days_between("onset", "visit.outcome_time")).alias(
                "mean_days_to_outcome"
            ),
        )
        .withColumn(
            "fatality_percent",
            percent("deaths", F.col("deaths") + F.col("live_releases")),
        )
    )


def compute_weekly_alerts(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Compare infected animal counts per disease with the prior eight weeks, for each week starting in ``months``."""
    counts = (
        shelter.infections()
        .filter(months.widened(before=2, after=1).covers("date_time_diagnosed"))
        .groupBy("disease", week_start("date_time_diagnosed").alias("week_start"))
        .agg(F.count_distinct("animal_id").alias("animals"))
    )
    baseline_start = F.date_sub(week_start(F.lit(months.first)), 7 * BASELINE_WEEKS)
    week_starts = date_sequence(baseline_start, F.last_day(F.lit(months.last)), step=7)
    baseline_window = (
        Window.partitionBy("disease")
        .orderBy("week_start")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )

    # The z-score test is rearranged to avoid square roots and division, so it is exact at the threshold.
    n = BASELINE_WEEKS
    animals = F.col("animals").cast("decimal(14,0)")
    total = F.sum(animals).over(baseline_window)
    sum_of_squares = F.sum(animals * animals).over(baseline_window)
    scaled_deviation = n * animals - total
    scaled_variance = n * sum_of_squares - total * total
    exceeds_threshold = (scaled_deviation > 0) & (
        (n - 1) * scaled_deviation * scaled_deviation
        > ALERT_STDDEV_THRESHOLD**2 * n * scaled_variance
    )
    return (
        zero_fill_counts(
            counts,
            build_grid(shelter.spark, disease=DISEASE_NAMES, week_start=week_starts),
        )
        .withColumns(
            {
                "baseline_mean": F.avg("animals").over(baseline_window),
                "baseline_sd": F.sqrt(scaled_variance.cast("double") / (n * (n - 1))),
                "alert": (animals >= ALERT_MIN_ANIMALS) & exceeds_threshold,
            }
        )
        .filter(months.covers("week_start"))
    )


def count_infections_by_location(shelter: Shelter) -> DataFrame:
    """Count infections by location one incubation period before diagnosis, ranked within each disease and year."""
    exposure_time = F.col("date_time_diagnosed") - F.make_dt_interval("incubation_days")
    rank_partition_keys = ["disease", "diagnosis_year"]
    exposures = (
        shelter.infections()
        .withColumns(
            {
                "exposure_time": exposure_time,
                "diagnosis_year": F.year("date_time_diagnosed"),
            }
        )
        .groupBy(*rank_partition_keys, "animal_id", "exposure_time")
        .count()
    )
    counts = (
        AsOfLookup(shelter.moves(), ["animal_id"], "last_updated")
        .for_distinct(exposures, "exposure_time", location_id=F.max("location_id"))
        .filter(F.col("location_id").isNotNull())
        .groupBy(*rank_partition_keys, "location_id")
        .agg(
            F.sum("count").alias("diagnoses"),
            F.count_distinct("animal_id").alias("animals"),
        )
    )
    return (
        rank_by_count(
            materialize(counts, "infection-places"),
            rank_partition_keys,
            "animals",
            "location_rank",
        )
        .transform(shelter.with_location)
        .select(
            *rank_partition_keys,
            "location_id",
            "location",
            "diagnoses",
            "animals",
            "location_rank",
        )
    )


def _get_acquired_diagnoses(shelter: Shelter) -> DataFrame:
    """Return the diagnoses that the reports count as shelter-acquired, with the latest prior intake as ``visit``.

    Ties between intakes with the same timestamp are broken by the later outcome time.
    """
    visit_struct = F.struct(
        "outcome_time", "in_primary_key", "intake_time", "outcome_type"
    )
    intake_lookup = AsOfLookup(
        shelter.intakes().withColumn("visit", visit_struct),
        ["animal_id"],
        "intake_time",
    )
    diagnoses = shelter.infections().select(
        "animal_id", "disease", "incubation_days", "date_time_diagnosed"
    )
    days_in_care = days_between("visit.intake_time", "date_time_diagnosed")
    return (
        intake_lookup.for_distinct(
            diagnoses, "date_time_diagnosed", visit=F.max("visit")
        )
        .filter(
            days_in_care.between(F.col("incubation_days"), vocab.ACQUIRED_WITHIN_DAYS)
        )
        .filter(
            F.coalesce(
                days_between("date_time_diagnosed", "visit.outcome_time") >= 0,
                F.lit(True),
            )
        )
    )


def _build_series_grid(spark: SparkSession, months: MonthRange) -> DataFrame:
    return build_grid(
        spark,
        disease=DISEASE_NAMES,
        report_month=months.as_array(),
        species=vocab.CATS_AND_DOGS,
    )
