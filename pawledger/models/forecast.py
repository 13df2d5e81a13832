"""Year-ahead forecast of monthly intakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import month_number, month_of
from pawledger.operators.densify import build_grid
from pawledger.operators.groups import stack
from pawledger.operators.months import MonthRange
from pawledger.sources.shelter import Shelter

GROWTH_YEARS = 4


def intake_forecast(shelter: Shelter, year: int) -> DataFrame:
    """Return forecast and actual monthly cat and dog intakes for ``year``.

    The forecast is the previous year's total, times recent year-over-year growth, times the calendar month's
    share of all historical intakes. Pooling across years smooths out the noise in individual months.
    """
    months = MonthRange.of_years(year - GROWTH_YEARS, year)
    month_grid_df = build_grid(
        shelter.spark,
        species=vocab.CATS_AND_DOGS,
        forecast_month=months.as_array(),
        count=[0],
    )
    monthly_counts_df = (
        shelter.intakes(months.widened(before=None))
        .groupBy("animal_id", month_of("intake_time").alias("forecast_month"))
        .count()
        .join(shelter.animals(*vocab.CATS_AND_DOGS), "animal_id")
        .transform(stack, month_grid_df)
        .groupBy("species", "forecast_month")
        .agg(F.sum("count").alias("actual_intakes"))
    )
    species_window = Window.partitionBy("species")
    month_window = species_window.orderBy(month_number("forecast_month"))
    years_back = year - F.year("forecast_month")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_col)))

    # Exclude a month from the growth factor if the data had not started a year earlier, as it has no baseline.
    is_comparable = years_back.between(1, GROWTH_YEARS) & (F.col("until_last_year") > 0)
    growth_factor = F.try_divide(
        sum_if("actual_intakes", is_comparable).over(species_window),
        sum_if("last_year_intakes", is_comparable).over(species_window),
    )
    past_intakes = sum_if("actual_intakes", years_back > 0)
    seasonal_share = F.try_divide(
        past_intakes.over(Window.partitionBy("species", F.month("forecast_month"))),
        past_intakes.over(species_window),
    )
    forecast = (
        sum_if("actual_intakes", years_back == 1).over(species_window)
        * F.coalesce(growth_factor, F.lit(1.0))
        * seasonal_share
    )
    last_year_intakes = F.sum("actual_intakes").over(
        month_window.rangeBetween(-12, -12)
    )
    return (
        monthly_counts_df.withColumn(
            "last_year_intakes", F.coalesce(last_year_intakes, F.lit(0))
        )
        .withColumn("until_last_year", F.sum("last_year_intakes").over(month_window))
        .withColumn("forecast_intakes", F.coalesce(forecast, F.lit(0.0)))
        .filter(years_back == 0)
        .drop("until_last_year")
    )
