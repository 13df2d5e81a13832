"""Report business rules exposed as SQL functions.

Each function body is generated from the same column expression that the reports use, so the two stay in sync.
Spark inlines these functions into the query, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger.functions import dates, labels
from pawledger.storage import empty_dataframe


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF: its column expression (``rule``), DDL signature (``parameters``) and description (``gives``)."""

    rule: Callable[..., Column]
    parameters: str
    gives: str

    def register(self, spark: SparkSession, name: str) -> None:
        """Register this as a session-scoped temporary function."""
        input_schema = StructType.fromDDL(self.parameters)
        projection = empty_dataframe(spark, input_schema).select(
            self.rule(*input_schema.names).alias(name)
        )
        body = (
            projection._jdf.queryExecution()
            .analyzed()
            .projectList()
            .head()
            .child()
            .sql()
        )
        return_type = projection.schema[name].dataType.simpleString()
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.parameters}) RETURNS {return_type} RETURN {body}"
        )


FUNCTIONS = {
    "calendar_days": SqlFunction(
        dates.days_between, "since date, until date", "the midnights crossed"
    ),
    "sundays_crossed": SqlFunction(
        dates.weeks_between,
        "since date, until date",
        "weeks, as the reports count them",
    ),
    "month_start": SqlFunction(
        dates.month_of, "on_day date", "the first day of the month"
    ),
    "month_end": SqlFunction(F.last_day, "on_day date", "the last day of the month"),
    "before_month_close": SqlFunction(
        dates.Cutoff.LAST_MIDNIGHT.admits,
        "at_time timestamp_ntz",
        "whether it is no later than 00:00 of the last day",
    ),
    "age_group": SqlFunction(
        labels.age_group,
        "species string, born date, on_day date",
        "Adult, Kitten or Puppy",
    ),
    "kitten_band": SqlFunction(
        labels.kitten_band, "age_in_weeks int", "the age band of the kitten report"
    ),
    "species_bucket": SqlFunction(
        labels.species_bucket, "species string", "Cat, Dog or Special Species"
    ),
    "surgery_category": SqlFunction(
        labels.surgery_category, "medication string", "Spay, Neuter, Dental or Other"
    ),
}
