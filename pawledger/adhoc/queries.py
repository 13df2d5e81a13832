"""A predefined SQL console query over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.adhoc.console import SqlConsole
from pawledger.sources.shelter import Shelter

AGE_GROUP_CHANGES = """
WITH aged AS (
    SELECT year(s.outcome_date) AS outcome_year, s.species, animal_id, s.shelter_days,
           age_group(s.species, a.date_of_birth, s.intake_date) AS intake_age_group,
           age_group(s.species, a.date_of_birth, s.outcome_date) AS outcome_age_group,
           sundays_crossed(a.date_of_birth, s.intake_date) AS intake_weeks
    FROM stays_outcomed s JOIN animal a USING (animal_id)
    WHERE s.outcome_date BETWEEN :first_day AND :last_day AND a.date_of_birth IS NOT NULL
)
SELECT outcome_year, species, intake_age_group, outcome_age_group, count(*) AS stays,
       count(DISTINCT animal_id) AS animals, avg(intake_weeks) AS mean_intake_weeks,
       avg(shelter_days) AS mean_shelter_days
FROM aged
GROUP BY ALL
"""


def ad_hoc_sql_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cat and dog age group transitions from intake to outcome by year, using the SQL console."""
    console = SqlConsole(Shelter.from_folder(spark, data_dir))
    return console.ask(
        AGE_GROUP_CHANGES,
        {"first_day": date(2019, 1, 1), "last_day": date(2025, 12, 31)},
    )
