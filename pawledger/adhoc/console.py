"""Console for running ad hoc SQL queries."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.adhoc.functions import FUNCTIONS
from pawledger.adhoc.views import COHORTS
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.schemas import TABLES
from pawledger.sources.shelter import Shelter

SQL_OBJECT_NAMES = (*TABLES, *COHORTS, *FUNCTIONS)

# Temp views and functions are session-scoped, so a query must be resolved before another console replaces them.
_registration_lock = threading.RLock()


@dataclass(frozen=True)
class SqlConsole:
    """SQL interface to a shelter's unfiltered tables and to its cohorts for the given ``months`` and ``rules``."""

    shelter: Shelter
    months: MonthRange = ALL_MONTHS
    rules: Rules = DEFAULT_RULES

    def ask(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Return the result of a query as a lazy DataFrame. Other statements, such as DROP or INSERT, are rejected.

        ``:name`` marks a named parameter, whose value is bound as a literal and never parsed as SQL. A naive
        ``datetime`` is bound as ``TIMESTAMP_NTZ`` to match the timestamps in the tables.
        """
        spark = self.shelter.spark
        sql_args = {
            name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
        }
        try:
            spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
        except ParseException as error:
            raise ValueError(f"This is not a query: {error}") from None
        # Building some cohorts triggers a Spark job, so only register the objects the query might reference.
        texts = [
            query,
            *(value for value in sql_args.values() if isinstance(value, str)),
        ]
        tokens = set(re.findall(r"\w+", " ".join(texts).lower()))
        with _registration_lock:
            self.register(name for name in SQL_OBJECT_NAMES if name in tokens)
            return spark.sql(query, sql_args)

    def register(self, names: Iterable[str] = SQL_OBJECT_NAMES) -> None:
        """Create or replace the named temporary views and functions (all by default) for use in ``spark.sql``."""
        with _registration_lock:
            for name in names:
                if name in FUNCTIONS:
                    FUNCTIONS[name].register(self.shelter.spark, name)
                elif name in TABLES:
                    self.shelter.table(name).createOrReplaceTempView(name)
                else:
                    COHORTS[name](
                        self.shelter, self.months, self.rules
                    ).createOrReplaceTempView(name)


def describe_sql_catalog() -> str:
    """Return a human-readable listing of the tables, cohorts and functions available to queries."""
    function_lines = (
        f"  {name}({function.parameters}): {function.gives}"
        for name, function in FUNCTIONS.items()
    )
    return "\n".join(
        [
            f"Tables: {', '.join(TABLES)}",
            f"Cohorts: {', '.join(COHORTS)}",
            "Functions:",
            *function_lines,
        ]
    )


def _to_sql_parameter(value: Any) -> Any:
    is_naive_datetime = isinstance(value, datetime) and value.tzinfo is None
    return (
        F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'") if is_naive_datetime else value
    )
