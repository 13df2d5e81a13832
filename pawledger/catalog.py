"""Registry of predefined queries by name. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pawledger.adhoc import queries as adhoc
from pawledger.analytics import queries as analytics
from pawledger.audits import queries as audits
from pawledger.cohorts import queries as cohorts
from pawledger.incremental import queries as incremental
from pawledger.models import queries as models
from pawledger.plans import queries as plans
from pawledger.sources import queries as sources
from pawledger.stores import queries as stores

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans, cohorts, sources, stores, incremental, audits, analytics, adhoc, models
)
