"""Medical and operational reporting for animal shelters, on Apache Spark."""

from pawledger.adhoc.console import SqlConsole
from pawledger.operators.months import MonthRange
from pawledger.plans.backfill import backfill
from pawledger.plans.monthly_run import run_all
from pawledger.plans.reports import run_report
from pawledger.rules import Rules
from pawledger.session import build_session
from pawledger.sources.shelter import Shelter

__all__ = [
    "MonthRange",
    "Rules",
    "Shelter",
    "SqlConsole",
    "backfill",
    "build_session",
    "run_all",
    "run_report",
]
