"""The landing step as a predefined query over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pawledger.sources.shelter import Shelter
from pawledger.storage import new_scratch_path
