"""Transitions between care stages and expected time to release."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between
from pawledger.operators.timeline import Timeline
from pawledger.sources.shelter import Shelter


def transitions(shelter: Shelter) -> DataFrame:
    """Compute the transition count, probability and mean days before the transition for each pair of stages."""
    stages = (
        shelter.stages()
        .groupBy("animal_id", "last_updated")
        .agg(F.min("stage").alias("stage"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_stage"))
    return (
        Timeline.by_day(["animal_id"], "last_updated")
        .runs(stages, ["stage"])
        .filter(F.col("next_run").isNotNull())
        .groupBy(
            F.col("stage").alias("from_stage"),
            F.col("next_run.stage").alias("to_stage"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("animal_id").alias("animals"),
            F.avg(days_between("last_updated", "next_run.last_updated")).alias(
                "mean_days"
            ),
        )
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )


def estimate_time_to_release(transitions_df: DataFrame) -> DataFrame:
    """Estimate the expected transitions and days from each stage to release, using an absorbing Markov chain.

    Both are null for stages from which absorption is not guaranteed. The output of ``transitions`` has at
    most one row per pair of labels in the code table, regardless of history length, so it is safe to
    collect it and solve the linear system on the driver.
    """
    rows = transitions_df.select(
        "from_stage", "to_stage", "probability", "mean_days"
    ).collect()
    stages = sorted({stage for row in rows for stage in (row.from_stage, row.to_stage)})
    stage_index = {stage: i for i, stage in enumerate(stages)}
    transition_matrix, mean_days = np.zeros((2, len(stages), len(stages)))
    for row in rows:
        if row.from_stage != vocab.RELEASED:
            index = stage_index[row.from_stage], stage_index[row.to_stage]
            transition_matrix[index], mean_days[index] = row.probability, row.mean_days

    is_absorbing = ~transition_matrix.any(axis=1)
    may_never_absorb = _can_reach_targets(
        transition_matrix, ~_can_reach_targets(transition_matrix, is_absorbing)
    )
    is_solvable = ~is_absorbing & ~may_never_absorb
    step_costs = np.column_stack(
        [np.ones(len(stages)), (transition_matrix * mean_days).sum(axis=1)]
    )
    expected_costs = np.zeros_like(step_costs)
    expected_costs[is_solvable] = np.linalg.solve(
        np.eye(is_solvable.sum()) - transition_matrix[np.ix_(is_solvable, is_solvable)],
        step_costs[is_solvable],
    )
    result_columns = {
        "stage": pa.array(stages, pa.string()),
        "expected_steps": pa.array(expected_costs[:, 0], mask=may_never_absorb),
        "expected_days": pa.array(expected_costs[:, 1], mask=may_never_absorb),
    }
    return transitions_df.sparkSession.createDataFrame(pa.table(result_columns))


def _can_reach_targets(
    transition_matrix: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the stages that are targets or have a path to one."""
    for _ in range(len(targets)):
        targets = targets | transition_matrix[:, targets].any(axis=1)
    return targets
