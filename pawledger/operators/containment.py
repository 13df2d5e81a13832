"""Aggregate the events contained in many overlapping time windows, without a range join.

A window contains an event if the event starts after the window does and ends by the window's last day. The days up to
any last day decompose into a few aligned power-of-two blocks, as in a Fenwick tree. Within a block only the start time
matters, which reduces to a running total. A key with n events and windows therefore needs n log(days) rows, not n^2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.operators.groups import stack
from pawledger.operators.timeline import RunningAggregate, Timeline


def sum_events_in_windows(
    windows_df: DataFrame,
    events_df: DataFrame,
    key_col: str,
    window_id_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Return one row per non-empty window with its ID, the sum of each weight column, and the ``first_start``.

    Both inputs need ``key_col``, a ``start`` timestamp and a ``last_day``. A window with a null ``last_day`` is
    open-ended, and one with a null ``start`` is empty. Events must have both values and integer weights.
    ``events_df`` is scanned twice.
    """
    end_day = F.unix_date("last_day")
    min_day, max_day = events_df.agg(
        F.coalesce(F.min(end_day), F.lit(0)), F.coalesce(F.max(end_day), F.lit(0))
    ).first()
    num_days = max_day - min_day + 1
    block_keys = [key_col, "_level", "_block"]

    def explode_to_blocks(df: DataFrame, day_offset: Column, bit: int) -> DataFrame:
        # At the most significant bit where two numbers differ, the smaller has a 0 and the larger has a 1.
        high_bits = F.call_function("shiftright", day_offset, F.col("_level"))
        return (
            df.withColumn(
                "_level",
                F.explode(F.sequence(F.lit(0), F.lit(num_days.bit_length() - 1))),
            )
            .filter(high_bits % 2 == bit)
            .withColumn("_block", F.shiftright(high_bits, 1))
        )

    prefix_length = F.greatest(
        F.least(end_day - min_day + 1, F.lit(num_days)), F.lit(0)
    )
    window_blocks_df = explode_to_blocks(
        windows_df.dropna(subset="start"), prefix_length, 1
    ).select(*block_keys, "start", window_id_col)
    event_blocks_df = (
        explode_to_blocks(events_df, end_day - min_day, 0)
        .groupBy(*block_keys, "start")
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
    )
    is_window = F.col(window_id_col).isNotNull()
    return (
        Timeline(
            block_keys,
            [F.desc("start"), F.asc_nulls_last(window_id_col)],
            [F.to_date("start")],
        )
        .running(
            stack(window_blocks_df, event_blocks_df).fillna(0, list(weight_cols)),
            is_window,
            first_start=RunningAggregate.latest(F.when(~is_window, F.col("start"))),
            **{weight: RunningAggregate.total(weight) for weight in weight_cols},
        )
        .dropna(subset="first_start")
        .groupBy(window_id_col)
        .agg(
            *(F.sum(weight).alias(weight) for weight in weight_cols),
            F.min("first_start").alias("first_start"),
        )
    )
