"""Replay archived feeds through a streaming job to backfill its tables or test a change."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.operators.frames import union_by_name
from lossbook.streaming.job import StreamJob


def replay(job: StreamJob, *archives: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay archived messages through a new job in arrival order and return its final table.

    The archives are split into periods with roughly equal message counts. For each period the job starts, processes
    the available data and stops, like a scheduled job, so every batch after the first resumes from a checkpoint.
    """
    input_dirs = [f"{job.location}/inbox-{index}" for index in range(len(archives))]
    for period_filter in _build_arrival_period_filters(archives, deliveries):
        for archive, input_dir in zip(archives, input_dirs):
            archive.filter(period_filter).write.mode("append").parquet(input_dir)
        job.watch(*input_dirs)
    return job.result()


def _build_arrival_period_filters(
    archives: Sequence[DataFrame], num_periods: int
) -> list[Column]:
    """Return chronological range filters on ``received_at``. Every message matches exactly one."""
    arrivals = union_by_name(
        archive.select(F.unix_micros("received_at").alias("arrival"))
        for archive in archives
    )
    (quantiles,) = arrivals.agg(
        F.percentile_approx(
            "arrival", [i / num_periods for i in range(num_periods)], 100
        )
    ).first()
    cutoffs = sorted(set((quantiles or [])[1:]))
    bounds = [
        F.lit(True),
        *[F.col("received_at") >= F.timestamp_micros(F.lit(ts)) for ts in cutoffs],
        F.lit(False),
    ]
    return [start & ~end for start, end in pairwise(bounds)]
