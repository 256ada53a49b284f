"""Proportionate-fair (Pfair) scheduling of blocks (Baruah, Cohen, Plaxton and Varvel, 1996), computed in parallel.

A lane's weight w is ``quota / cycle``. Its block i (zero-based) is released at slot floor(i / w) and due before slot
ceil((i + 1) / w). Each slot is assigned to the released block with the earliest deadline, with ties going to the lower
lane. After any number of slots, each lane is less than one block away from its proportional share.

Assigning slots sequentially would run in a single task, so the same schedule is computed in segments of slots:

1. The backlog at a slot (blocks released before it minus elapsed slots) does not depend on the scheduling order.
2. A block still pending at the end of a segment has been in every backlog since its release. The pending blocks are
   the lowest-priority ones that fit in all of those backlogs.
3. This determines each block's segment. Within a segment, blocks are assigned in priority order to the first free slot
   at or after their release.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.skew import get_parallelism

_BLOCK_COLUMNS = ("deadline", "lane", "block", "release")
_BLOCKS_PER_RUN = 4_096


def release_slot(block: Column) -> Column:
    """Return the earliest eligible slot for a block in the row's lane."""
    return _scale_by_fraction(block, "cycle", "quota")


def deadline_slot(block: Column) -> Column:
    """Return the exclusive deadline slot for a block in the row's lane."""
    return _scale_by_fraction(block + 1, "cycle", "quota", round_up=True)


def earliest_deadline_first(
    lanes: DataFrame, num_slots: int, segment_slots: int = 128
) -> DataFrame:
    """Return the ``lane``, ``block``, ``release`` and ``deadline`` scheduled for each ``slot`` below ``num_slots``.

    ``lanes`` must have one row per ``lane``, with a positive integer ``quota`` and the sum of all quotas as ``cycle``.
    Each task processes one segment at a time: ``segment_slots`` blocks, or one per lane if that is larger. The segment
    size does not affect the result.
    """
    size = max(segment_slots, lanes.count())
    num_segments = -(-num_slots // size)
    blocks = _blocks_released_before(lanes, num_segments * size).withColumn(
        "segment", F.expr(f"release div {size}")
    )
    candidates = blocks.select(*_BLOCK_COLUMNS, "segment").unionByName(
        _pending_blocks_by_segment(blocks, size, num_segments)
    )
    assigned = (
        candidates.groupBy(*_BLOCK_COLUMNS)
        .agg(F.max("segment").alias("segment"))
        .filter(F.col("segment") < num_segments)
    )
    start = F.col("segment") * size
    scheduled = _assign_slots(
        assigned,
        F.greatest(F.col("release") - start, F.lit(0)),
        size,
        urgent_first=True,
    )
    return scheduled.select(
        *_BLOCK_COLUMNS, (start + F.col("seat")).alias("slot")
    ).filter(F.col("slot") < num_slots)


def _scale_by_fraction(
    value: Column, numerator: str, denominator: str, round_up: bool = False
) -> Column:
    """Multiply an integer by a fraction using decimals: the product overflows 64 bits, and a double would round it."""
    product = value.cast("decimal(38, 0)") * F.col(numerator)
    return F.call_function(
        "div",
        product + (F.col(denominator) - 1) if round_up else product,
        F.col(denominator),
    )


def _blocks_released_before(lanes: DataFrame, end: int) -> DataFrame:
    """Generate the blocks released before slot ``end``, in fixed-size runs to spread skewed lanes across tasks."""
    first = F.col("first")
    last = F.col("last")
    block = F.col("block")
    lane_bounds = lanes.withColumn(
        "last", _scale_by_fraction(F.lit(end), "quota", "cycle", round_up=True) - 1
    ).filter(last >= 0)
    runs = lane_bounds.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(_BLOCKS_PER_RUN)))
    )
    repartitioned = runs.repartition(
        get_parallelism(lanes.sparkSession), "lane", "first"
    )
    blocks = repartitioned.withColumn(
        "block",
        F.explode(F.sequence(first, F.least(first + _BLOCKS_PER_RUN - 1, last))),
    )
    times = {
        "release": release_slot(block),
        "deadline": deadline_slot(block),
        "next_release": release_slot(block + 1),
    }
    return blocks.withColumns(times).select(*_BLOCK_COLUMNS, "next_release")


def _pending_blocks_by_segment(
    blocks: DataFrame, size: int, num_segments: int
) -> DataFrame:
    """Return one row per block for each ``segment`` that starts while the block is still pending."""
    last_segment = F.least(
        F.expr(f"(deadline - 1) div {size}"), F.lit(num_segments - 1)
    )
    eligible_blocks = blocks.withColumn(
        "segment", F.explode(F.sequence("segment", last_segment))
    )
    end = (F.col("segment") + 1) * size

    # The backlog decreases between releases, so its minimum is just before a release or at the end of the segment.
    segment_window = Window.partitionBy("segment")
    release_window = segment_window.orderBy(F.desc("release"), "lane")
    num_released = F.sum(F.when(F.col("next_release") >= end, F.col("block") + 1)).over(
        segment_window
    )
    boundary = F.coalesce(F.lag("release").over(release_window), end)
    backlog = F.when(
        boundary > F.col("release"),
        num_released - (F.row_number().over(release_window) - 1) - boundary,
    )
    block_window = Window.partitionBy("lane", "block").orderBy("segment")
    deferrable = (
        eligible_blocks.withColumn("backlog", backlog)
        .withColumn("lowest_backlog", F.min("backlog").over(release_window))
        .filter(F.col("deadline") > end)
        .withColumn("room", F.min("lowest_backlog").over(block_window))
    )
    # A block stays pending only if it fits in the segment's last ``room`` positions (its backlog capacity).
    pending = _assign_slots(
        deferrable, size - F.col("room"), size, urgent_first=False
    ).filter(F.col("seat") < size)
    return pending.select(*_BLOCK_COLUMNS, (F.col("segment") + 1).alias("segment"))


def _assign_slots(
    blocks: DataFrame, min_offset: Column, size: int, urgent_first: bool
) -> DataFrame:
    """Greedily assign each block the first free offset (``seat``) in its segment at or after ``min_offset``.

    Each segment holds at most ``size`` blocks.
    """

    def allocate_slot(acc: Column, offset: Column) -> Column:
        position = F.position(F.lit("."), acc["free"], offset + 1)
        free_mask = F.overlay(acc["free"], F.lit("#"), position)
        return F.struct(
            free_mask.alias("free"),
            F.array_append(acc["seats"], position - 1).alias("seats"),
        )

    entry = F.struct(*_BLOCK_COLUMNS, min_offset.cast("int").alias("choice"))
    queues = blocks.groupBy("segment").agg(
        F.sort_array(F.collect_list(entry), asc=urgent_first).alias("queue")
    )
    initial_state = F.struct(
        F.repeat(F.lit("."), 2 * size).alias("free"),
        F.array().cast("array<int>").alias("seats"),
    )
    offsets = F.aggregate(
        "queue.choice", initial_state, allocate_slot, lambda acc: acc["seats"]
    )
    assigned = queues.withColumn("seat", offsets).select(
        "segment", F.inline(F.arrays_zip("queue", "seat"))
    )
    return assigned.select("segment", "queue.*", "seat")
