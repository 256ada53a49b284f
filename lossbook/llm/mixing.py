"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are shuffled and split into blocks, and the mix has one slot per block. ``pfair`` assigns blocks
release times and deadlines from their source's weight and interleaves them earliest deadline first. Wherever training
stops, every source is therefore less than one block away from its target share.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.frames import join_lookup, deduplicate_by_id, stored
from lossbook.llm.pfair import deadline_slot, earliest_deadline_first
from lossbook.operators.ranking import SHARD, with_running_totals
from lossbook.operators.skew import get_parallelism

SCHEDULE_COLUMNS = (
    "position",
    "slot",
    "lane",
    "target_weight",
    "block",
    "release",
    "deadline",
    "epoch",
)

# Divisible by every integer up to 16, so that thirds and sevenths give integer quotas just as decimals do.
_QUOTA_PER_UNIT = 720_720 * 10**7


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Set each ``source``'s ``weight`` to its document count raised to ``exponent``; below 1 upweights small sources."""
    docs_by_source = deduplicate_by_id(docs.select("doc_id", "source")).groupBy(
        "source"
    )
    return docs_by_source.agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_size: int = 4,
    repeat: bool = True,
) -> DataFrame:
    """Assign documents a training order that keeps each ``source`` at its weight, in blocks of ``block_size``.

    With ``repeat``, the mix runs until every document has appeared, and exhausted sources start another ``epoch``,
    even mid-block. Otherwise it ends before the first block that a source cannot fill. Adds each row's zero-based
    ``position``, its source's index (``lane``) and ``target_weight``, and its block's index within the source,
    ``slot``, ``release`` and ``deadline``.

    Weights are relative and precise to twelve digits of their sum, however small a source is. Sources without a
    positive, finite weight are excluded; if a source has several weights, the largest is used. The cost per block
    grows with the number of weighted sources, so weight datasets or domains rather than millions of hosts.

    A null source is treated like any other, text content is ignored, and deadline ties go to the lower lane. Rows are
    deduplicated by id, and those with a null id are dropped. Empty input returns no rows, and output columns replace
    existing columns with the same names.
    """
    if block_size < 1:
        raise ValueError("A block has at least one document")
    docs = deduplicate_by_id(docs.drop(*SCHEDULE_COLUMNS))
    doc_sources = docs.select(
        "doc_id", F.array(F.col("source").cast("string")).alias("name")
    )
    lanes = stored(_build_lanes(doc_sources, weights), "mix-lanes")
    row_bytes = F.zeroifnull(F.octet_length(F.get("name", 0))) + 32
    doc_sources = join_lookup(
        doc_sources, lanes.select("name", "lane"), "name", "doc_id", row_bytes
    ).dropna(subset="lane")

    blocks = _schedule_blocks(lanes.drop("name"), block_size, repeat)
    lane_position = F.col("block") * block_size + F.col("offset")
    positions = blocks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(block_size - 1)))
    ).withColumns(
        {
            "position": F.col("slot") * block_size + F.col("offset"),
            "target_weight": F.col("quota") / F.col("cycle"),
            "epoch": F.call_function("div", lane_position, F.col("documents")),
            "rank": lane_position % F.col("documents"),
        }
    )
    schedule = positions.join(_rank_within_lanes(doc_sources), ["lane", "rank"])
    return docs.join(schedule.select("doc_id", *SCHEDULE_COLUMNS), "doc_id")


def _build_lanes(
    doc_sources: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    """Return each weighted source's ``lane``, ``documents``, ``quota`` and ``cycle``.

    ``name`` wraps the source in an array to make it a null-safe join key.
    """
    if isinstance(weights, Mapping):
        pairs = [
            F.struct(F.lit(name).cast("string"), F.lit(float(weight)))
            for name, weight in weights.items()
        ]
        weights_array = F.array(*pairs).cast(
            "array<struct<source: string, weight: double>>"
        )
        weights = doc_sources.sparkSession.range(1).select(F.inline(weights_array))
    weight = F.col("weight").cast("double")
    global_window = Window.partitionBy()
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy(
        F.array(F.col("source").cast("string")).alias("name")
    ).agg(F.max(weight).alias("weight"))
    weighted_sources = (
        doc_sources.groupBy("name")
        .agg(F.count("*").alias("documents"))
        .join(valid_weights, "name")
    )

    scale = F.pow(F.lit(10), F.floor(F.log10(F.sum(weight).over(global_window))))
    quota = F.greatest(F.round(weight / scale * _QUOTA_PER_UNIT).cast("long"), F.lit(1))
    lanes = weighted_sources.withColumns(
        {"lane": F.row_number().over(Window.orderBy("name")), "quota": quota}
    )
    return lanes.select(
        "name",
        "lane",
        "documents",
        "quota",
        F.sum("quota").over(global_window).alias("cycle"),
    )


def _schedule_blocks(lanes: DataFrame, block_size: int, repeat: bool) -> DataFrame:
    """Return the scheduled blocks, joined with their lane's columns.

    With ``repeat``, the mix ends once every source has completed an epoch; otherwise before the first incomplete block.
    """
    cutoff_block = F.expr(f"(documents - {int(repeat)}) div {block_size}")
    cutoff_agg = F.max if repeat else F.min
    horizon = lanes.agg(cutoff_agg(deadline_slot(cutoff_block))).first()[0] or 0
    blocks = join_lookup(
        stored(earliest_deadline_first(lanes, horizon), "mix-blocks"),
        lanes,
        "lane",
        "slot",
        F.lit(48),
    )
    num_slots = (
        blocks.filter(F.col("block") == cutoff_block)
        .agg(cutoff_agg("slot") + int(repeat))
        .first()[0]
        or 0
    )
    return blocks.filter(F.col("slot") < num_slots)


def _rank_within_lanes(doc_sources: DataFrame) -> DataFrame:
    """Return each document's zero-based ``rank`` in its lane's shuffled order. Large lanes are sharded across tasks."""
    num_shards = 4 * get_parallelism(doc_sources.sparkSession)
    hashed = doc_sources.select(
        "doc_id",
        "lane",
        F.xxhash64("doc_id", F.lit("mix")).alias("lot"),
        F.lit(1).alias("one"),
    )
    sharded = stored(hashed, "mix-members").withColumn(
        SHARD, F.shiftright("lot", 64 - num_shards.bit_length())
    )
    running_counts = with_running_totals(sharded, ["lot", "doc_id"], ["one"], ["lane"])
    return running_counts.select(
        "doc_id", "lane", (F.col("one_through") - 1).alias("rank")
    )
