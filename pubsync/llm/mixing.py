"""Interleave sources so that every contiguous range of the output follows their target weights.

Implements proportionate-fair (Pfair) scheduling from Baruah et al., "Proportionate Progress"
(1996). A source with share w is split into blocks; block j is released at slot floor(j / w) and has
deadline ceiling((j + 1) / w). Each slot is assigned to the released block with the earliest
deadline. After any t slots, a source's block count then differs from w * t by less than one.

With integer weights the schedule is periodic, and the period is their sum. One period is computed
from the weights alone, and a document's slot from its rank within its source. Both steps use only
built-in Spark functions on rows without the text column, and the weights may be a DataFrame of any
size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsync.functions import is_true, coalesce_zero
from pubsync.llm.frames import (
    ORIGIN_COLUMNS,
    create_literal_table,
    pack_rows_with_origin,
    unpack_rows,
)
from pubsync.operators.joins import skew_join
from pubsync.sources.storage import WorkingTable, materialize

# A *span* is a range of slots scheduled by one task. Its length is a power of two with an exponent
# in this range, chosen to give each core a span. The length does not affect the schedule.
_SPAN_BITS = range(10, 19)

# The block index times the period must fit within Spark's 38-digit decimal precision.
_PERIOD_DIGITS = 26

_SCHEDULE_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


@dataclass(frozen=True)
class Mixture:
    """Mixing configuration: a weight for each ``source``, where None denotes the null source.

    ``weights`` is a mapping, or a DataFrame of ``source`` and an integer ``weight``. Each block
    holds ``block_docs`` documents. If ``slots`` is set, the mix ends after that many blocks.
    """

    weights: Mapping[str | None, int | float | Fraction] | DataFrame
    block_docs: int = 4
    slots: int | None = None

    def blocks_per_period(self) -> dict[str | None, int]:
        """Reduce a mapping's positive weights to the smallest integers with the same ratios."""
        if self.block_docs < 1 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError(
                "blocks must hold documents, and weights cannot be negative"
            )
        sources = sorted(self.weights, key=lambda source: (source is not None, source))
        exact_weights = {
            s: Fraction(str(self.weights[s])) for s in sources if self.weights[s] > 0
        }
        total = sum(exact_weights.values())
        period = math.lcm(
            *((weight / total).denominator for weight in exact_weights.values())
        )
        if period >= 10**_PERIOD_DIGITS:
            raise ValueError(
                f"the weights' proportions need over {_PERIOD_DIGITS} digits"
            )
        return {
            source: int(weight / total * period)
            for source, weight in exact_weights.items()
        }

    def lanes(self, spark: SparkSession) -> DataFrame:
        """Return each ``source`` with a positive ``weight``, plus a ``lane`` ID in name order."""
        if isinstance(weights := self.weights, Mapping):
            schema = f"source string, weight decimal({_PERIOD_DIGITS}, 0)"
            weights = create_literal_table(
                spark, self.blocks_per_period().items(), schema
            )
        elif dict(weights.dtypes)["weight"] not in (
            "tinyint",
            "smallint",
            "int",
            "bigint",
        ):
            raise ValueError("a table of weights must hold whole numbers")
        totals = (
            weights.groupBy("source")
            .agg(F.sum("weight").alias("weight"))
            .where("weight > 0")
        )
        lane_id = F.monotonically_increasing_id() + 1
        return materialize(totals.orderBy("source").withColumn("lane", lane_id))


def build_balanced_mixture(
    docs: DataFrame, keep: float = 0.8, block_docs: int = 4
) -> Mixture:
    """Build the most uniform mixture that uses at least fraction ``keep`` of the docs, once each.

    Small sources are used in full and all larger ones are capped at the same weight, as in Chung
    et al., "UniMax" (2023). A source's weight equals its number of blocks in the mix, the last of
    which may be partial. The weights are returned as a DataFrame.
    """
    sizes = materialize(docs.groupBy("source").agg(F.count("*").alias("size")))
    num_blocks = F.expr(f"(size + {block_docs:d} - 1) DIV {block_docs:d}")
    # With n documents there are fewer than sqrt(2n) distinct source sizes, so this fits one task.
    histogram = sizes.groupBy("size").agg(
        F.count("*").alias("sources"), F.sum("size").alias("held")
    )
    size_window = Window.orderBy(F.desc("size"))
    total = F.sum("held").over(Window.partitionBy())
    # Documents that sources of this size or larger would have to supply if all of them were capped.
    required_docs = F.ceil(total * keep) - total + F.sum("held").over(size_window)
    docs_per_round = F.sum("sources").over(size_window) * block_docs
    candidate_caps = histogram.select(
        "size", F.ceil(required_docs / docs_per_round).alias("level")
    )
    [cap] = candidate_caps.agg(F.greatest(F.max("level"), F.min(num_blocks))).first()
    quotas = sizes.select("source", F.least(num_blocks, F.lit(cap)).alias("weight"))
    return Mixture(quotas, block_docs, _sum_column(quotas, "weight"))


def _sum_column(rows: DataFrame, name: str) -> int:
    return int(rows.agg(F.sum(name)).first()[0] or 0)


def _explode_blocks(lanes: DataFrame) -> DataFrame:
    """Explode each lane's ``blocks`` count into ``block`` rows, splitting long lanes across tasks."""
    chunk_size = 1 << _SPAN_BITS[0]
    return (
        lanes.withColumn(
            "first", F.expr(f"explode(sequence(0L, blocks - 1, {chunk_size}L))")
        )
        .repartition(
            lanes.sparkSession.sparkContext.defaultParallelism, "lane", "first"
        )
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first, least(first + {chunk_size}, blocks) - 1))"
            ),
        )
        .drop("first", "blocks")
    )


def _release_slot(block: str, period: int) -> Column:
    return F.expr(f"({block}) * {period}BD DIV weight")


def _deadline_slot(block: str, period: int) -> Column:
    return F.expr(f"(({block} + 1) * {period}BD + weight - 1) DIV weight")


def _choose_span_bits(spark: SparkSession, slots: int) -> int:
    target_bits = (slots // spark.sparkContext.defaultParallelism).bit_length() - 1
    return min(max(target_bits, _SPAN_BITS[0]), _SPAN_BITS[-1])


def _with_running_total(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add the running ``total`` of ``amount`` per ``node`` to materialized rows, by ``order_cols``.

    Rows that match on all but the last order column form a bucket, which is summed independently.
    The bucket sums are then accumulated recursively, so no task processes a whole node.
    """
    *bucket_cols, sort_col = order_cols
    partition_cols = ["node", *bucket_cols]
    local_total = F.sum("amount").over(
        Window.partitionBy(*partition_cols).orderBy(sort_col)
    )
    if not bucket_cols:
        return rows.withColumn("total", local_total)
    sums = _with_running_total(
        rows.groupBy(*partition_cols).agg(F.sum("amount").alias("amount")), *bucket_cols
    )
    offsets = sums.selectExpr(*partition_cols, "total - amount AS before").hint("merge")
    return (
        rows.join(offsets, partition_cols)
        .withColumn("total", F.col("before") + local_total)
        .drop("before")
    )


class _DeadlineRanker:
    """Ranks blocks by deadline within slot intervals, with a bounded number of blocks per task.

    Intervals no longer than a span are ranked within that span's partition. Longer ones are ranked
    by ``band``, a span-sized bucket of blocks in priority order. Any number of blocks may share a
    release slot, but a span can only schedule one block per slot, so the rest go to later tiers.
    """

    def __init__(self, blocks: DataFrame, slots: int):
        self.bits = _choose_span_bits(blocks.sparkSession, slots)
        self._stored = WorkingTable(
            blocks.withColumns({"band": F.lit(0), "tier": F.lit(0)})
        )
        if slots > 1 << self.bits:
            bucket_cols = {
                "due": F.shiftright("deadline", self.bits),
                "peers": F.struct(
                    "deadline", F.shiftright("lane", self.bits).alias("lanes")
                ),
            }
            self._count_off("band", {"node": F.lit(0), **bucket_cols}, *bucket_cols)
            self._count_off("tier", {"node": F.col("release")}, "band")
        self.blocks = self._stored.rows

    def _ranked(self, blocks: DataFrame, *bucket_cols: str) -> DataFrame:
        with_priority = blocks.withColumn("urgency", F.struct("deadline", "lane"))
        return _with_running_total(with_priority, *bucket_cols, "urgency").drop(
            "urgency"
        )

    def _count_off(
        self, name: str, temp_cols: dict[str, Column], *bucket_cols: str
    ) -> None:
        blocks = self._stored.rows
        ranked = self._ranked(
            blocks.withColumns({**temp_cols, "amount": F.lit(1)}), *bucket_cols
        )
        bucketed = ranked.withColumn(name, F.shiftright(F.col("total") - 1, self.bits))
        self._stored.replace(bucketed.select(*blocks.columns))

    def by_span(self, blocks: DataFrame, at: str, tier: Column) -> DataFrame:
        """Repartition blocks by tier and by the span containing the slot in column ``at``."""
        keyed = blocks.withColumns({"span": F.shiftright(at, self.bits), "tier": tier})
        num_partitions = int(
            blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return keyed.repartition(num_partitions, "span", "tier")

    def hold(
        self, blocks: DataFrame, at: str, level: int, is_candidate: Column
    ) -> DataFrame:
        """Set ``wins`` on the 2 ** level highest-priority candidates in each interval.

        Intervals are 2 ** (level + 1) slots long. A block belongs to the interval containing the
        slot in its column ``at``.
        """
        blocks = blocks.withColumns(
            {"node": F.shiftright(at, level + 1), "amount": is_candidate.cast("int")}
        )
        wins = (F.col("amount") == 1) & (F.col("total") <= 1 << level)
        if level < self.bits:
            priority_window = Window.partitionBy("span", "tier", "node").orderBy(
                "deadline", "lane"
            )
            blocks = blocks.withColumn("total", F.sum("amount").over(priority_window))
            wins &= F.col("tier") == 0
        else:
            self._stored.replace(blocks)
            blocks = self._ranked(self._stored.rows, "band")
        return blocks.withColumn("wins", wins).drop("node", "amount", "total")

    def close(self, result: DataFrame) -> DataFrame:
        """Replace the working table with ``result`` and return the materialized rows."""
        self._stored.replace(result)
        return self._stored.rows


def earliest_deadline_first(blocks: DataFrame, slots: int) -> DataFrame:
    """Assign each block a ``slot`` based on its ``release``, ``deadline`` and ``lane``.

    Each slot is assigned to the released block with the earliest deadline, with ties broken by
    lowest lane. All blocks must be schedulable within ``slots`` slots.

    Follows Dekel and Sahni, "Binary Trees and Parallel Scheduling Algorithms" (1983). The bottom-up
    pass covers intervals of 1, 2, 4, ... slots. It sets bit k of ``fits`` if a block would be
    scheduled in the 2 ** k-slot interval containing its release, assuming no backlog from earlier
    intervals. The top-down pass splits each interval's blocks between its halves: the first half
    takes the highest-priority blocks among those that fit it or were released before it.
    """
    columns = blocks.columns
    num_levels = (slots - 1).bit_length()
    ranker = _DeadlineRanker(blocks, slots)
    release, tier, fits, slot, wins = map(
        F.col, ("release", "tier", "fits", "slot", "wins")
    )

    priority_window = Window.partitionBy("span", "tier", "release").orderBy(
        "deadline", "lane"
    )
    is_first = (F.row_number().over(priority_window) == 1) & (tier == 0)
    blocks = ranker.by_span(ranker.blocks, "release", tier)
    blocks = blocks.withColumn("fits", is_first.cast("bigint"))
    for level in range(num_levels - 1):
        in_first_half = F.getbit(release, F.lit(level)) == 0
        fits_half = F.getbit(fits, F.lit(level)) == 1
        # Overflow from the first half competes with the blocks that fit the second half.
        blocks = ranker.hold(blocks, "release", level, in_first_half != fits_half)
        bit = F.when(wins | (in_first_half & fits_half), 2 << level).otherwise(0)
        blocks = blocks.withColumn("fits", fits + bit)

    blocks = blocks.withColumn("slot", F.lit(0).cast("bigint"))
    for level in reversed(range(num_levels)):
        if level == min(num_levels, ranker.bits) - 1:
            blocks = ranker.by_span(blocks, "slot", F.lit(0))
        midpoint = slot + (1 << level)
        fits_half = F.getbit(fits, F.lit(level)) == 1
        is_candidate = (release < slot) | ((release < midpoint) & fits_half)
        blocks = ranker.hold(blocks, "slot", level, is_candidate)
        blocks = blocks.withColumn("slot", F.when(wins, slot).otherwise(midpoint))
    return ranker.close(blocks.select(*columns, "slot"))


def _compute_turn_offsets(lanes: DataFrame, period: int, horizon: int) -> DataFrame:
    """Compute the ``offset`` within the period of each lane's ``turn`` before slot ``horizon``."""
    num_released = F.expr(f"({horizon}BD * weight + {period}BD - 1) DIV {period}BD")
    lanes = lanes.select("lane", "weight", num_released.alias("blocks"))
    blocks = _explode_blocks(lanes).select(
        "lane",
        F.col("block").alias("turn"),
        _release_slot("block", period).alias("release"),
        _deadline_slot("block", period).alias("deadline"),
    )
    scheduled = earliest_deadline_first(blocks, _sum_column(lanes, "blocks"))
    return scheduled.where(F.col("slot") < horizon).selectExpr(
        "lane", "turn", "slot AS offset"
    )


def _assign_block_slots(
    rows: DataFrame, lanes: DataFrame, period: int, size: int
) -> DataFrame:
    """Assign a ``slot`` and starting ``position`` to each ``block`` of every weighted ``lane``."""
    lane_sizes = rows.where("weight IS NOT NULL").groupBy("lane", "weight").count()
    lane_sizes = materialize(
        lane_sizes.withColumn("blocks", F.expr(f"(count + {size:d} - 1) DIV {size:d}"))
    )
    [max_deadline] = lane_sizes.select(
        F.max(_deadline_slot("blocks - 1", period))
    ).first()
    if max_deadline is None:
        schema = "lane bigint, block bigint, slot bigint, position bigint"
        return create_literal_table(rows.sparkSession, [], schema)
    docs_in_block = F.least(F.lit(size), F.col("count") - F.col("block") * size)
    blocks = (
        _explode_blocks(lane_sizes)
        .withColumn("turn", F.expr("bigint(block % weight)"))
        .join(
            _compute_turn_offsets(lanes, period, min(max_deadline, period)).hint(
                "merge"
            ),
            ["lane", "turn"],
        )
        .withColumn("slot", F.expr(f"bigint((block DIV weight) * {period}BD) + offset"))
        .withColumn(
            "span",
            F.shiftright("slot", _choose_span_bits(rows.sparkSession, max_deadline)),
        )
        .select(
            "lane",
            "block",
            "slot",
            "span",
            docs_in_block.alias("amount"),
            F.lit(0).alias("node"),
        )
    )
    with_totals = _with_running_total(materialize(blocks), "span", "slot")
    return with_totals.selectExpr("lane", "block", "slot", "total - amount AS position")


def _with_rank(rows: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add a zero-based ``rank`` within each ``lane``, ordered by ``draw``.

    The high bits of ``draw`` split each lane into buckets (``stratum``), so a skewed source is
    ranked across many tasks and only the bucket counts are gathered in a single task.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn(
        "stratum", F.shiftright("draw", 64 - (4 * num_partitions).bit_length())
    )
    lane_window = Window.partitionBy("lane").orderBy("stratum")
    counts = rows.groupBy("lane", "stratum").count()
    offsets = counts.withColumn(
        "start", F.sum("count").over(lane_window) - F.col("count")
    ).drop("count")
    bucket_window = Window.partitionBy("lane", "stratum").orderBy(
        "draw", "doc_id", *tiebreakers
    )
    return rows.join(offsets, ["lane", "stratum"]).withColumn(
        "rank", F.col("start") + F.row_number().over(bucket_window) - 1
    )


def _draw(seed: int) -> Column:
    """Return a pseudorandom sort key for documents. Rows with a null ID are spread by their text."""
    return F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )


def _with_schedule(rows: DataFrame, mixture: Mixture, *tiebreakers: str) -> DataFrame:
    """Add the schedule columns to narrow rows containing ``doc_id``, ``source`` and ``draw``."""
    lanes = mixture.lanes(rows.sparkSession)
    block_size = mixture.block_docs
    period = _sum_column(lanes, "weight")
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("name")
    lanes = lanes.select(
        join_key, "lane", F.col("weight").cast(f"decimal({len(str(period))}, 0)")
    )

    rows = skew_join(
        materialize(rows).select("*", join_key), lanes, "name", "left"
    ).drop("name")
    ranked = _with_rank(rows.withColumn("lane", coalesce_zero("lane")), *tiebreakers)
    in_mix = (
        F.col("slot").isNotNull()
        if mixture.slots is None
        else F.col("slot") < mixture.slots
    )
    return (
        ranked.withColumn("block", F.expr(f"rank DIV {block_size:d}"))
        .join(
            _assign_block_slots(rows, lanes, period, block_size).hint("merge"),
            ["lane", "block"],
            "left",
        )
        .withColumn("target_share", F.try_divide("weight", F.lit(float(period))))
        .withColumn("release", _release_slot("block", period))
        .withColumn("deadline", _deadline_slot("block", period))
        .withColumn("position", F.col("position") + F.col("rank") % block_size)
        .withColumn("in_mix", is_true(in_mix))
    )


def build_schedule(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Compute each document's position in the interleaved output, without dropping any rows.

    Returns ``doc_id``, ``source``, the source's ``target_share``, the document's ``block`` within
    its source, the block's ``release``, ``deadline`` and ``slot``, a unique ``position``, and
    ``in_mix``, which is true if the slot precedes the end of the mixture. ``seed`` randomizes the
    order within each source. Positions are zero-based and contiguous, even after a partial block
    or an empty slot.

    An exhausted source leaves its slots empty, so the others keep their proportions. A source
    without a positive weight gets null slots and is excluded from the mix. The null source is
    treated like any other. Duplicate rows each get a position, as do rows with a null ``doc_id``
    or ``text``. Text length does not affect the schedule. Empty input produces empty output.
    """
    rows = docs.select("doc_id", "source", _draw(seed).alias("draw"))
    return _with_schedule(rows, mixture).select("doc_id", "source", *_SCHEDULE_COLUMNS)


def mix_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the documents that `build_schedule` includes in the mix, unchanged and in mix order.

    Text is shuffled twice regardless of input size: once to join with its position and once to
    partition by it. Positions are contiguous, so they split into equal ranges with no sampling pass.
    """
    packed = pack_rows_with_origin(docs)
    narrow = packed.select(
        *ORIGIN_COLUMNS, "row.doc_id", "row.source", "row.text"
    ).withColumns({"draw": _draw(seed), "text": F.xxhash64("text")})
    selected = _with_schedule(narrow, mixture, "text", *ORIGIN_COLUMNS).where("in_mix")
    positions = materialize(selected.select(*ORIGIN_COLUMNS, "position"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.expr(
        f"int(position DIV {positions.count() // num_partitions + 1})"
    )
    joined = packed.join(positions.hint("shuffle_hash"), list(ORIGIN_COLUMNS)).drop(
        *ORIGIN_COLUMNS
    )
    return unpack_rows(
        joined.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            "position"
        )
    )
