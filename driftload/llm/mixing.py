"""Interleave sources in proportion to target weights using Pfair scheduling.

Each source is shuffled and split into blocks. For a source with share w, block i (zero-based) is released at
slot floor(i / w) and must run before slot ceil((i + 1) / w). Each slot is assigned the released block with
the earliest deadline. After any t slots, each source's block count differs from w * t by less than one
(Baruah et al., "Proportionate Progress").

The schedule's period is the sum of the integer weights, so one period determines every block's slot and rows
are positioned using only Spark expressions. Rows are ranked by hash range, so no source is ranked in a single
task. Quotas are met exactly, so their period can be as long as the mix; it is generated slot by slot and
written in batches.

Sources with the same quota form one stream and share its slots round-robin. Each turn's window lies within
that of the member's own block, so the bound holds for every source without collecting sources to the driver.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from driftload.functions.columns import constant_frame
from driftload.llm.corpus import broadcast_if_small, unpack_row_struct
from driftload.session import materialize, new_scratch_path, get_shuffle_parallelism

# Catch-all key in a weights mapping, covering all unlisted sources and the null source.
OTHER_SOURCES = None
# Longest period to broadcast, in slots. Finer shares in a mapping are rounded to this resolution; quotas never are.
MAX_PERIOD = 100_000

_SLOT_BATCH_SIZE = 1 << 17

Weights = Mapping[str | None, int | float | Fraction] | DataFrame


def schedule(
    documents: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Add the following scheduling columns to every row, replacing existing columns of the same name.

    ``target_share``: the share of the row's ``source``, exact for quotas, otherwise from :func:`to_integer_weights`.
    ``block``: the index of the row's block within its source, with ``block_size`` rows per block.
    ``release``, ``deadline``: the inclusive start and exclusive end of the slots in which the block may run.
    ``slot``: the slot assigned to the block.
    ``position``: the row's zero-based position across all slots.
    ``in_mix``: whether the slot precedes the first one that a source cannot fill. These positions are contiguous
    and every prefix matches the weights. Later rows are the surplus of the larger sources.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` and its row ``quota``, which is rounded
    up to whole blocks. The DataFrame may have any number of sources, including null. With quotas, the mix runs at
    least until all of them are met; a block that its source cannot fill by then leaves a gap in the positions.

    The weight of empty sources is redistributed to the rest. Rows of a source without a positive weight get null
    scheduling values and are not in the mix; a null source uses the weight of ``OTHER_SOURCES``. ``seed`` and
    ``doc_id`` determine the order within a source, with the whole row as tiebreaker for null or equal ids.
    Duplicate rows each get their own position.
    """
    spark = documents.sparkSession
    n_partitions = get_shuffle_parallelism(documents.sparkSession)
    df = documents.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        *_random_sort_columns("doc_id", n_partitions, seed),
    )
    has_quotas = isinstance(weights, DataFrame)
    df, member_counts, stream_weights = (
        _assign_streams_by_quota(df, weights, block_size, n_partitions)
        if has_quotas
        else _assign_streams_by_name(df, weights)
    )
    range_counts = materialize(df.groupBy("stream", "member", "range").count())
    period = sum(stream_weights.values())
    slots_df = _build_slot_table(spark, stream_weights)
    stream_rows = [
        {"stream": stream, "part": weight, "members": member_counts[stream]}
        for stream, weight in stream_weights.items()
    ]
    streams_df = broadcast(
        constant_frame(spark, stream_rows, "stream BIGINT, part BIGINT, members BIGINT")
    )

    def assign_slots(ranked_df: DataFrame) -> DataFrame:
        return (
            ranked_df.join(streams_df, "stream", "left")
            .withColumn("block", expr(f"IF(part IS NULL, NULL, rank div {block_size})"))
            .withColumn("turn", expr("(block * members + member) % part"))
            .join(slots_df, ["stream", "turn"], "left")
            .withColumn(
                "slot", expr(f"(block * members + member) div part * {period} + at")
            )
        )

    first_missing_ranks = range_counts.groupBy("stream", "member").agg(
        F.sum("count").alias("rank")
    )
    cutoff_slot = assign_slots(first_missing_ranks).agg(F.min("slot")).first()[0] or 0
    if has_quotas:
        cutoff_slot = max(cutoff_slot, sum(_count_blocks(member_counts).values()))
    # Cast to decimal because products of this value can overflow 64 bits.
    cycle_length = f"CAST(members AS DECIMAL(38)) * {period}"
    return unpack_row_struct(
        assign_slots(
            _rank_within_groups(df, range_counts, n_partitions, "stream", "member")
        ),
        target_share=try_divide("part", expr(f"double({cycle_length})")),
        block=col("block"),
        release=expr(f"block * {cycle_length} div part"),
        deadline=expr(f"((block + 1) * {cycle_length} + part - 1) div part"),
        slot=col("slot"),
        position=expr(f"slot * {block_size} + rank % {block_size}"),
        in_mix=expr(f"coalesce(slot < {cutoff_slot}, false)"),
    )


def mix(
    documents: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`schedule` includes in the mix, in order and with only their original columns."""
    packed_df = documents.select("doc_id", "source", struct("*").alias("own"))
    return (
        schedule(packed_df, weights, block_size, seed)
        .where("in_mix")
        .orderBy("position")
        .select("own.*")
    )


def balanced_weights(documents: DataFrame, keep: float = 0.8) -> DataFrame:
    """Return a row ``quota`` per ``source`` for the most even mix that retains the fraction ``keep`` without repeats.

    Small sources are kept in full and large ones share a common cap (Chung et al., "UniMax"), rounded up to
    whole rows. Only the distinct source sizes are collected to the driver: fewer than sqrt(2n) for n rows.
    """
    counts = materialize(documents.groupBy("source").agg(F.count("*").alias("size")))
    size_histogram = sorted(counts.groupBy("size").count().collect())
    remaining_rows = Fraction(str(keep)) * sum(
        size * n_sources for size, n_sources in size_histogram
    )
    cap = 0
    remaining_sources = sum(n_sources for _, n_sources in size_histogram)
    for size, n_sources in size_histogram:
        cap = math.ceil(remaining_rows / remaining_sources)
        if cap <= size:
            break
        remaining_rows = remaining_rows - size * n_sources
        remaining_sources = remaining_sources - n_sources
    return counts.select("source", least("size", lit(cap)).alias("quota"))


def to_integer_weights(weights: Mapping[int, int | float | Fraction]) -> dict[int, int]:
    """Scale the positive weights to the smallest integers in the same ratio. Floats use their printed value.

    If the integers would sum to more than ``MAX_PERIOD``, as with powers of the source sizes, each share is
    rounded to units of ``1 / MAX_PERIOD``, with a minimum of one unit.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        stream: Fraction(str(weight)) for stream, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights.values())),
        MAX_PERIOD,
    )
    return {
        stream: max(round(weight / total * period), 1)
        for stream, weight in exact_weights.items()
    }


def period_slots(stream_weights: Mapping[int, int]) -> dict[int, list[int]]:
    """Return each stream's slots in one period, scheduled earliest deadline first. Ties go to the lower stream id."""
    slots = {stream: [] for stream in stream_weights}
    for stream, _, slot in _iter_period_slots(stream_weights):
        slots[stream].append(slot)
    return slots


def _iter_period_slots(
    stream_weights: Mapping[int, int],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(stream, turn, slot)`` in slot order, keeping only one entry per stream in memory."""
    period = sum(stream_weights.values())
    turns = dict.fromkeys(stream_weights, 0)
    releases = defaultdict(list, {0: list(stream_weights)})
    ready = []
    for slot in range(period):
        for stream in releases.pop(slot, ()):
            deadline = (
                (turns[stream] + 1) * period + stream_weights[stream] - 1
            ) // stream_weights[stream]
            heapq.heappush(ready, (deadline, stream))
        _, stream = heapq.heappop(ready)
        yield stream, turns[stream], slot
        turns[stream] += 1
        releases[
            max(turns[stream] * period // stream_weights[stream], slot + 1)
        ].append(stream)


def _build_slot_table(
    spark: SparkSession, stream_weights: Mapping[int, int]
) -> DataFrame:
    """Build a lookup table from ``stream`` and ``turn`` to ``at``, the slot within one period."""
    period = sum(stream_weights.values())
    schema = "stream LONG, turn LONG, at LONG"
    if period <= MAX_PERIOD:
        stream_slots = period_slots(stream_weights).items()
        slot_rows = [
            {"stream": stream, "turn": turn, "at": slot}
            for stream, slots in stream_slots
            for turn, slot in enumerate(slots)
        ]
        return broadcast(constant_frame(spark, slot_rows, schema))
    path = new_scratch_path(spark, "period")
    slot_iter = _iter_period_slots(stream_weights)
    for _ in range(0, period, _SLOT_BATCH_SIZE):
        batch = np.fromiter(islice(slot_iter, _SLOT_BATCH_SIZE), (np.int64, 3))
        spark.createDataFrame(
            pa.table([*batch.T], ["stream", "turn", "at"])
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _assign_streams_by_name(
    df: DataFrame, weights: Mapping
) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Assign one ``stream`` per key of ``weights``.

    Return the rows with their stream, the member count per stream and the integer weight per stream.
    """
    sources = sorted(
        weights, key=lambda source: (source is OTHER_SOURCES, source or "")
    )
    named_streams = [
        {"source": source, "stream": stream}
        for stream, source in enumerate(sources)
        if source is not OTHER_SOURCES
    ]
    streams_df = broadcast(
        constant_frame(df.sparkSession, named_streams, "source STRING, stream BIGINT")
    )
    id_columns = {
        "stream": coalesce("stream", lit(len(named_streams))),
        "member": lit(0),
    }
    df = df.join(streams_df, "source", "left").withColumns(id_columns)
    member_counts = {row.stream: 1 for row in df.select("stream").distinct().collect()}
    active_weights = {
        stream: weights[source]
        for stream, source in enumerate(sources)
        if stream in member_counts
    }
    return df, member_counts, to_integer_weights(active_weights)


def _assign_streams_by_quota(
    df: DataFrame, quotas: DataFrame, block_size: int, n_partitions: int
) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Like :func:`_assign_streams_by_name`, but assign one ``stream`` per quota and index its sources as ``member``."""
    join_condition = expr("name <=> source")
    # Negate the block count so that ties go to the larger quota.
    stream = f"-((bigint(ceil(quota)) + {block_size - 1}) div {block_size}) AS stream"
    quota_filter = "IF(quota < 0 OR quota >= double('inf'), raise_error('quotas must be finite and not negative'), quota > 0)"
    named_streams = quotas.where(quota_filter).selectExpr(
        "string(source) AS name", stream
    )
    matched_df = named_streams.join(
        df.select("source").distinct(), join_condition, "left_semi"
    )
    sources = materialize(
        matched_df.select("*", *_random_sort_columns("name", n_partitions, 0))
    )
    range_counts = materialize(sources.groupBy("stream", "range").count())
    ranked_sources = materialize(
        _rank_within_groups(
            sources.withColumn("row", col("name")), range_counts, n_partitions, "stream"
        )
    )
    member_counts = dict(range_counts.groupBy("stream").sum("count").collect())
    df = df.join(
        broadcast_if_small(
            ranked_sources.selectExpr("name", "stream", "rank AS member")
        ),
        join_condition,
        "left",
    )
    # Sources without a quota default to a stream that has no weight.
    df = df.withColumns({name: coalesce(name, lit(0)) for name in ("stream", "member")})
    block_counts = _count_blocks(member_counts)
    n_periods = math.gcd(*block_counts.values())
    return (
        df,
        member_counts,
        {stream: count // n_periods for stream, count in block_counts.items()},
    )


def _count_blocks(member_counts: Mapping[int, int]) -> dict[int, int]:
    """Return the number of blocks each stream needs to meet all of its members' quotas."""
    return {stream: -stream * count for stream, count in member_counts.items()}


def _random_sort_columns(column: str, n_partitions: int, seed: int) -> list[Column]:
    """Return ``draw``, a pseudorandom sort key hashed from ``column``, and ``range``, its hash range index."""
    sort_key = shiftrightunsigned(xxhash64(column, lit(seed)), 1)
    range_id = call_function(
        "div", sort_key, lit(((1 << 63) - 1) // n_partitions)
    ).cast("int")
    return [sort_key.alias("draw"), range_id.alias("range")]


def _rank_within_groups(
    df: DataFrame, range_counts: DataFrame, n_partitions: int, *group_keys: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by ``draw``, using offsets from ``range_counts``.

    Each task processes one hash range across all groups, so large groups do not cause skew.
    """
    offset = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("range")
    ) - col("count")
    rank_window = Window.partitionBy("range", *group_keys).orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    offsets_df = broadcast_if_small(
        range_counts.select(*group_keys, "range", offset.alias("before"))
    )
    partitioned_df = df.join(offsets_df, [*group_keys, "range"]).repartitionById(
        n_partitions, col("range")
    )
    return partitioned_df.withColumn(
        "rank", col("before") + row_number().over(rank_window) - 1
    )
