"""Size-balanced sharding using range partitioning with sampled boundaries.

A size-weighted sample of the keys gives quantile boundaries for many small ranges. Their exact sizes are then computed,
and oversized ranges are resampled and split again. Consecutive ranges make up a shard. Sampling only chooses the split
points, so balance is guaranteed, and each task numbers the rows of a range rather than a whole shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedhouse.llm.tables import collection_literal, deterministic_uniform
from feedhouse.sources.scratch import materialize

# A row's composite sort key, or a prefix of it.
Position = tuple[int, ...]

_POSITION_FIELDS = ("key", "id", "copy")
_PLACEMENT_DDL = "shard: int, slot: bigint, rows: bigint, stride: decimal(18, 0)"
_MIN_BIGINT = -(2**63)
_SAMPLES_PER_RANGE = 8
_MIN_RANGE_FRACTION = 2**-15


def text_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so null or empty text has size 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.02,
    range_size: int = 2**29,
    interleave: bool = False,
) -> DataFrame:
    """Add each row's `size`, its zero-based `shard`, and its contiguous zero-based `slot` within that shard.

    Rows are ordered by the integer `key`, then by `doc_id`, with nulls first. The default key is a hash of the text,
    which randomises the corpus order. The default size is `text_size`; sizes that are null or below 1 are set to 1.

    A shard deviates from the mean size by at most `tolerance` times the mean or by one row, whichever is larger. Range
    size is capped by that same margin, and by the larger of `range_size` and 1/32,768 of the table. This bounds the
    number of samples and ranges collected to the driver, regardless of table size.

    Rows with the same key stay together unless they exceed the range size limit. This also applies to rows that share
    both key and id, such as duplicates; their relative order is undefined. Shards may be empty if there are few rows,
    and empty input returns no rows. With `interleave`, slots are assigned with a golden-ratio stride instead, which
    spreads consecutive rows, such as duplicates of a text, evenly across the shard.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance must be above 0."
        )
    key = F.xxhash64("text") if key is None else key
    size = text_size() if size is None else size
    position = F.struct(
        F.coalesce(key.cast("bigint"), F.lit(_MIN_BIGINT)).alias("key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_BIGINT)).alias("id"),
        F.lit(_MIN_BIGINT).alias("copy"),
    )
    sharding_columns = position.alias("position"), F.greatest(
        size.cast("bigint"), F.lit(1)
    ).alias("size")
    keyed_df = docs.select(F.struct("*").alias("row"), *sharding_columns)
    weights_df = materialize(_aggregate_position_weights(keyed_df))
    total_size = weights_df.agg(F.sum("size")).first()[0] or 0
    size_limit = min(
        tolerance / num_shards * total_size,
        max(range_size, _MIN_RANGE_FRACTION * total_size),
    )
    if hot_keys := weights_df.where(
        (F.col("size") > size_limit) & (F.col("rows") > 1)
    ).collect():
        keyed_df = _number_duplicates(
            keyed_df, sorted(row.position for row in hot_keys)
        )
        weights_df = materialize(
            _aggregate_position_weights(keyed_df), replacing=weights_df
        )
    bounds, ranges = _compute_range_bounds(weights_df, size_limit)

    bucketed_df = keyed_df.withColumn("range_no", _range_index(bounds))
    placements = collection_literal(
        _assign_ranges_to_shards(ranges, len(bounds) + 1, num_shards),
        f"array<struct<{_PLACEMENT_DDL}>>",
    )
    placement = placements[F.col("range_no")]
    row_number = F.row_number().over(Window.partitionBy("range_no").orderBy("position"))
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    slot = placement["slot"] + row_number - 1
    if interleave:
        slot = (slot * placement["stride"] % placement["rows"]).cast("bigint")
    return bucketed_df.select(
        *passthrough_columns,
        "size",
        placement["shard"].alias("shard"),
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by shard. Each file is sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _aggregate_position_weights(df: DataFrame) -> DataFrame:
    """Aggregate size and row count by position, so heavily duplicated small rows are sampled by their total size."""
    return df.groupBy("position").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )


def _number_duplicates(df: DataFrame, hot_positions: list[Position]) -> DataFrame:
    """Assign unique copy ids to rows at the sorted `hot_positions`, materialised to stay stable across passes."""
    is_hot = F.get(
        _to_array_literal(hot_positions), _range_index(hot_positions) - 1
    ).eqNullSafe(F.col("position"))
    unique_position = F.col("position").withField(
        "copy", F.monotonically_increasing_id()
    )
    return df.where(~is_hot).union(
        materialize(df.where(is_hot).withColumn("position", unique_position))
    )


def _compute_range_bounds(
    weights_df: DataFrame, size_limit: float
) -> tuple[list[Position], list[Row]]:
    """Return bounds that keep every multi-position range within `size_limit`, and statistics for non-empty ranges."""
    bounds: list[Position] = []
    for attempt in count():
        bucketed_df = weights_df.withColumn("range_no", _range_index(bounds))
        ranges = bucketed_df.groupBy("range_no").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        ranges = sorted(ranges.collect())
        oversized = {
            stats.range_no: stats
            for stats in ranges
            if stats.size > size_limit and stats.first != stats.last
        }
        if not oversized:
            return bounds, ranges

        # Target half the size limit so that few of the new ranges need to be split again.
        sample_interval = size_limit / 2 / _SAMPLES_PER_RANGE
        is_oversized = collection_literal(
            [range_no in oversized for range_no in range(len(bounds) + 1)],
            "array<boolean>",
        )
        sample_df = bucketed_df.where(
            deterministic_uniform("position", F.lit(attempt)) * sample_interval
            < F.col("size")
        )
        sample_df = sample_df.where(is_oversized[F.col("range_no")]).select(
            "range_no", "position", "size"
        )
        samples = {range_no: {} for range_no in oversized}
        for range_no, position, size in sorted(sample_df.collect()):
            samples[range_no][position] = max(size, sample_interval)
        new_bounds = (
            bound
            for range_no, sample in samples.items()
            for bound in _split_range(oversized[range_no], sample, size_limit / 2)
        )
        bounds = sorted({*bounds, *new_bounds})


def _split_range(
    range_stats: Row, sample: dict[Position, float], target_size: float
) -> list[Position]:
    """Return split points strictly inside the range, on the first of key, id and copy that varies within it.

    If the sample yields none, split off that field's last value to guarantee termination.
    """
    prefix_len = 1 + [
        low == high for low, high in zip(range_stats.first, range_stats.last)
    ].index(False)
    first = range_stats.first[:prefix_len]
    last = range_stats.last[:prefix_len]
    prefix_weights = Counter()
    for position, weight in sample.items():
        prefix_weights[position[:prefix_len]] += weight
    interior_bounds = [
        bound
        for bound in _quantile_split_points(prefix_weights, target_size)
        if first < bound <= last
    ]
    return [
        bound + (_MIN_BIGINT,) * (len(_POSITION_FIELDS) - prefix_len)
        for bound in interior_bounds or [last]
    ]


def _quantile_split_points(
    sample: dict[Position, float], target_size: float
) -> Iterator[Position]:
    """Yield a split point when the running weight would exceed `target_size`, and after any position that alone does."""
    running_weight = 0
    for position, weight in sample.items():
        if running_weight + weight > target_size:
            yield position
            running_weight = 0
        running_weight += weight
        if weight > target_size:
            yield *position[:-1], position[-1] + 1


def _to_array_literal(positions: list[Position]) -> Column:
    fields = ", ".join(f"{field}: bigint" for field in _POSITION_FIELDS)
    return collection_literal(
        [dict(zip(_POSITION_FIELDS, position)) for position in positions],
        f"array<struct<{fields}>>",
    )


def _range_index(bounds: list[Position]) -> Column:
    """Count the bounds at or before the row's position, using binary search."""
    bounds_array = _to_array_literal(bounds)
    steps = collection_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= F.col("position"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int
) -> list[dict[str, int] | None]:
    """Map each range to the shard containing its midpoint, its starting slot, and that shard's row count and stride."""
    total_size = sum(stats.size for stats in ranges)
    cumulative_size = 0
    shard_row_counts = Counter()
    placements: list[dict[str, int] | None] = [None] * num_ranges
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * num_shards // (2 * total_size)
        placements[stats.range_no] = {"shard": shard, "slot": shard_row_counts[shard]}
        cumulative_size += stats.size
        shard_row_counts[shard] += stats.rows
    strides = {
        shard: {"rows": num_rows, "stride": _coprime_stride(num_rows)}
        for shard, num_rows in shard_row_counts.items()
    }
    return [
        placement and placement | strides[placement["shard"]]
        for placement in placements
    ]


def _coprime_stride(num_slots: int) -> int:
    """Return a stride near `num_slots` / golden ratio that is coprime with `num_slots`, so it visits each slot once."""
    return next(
        stride
        for stride in count(round(num_slots * (math.sqrt(5) - 1) / 2))
        if math.gcd(stride, num_slots) == 1
    )
