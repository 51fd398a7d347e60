"""Reports on message volume, ordering and latency in a feed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    struct,
    unix_seconds,
    weekday,
    zeroifnull,
)

from driftload.functions.columns import constant_frame
from driftload.functions.json_values import string_at
from driftload.functions.times import (
    DAY,
    HOUR,
    date_label,
    window_start_label,
    to_utc_ntz,
    window_start,
)
from driftload.operators.latest import ID_FIELD, PUBLISH_ORDER
from driftload.operators.ordering import (
    OrderedGroups,
    max_before,
    position,
    lag_struct,
    size,
)
from driftload.session import materialize

# 2**15 registers: a standard error of 0.6 percent in at most 32 KB per sketch.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.05 percent of its input.
_MAX_TRACKED_IDS = 10_000
_WEEKDAYS, _HOURS = 7, 24


def add_window_row_numbers(records: DataFrame, seconds: int) -> DataFrame:
    """Return each record's row number ``seq`` in its window by publish order, and the window's ``batch_size``."""
    record_keys = records.select(
        window_start("publish_time", seconds), *PUBLISH_ORDER
    ).distinct()
    return (
        OrderedGroups.of(record_keys, ["window_start"], PUBLISH_ORDER)
        .measure(seq=position(), batch_size=size())
        .rows
    )


def get_failed_batch_sizes(failed_records: DataFrame, seconds: int) -> DataFrame:
    """Return the repair batch size per destination and ``proc_time`` window."""
    return (
        failed_records.groupBy(
            "destination", window_start("proc_time", seconds), "message_id"
        )
        .agg(
            expr("count(*) AS rows"),
            expr("sum(octet_length(text)) AS bytes"),
            expr("min(proc_time) AS first"),
        )
        .groupBy("destination", "window_start")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("message_count"),
            zeroifnull(F.sum("bytes")).alias("record_bytes"),
            min_by("message_id", struct("first", "message_id")).alias(
                "first_message_id"
            ),
        )
    )


def count_attribute_spellings(messages: DataFrame) -> DataFrame:
    """Return the normalized form, message count and distinct value count of each raw attribute key."""
    return (
        messages.selectExpr("message_id", "explode(attributes) AS (attribute, value)")
        .distinct()
        .groupBy("attribute")
        .agg(
            expr("count(*) AS message_count"),
            expr("count(DISTINCT value) AS distinct_values"),
        )
        .selectExpr(
            "attribute",
            "lower(trim(attribute)) AS plain_form",
            "message_count",
            "distinct_values",
        )
    )


def find_out_of_order_keys(messages: DataFrame) -> DataFrame:
    """Find ordering keys whose messages arrived out of publish order."""
    keyed_df = messages.where("ordering_key != ''")
    times = keyed_df.selectExpr(
        "ordering_key",
        "arrival_time",
        "unix_micros(publish_time) AS published",
        "message_id",
    )
    # Break arrival time ties by publish order, so that simultaneous arrivals do not count as out of order.
    arrivals = OrderedGroups.of(
        times.distinct(), ["ordering_key"], ["arrival_time", "published", "message_id"]
    )
    out_of_order_micros = expr("IF(latest > published, latest - published, NULL)")
    return (
        arrivals.measure(latest=max_before("published"))
        .rows.groupBy("ordering_key")
        .agg(
            count("*").alias("message_count"),
            count(out_of_order_micros).alias("overtaken_count"),
            F.max(out_of_order_micros).alias("max_setback_micros"),
        )
        .where("overtaken_count > 0")
    )


def find_longest_gaps(messages: DataFrame, top_n: int, seconds: int) -> DataFrame:
    """Find the ``top_n`` longest gaps between publish times per ``feed``, with the number of empty windows in each."""
    times = messages.select("feed", col("publish_time").alias("gap_end")).distinct()
    lagged_df = (
        OrderedGroups.of(times, ["feed"], ["gap_end"])
        .measure(before=lag_struct("gap_end"))
        .rows
    )
    gaps = lagged_df.where(isnotnull("before")).selectExpr(
        "feed", "before.gap_end AS gap_start", "gap_end"
    )
    gap_micros = expr("unix_micros(gap_end) - unix_micros(gap_start)")
    windows_apart = floor(unix_seconds("gap_end") / seconds) - floor(
        unix_seconds("gap_start") / seconds
    )
    # Spark limits each task to ``top_n`` gaps per feed before the shuffle.
    rank = row_number().over(
        Window.partitionBy("feed").orderBy(gap_micros.desc(), "gap_start")
    )
    return gaps.select(
        "feed",
        rank.alias("gap_rank"),
        "gap_start",
        "gap_end",
        gap_micros.alias("gap_micros"),
        greatest(windows_apart - 1, lit(0)).alias("empty_windows"),
    ).where(col("gap_rank") <= top_n)


def _select_string_ids(records: DataFrame, seconds: int) -> DataFrame:
    return records.select(
        window_start("publish_time", seconds), string_at(ID_FIELD)
    ).where("id IS NOT NULL")


def estimate_distinct_ids(records: DataFrame) -> DataFrame:
    """Estimate distinct id counts per hour, per day and overall, using one HyperLogLog sketch per hour."""
    # Prefix each id because the sketch skips empty strings, which are valid ids.
    sketch = hll_sketch_agg(concat(lit("#"), "id"), _SKETCH_BITS).alias("sketch")
    hourly_df = (
        _select_string_ids(records, HOUR)
        .groupBy("window_start")
        .agg(expr("count(*) AS records"), sketch)
    )
    periods = create_map(
        lit("hour"),
        window_start_label(),
        lit("day"),
        date_label(),
        lit("all"),
        lit("all"),
    )
    return (
        hourly_df.select(
            "records", "sketch", explode(periods).alias("grain", "period_label")
        )
        .groupBy("grain", "period_label")
        .agg(
            F.sum("records").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("id_estimate"),
        )
    )


def find_hot_ids(records: DataFrame, min_share: float) -> DataFrame:
    """Find ids with an estimated ``min_share`` or more of a day's records, using one fixed-size sketch per day."""
    top_ids = expr(f"approx_top_k(id, {int(1 / min_share) * 2}, {_MAX_TRACKED_IDS})")
    return (
        _select_string_ids(records, DAY)
        .groupBy("window_start")
        .agg(count("*").alias("day_records"), top_ids.alias("top"))
        .select(
            date_label(), "day_records", inline("top").alias("id", "record_estimate")
        )
        .where(col("record_estimate") >= col("day_records") * min_share)
        .select("dt", "id", "day_records", "record_estimate")
    )


def estimate_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of delivery lag (microseconds) and payload size (bytes) per ``feed`` and day."""
    lag = expr("unix_micros(arrival_time) - unix_micros(publish_time)")
    daily_df = messages.groupBy("feed", window_start("publish_time", DAY)).agg(
        count("*").alias("row_count"),
        F.max(lag).alias("lag_max"),
        percentile_approx(lag, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias("lags"),
        percentile_approx(
            expr("bigint(nvl(length(data), 0))"), [0.5, 0.99], _QUANTILE_ACCURACY
        ).alias("sizes"),
    )
    return daily_df.withColumn("dt", date_label()).selectExpr(
        "feed",
        "dt",
        "row_count",
        "lag_max",
        "lags[0] AS lag_p50",
        "lags[1] AS lag_p95",
        "lags[2] AS lag_p99",
        "sizes[0] AS size_p50",
        "sizes[1] AS size_p99",
    )


def count_hourly_messages(messages: DataFrame) -> DataFrame:
    """Count distinct messages per ``feed`` and hour, zero-filling gaps between the feed's first and last hour."""
    counts = materialize(
        messages.groupBy(
            "feed", floor(unix_seconds("publish_time") / HOUR).alias("hour")
        ).agg(count_distinct("message_id").alias("message_count"))
    )
    hour_spine = counts.groupBy("feed").agg(
        explode(sequence(F.min("hour"), F.max("hour"))).alias("hour")
    )
    return hour_spine.join(counts, ["feed", "hour"], "left").selectExpr(
        "feed",
        f"timestamp_seconds(hour * {HOUR}) AS window_start",
        "nvl(message_count, 0) AS message_count",
    )


def compute_volume_baseline(messages: DataFrame, low_share: float) -> DataFrame:
    """Return each hour's volume with the ``baseline`` for its weekday and hour of day, and an ``is_low`` flag.

    The model is ``ln(count + 1) = weekday effect + hour effect``. Its least-squares fit needs only the
    count and mean of each of a feed's 168 hour-of-week buckets, which are aggregated in Spark.
    """
    utc_time = expr(to_utc_ntz("window_start"))
    volume = count_hourly_messages(messages).withColumns(
        {"weekday": weekday(utc_time), "hour": hour(utc_time)}
    )
    bucket_key = ["feed", "weekday", "hour"]
    aggregations = expr("count(*) AS hours"), expr("avg(log1p(message_count)) AS mean")
    buckets = volume.groupBy(*bucket_key).agg(*aggregations).collect()
    feeds = {row.feed for row in buckets}
    fitted = [
        row
        for feed in feeds
        for row in _fit_baselines([row for row in buckets if row.feed == feed])
    ]
    baselines = constant_frame(
        messages.sparkSession,
        fitted,
        "feed STRING, weekday INT, hour INT, baseline DOUBLE",
    )
    is_low = col("message_count") + 1 < col("baseline") * low_share
    return volume.join(broadcast(baselines), bucket_key).select(
        "feed", "window_start", "message_count", "baseline", is_low.alias("is_low")
    )


def _fit_baselines(buckets: Sequence[Row]) -> list[dict]:
    """Fit least squares to bucket means weighted by bucket size, which is equivalent to fitting the hourly rows."""
    design = np.hstack(
        [
            np.eye(_WEEKDAYS)[[b.weekday for b in buckets]],
            np.eye(_HOURS)[[b.hour for b in buckets]],
        ]
    )
    weights = np.sqrt([b.hours for b in buckets])
    effects, *_ = np.linalg.lstsq(
        design * weights[:, None], weights * [b.mean for b in buckets], rcond=1e-10
    )
    return [
        {**b.asDict(), "baseline": baseline}
        for b, baseline in zip(buckets, np.exp(design @ effects).tolist())
    ]
