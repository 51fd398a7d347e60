"""Audit reports for tuning load settings and validating load assumptions."""

from pyspark.sql import DataFrame, SparkSession

from driftload.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    label_windows,
    format_timestamp_column,
    window_seconds,
)
from driftload.operators.latest import ID_FIELD
from driftload.operators.payloads import explode_records, projected_record_type
from driftload.reports import deduplication, traffic
from driftload.sources.dataset import Dataset


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).changes()


def _read_change_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_records(
        _read_changes(spark, data_dir), projected_record_type(ID_FIELD)
    )


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile change feed deliveries per hour to rule out silent data loss.

    Counts deliveries, distinct messages, invalid and empty messages, and retained and superseded records.
    """
    return label_windows(
        deduplication.count_delivery_outcomes(_read_changes(spark, data_dir), HOUR)
    )


def dead_letter_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from change messages that are valid JSON but have the wrong top-level type.

    Handles bare objects and double-encoded arrays. ``wins`` indicates whether a recovered record would
    change its hour's result, and therefore whether it is worth replaying.
    """
    return label_windows(
        deduplication.evaluate_salvaged_records(_read_changes(spark, data_dir), HOUR)
    )


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive field-level changes from the feed's full snapshots.

    Returns one row per record that has a previous record with the same id, with the top-level keys that differ
    and the time between the two.
    """
    return deduplication.detect_field_changes(Dataset(spark, data_dir).changes())


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the assumption that the latest update in an hour contains all of a chat's fields.

    Per day and key, counts the (hour, id) groups that had a value and those that lose it when only the latest
    record is kept.
    """
    return deduplication.count_lost_values(_read_changes(spark, data_dir), HOUR)


def stale_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which deduplicating by publish time dropped a newer state.

    Returns one row per retained record whose ``modified_at`` is older than that of another record with the same
    id and hour.
    """
    return label_windows(
        deduplication.find_stale_latest_records(
            _read_changes(spark, data_dir), HOUR, "modified_at"
        )
    )


def window_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare window sizes from 17 seconds to one day to help choose one for a load.

    Longer windows mean fewer loads and fewer rows, but larger batches.
    """
    window_sizes = [window_seconds(minutes) for minutes in (0.29, 1, 5, 60, 1440)]
    return deduplication.compare_window_sizes(
        _read_changes(spark, data_dir), window_sizes
    )


def late_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data that hourly windows would drop at each delay, to help choose the allowed lateness.

    Returns one row per delay from zero to one day, with the late messages and records and the ids that would be
    lost or stale.
    """
    return deduplication.measure_loss_by_delay(
        _read_changes(spark, data_dir), HOUR, (0, MINUTE, 10 * MINUTE, HOUR, DAY)
    )


def attribute_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spelling variants of case message attribute keys. A load copies only exact matches."""
    return traffic.count_attribute_spellings(
        Dataset(spark, data_dir).read("case_messages")
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routing keys for which loading in arrival order would keep stale state.

    Returns one row per key with a message that arrived after a later-published one, with the largest such lag.
    """
    return traffic.find_out_of_order_keys(
        Dataset(spark, data_dir).read("change_messages")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 longest gaps in each feed, during which no window closes and no file is written.

    Each gap includes the number of five-minute windows it left empty.
    """
    gaps = traffic.find_longest_gaps(
        Dataset(spark, data_dir).deliveries(), 20, 5 * MINUTE
    )
    return gaps.withColumns(
        {name: format_timestamp_column(name) for name in ("gap_start", "gap_end")}
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct chats that change per hour, per day and overall.

    This determines a window's load size and state size. Record counts are exact.
    """
    return traffic.estimate_distinct_ids(_read_change_ids(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of delivery lag and payload size, to set allowed lateness and size executors.

    Lag is in microseconds and may be negative because of clock skew.
    """
    return traffic.estimate_lag_quantiles(Dataset(spark, data_dir).deliveries())


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot chat ids that dominate a day of the change feed and skew its windows.

    Reports every id with at least 1 percent of the day's records, and none with less than 0.5 percent.
    """
    return traffic.find_hot_ids(_read_change_ids(spark, data_dir), min_share=0.0075)


def volume_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a feed's volume fell below a third of its baseline, as in an outage.

    The baseline is fitted per feed from the day of week and hour of day. Hours with no data also get a row.
    """
    return label_windows(
        traffic.compute_volume_baseline(
            Dataset(spark, data_dir).deliveries(), low_share=1 / 3
        )
    )
