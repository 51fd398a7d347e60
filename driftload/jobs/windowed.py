"""Windowed load: archive the latest record per id in each window, then append it to a table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds

from driftload.files import Location
from driftload.functions.times import window_start
from driftload.jobs.loading import Load, append_windows
from driftload.jobs.table_upkeep import delete_rows
from driftload.operators.evolution import ADD_AND_RELAX, EvolutionPolicy
from driftload.operators.fit import filter_valid
from driftload.operators.latest import (
    ID_FIELD,
    PUBLISH_ORDER,
    WINDOW_GROUP,
    keep_latest_per_key,
    find_superseded_versions,
    deduplicate_with_dead_letters,
    get_window_versions,
)
from driftload.operators.payloads import WHOLE_MESSAGE_POS
from driftload.session import broadcast_up_to, run_concurrently, materialize
from driftload.sinks.archive import Supplement, archive_root, write_windows
from driftload.sinks.batches import BatchFolder
from driftload.sinks.table import Table, safe_folder_name

WINDOW = "window"
LATE = "late"

_LINEAGE_COLUMNS = ["window_start", "message_id", "pos"]


@dataclass(frozen=True)
class WindowedLoad:
    """Deduplicates, archives and loads a feed by time window.

    ``prefix`` identifies the feed in the archive and the log. Archiving is disabled without ``output_path``.
    Set ``same_on_retry`` only if every attempt at a load receives the same messages, as in a streaming micro-batch.
    """

    table: Table
    seconds: int
    prefix: str
    output_path: str | None = None
    id_field: str = ID_FIELD
    policy: EvolutionPolicy = ADD_AND_RELAX
    same_on_retry: bool = False

    def outcomes(self, messages_df: DataFrame) -> DataFrame:
        return deduplicate_with_dead_letters(messages_df, self.seconds, self.id_field)

    def submit(self, messages_df: DataFrame) -> None:
        """Load a bounded batch of complete windows. Windows already in the table's log are skipped before parsing.

        Each submission takes a sequence number. If two run concurrently, only one claims the number;
        the other rereads the log and retries.
        """
        load_prefix = f"{safe_folder_name(self.prefix)}-submission-"
        while True:
            load_name = f"{load_prefix}{len(self.table.loads.names(load_prefix)):08d}"
            if self.deliver(load_name, self.outcomes(self.not_loaded(messages_df))):
                return

    def delivered(self) -> DataFrame:
        """Return the log entries for this feed's windows."""
        return self.table.log().where(col("source") == self.prefix)

    def not_loaded(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages whose windows are not yet in the log.

        Only the distinct window starts are joined to the log. The messages themselves are filtered with a
        predicate that lets the scan skip files before the first pending window and after the last.
        """
        if not self.table.loads.holding("log"):
            return messages_df
        start_col = unix_seconds(window_start("publish_time", self.seconds))
        logged_df = (
            self.delivered()
            .selectExpr("unix_seconds(window_start) AS start", "true AS is_logged")
            .distinct()
        )
        windows = (
            messages_df.select(start_col.alias("start"))
            .dropna()
            .distinct()
            .join(logged_df, "start", "left")
            .collect()
        )
        pending_starts = [window.start for window in windows if not window.is_logged]
        if not pending_starts:
            return messages_df.limit(0)
        first_start = min(pending_starts)
        last_start = max(pending_starts)
        loaded_starts = [
            window.start
            for window in windows
            if window.is_logged and first_start < window.start < last_start
        ]
        return _filter_by_publish_time(
            messages_df, first_start, last_start + self.seconds
        ).where(~start_col.isin(loaded_starts))

    def submit_in_runs(self, messages_df: DataFrame, windows_per_run: int) -> None:
        """Load a large backlog in chunks, oldest first, with the same result as a single :meth:`submit`.

        This limits both cache usage and the work lost on failure. It works best when source files are
        roughly in publish order, so that each run can skip the other runs' files.
        """
        run_seconds = self.seconds * windows_per_run
        run_starts_df = messages_df.select(
            unix_seconds(window_start("publish_time", run_seconds))
        ).distinct()
        for (start,) in sorted(run_starts_df.collect()):
            self.submit(
                _filter_by_publish_time(messages_df, start, start + run_seconds)
            )

    def recover_late(self, messages_df: DataFrame) -> None:
        """Backfill records that the stream dropped only for being late, from a retained copy of the feed.

        Latest records and dead letters missing from the table, up to the last delivered window, are added to
        the archive and table. Superseded records are then deleted from the table and quarantine to restore
        one record per id and window; they remain in the archive. Rerun to complete a failed backfill.
        """
        (last_start,) = (
            self.delivered().selectExpr("unix_seconds(max(window_start))").first()
        )
        (first_start,) = messages_df.select(
            unix_seconds(F.min(window_start("publish_time", self.seconds)))
        ).first()
        if first_start is None or last_start is None:
            return
        snapshot = self.table.snapshot()
        closed_messages_df = _filter_by_publish_time(
            messages_df, first_start, last_start + self.seconds
        )
        dead_letter_key = (
            window_start("publish_time", self.seconds),
            "message_id",
            lit(WHOLE_MESSAGE_POS),
        )
        existing_keys_df = materialize(
            snapshot.rows()
            .select(_LINEAGE_COLUMNS)
            .union(snapshot.quarantine().select(_LINEAGE_COLUMNS))
            .union(self.table.dead_letters().select(*dead_letter_key))
            .where(f"window_start >= timestamp_seconds({first_start})")
        )
        load_prefix = f"{safe_folder_name(self.prefix)}-{LATE}-"
        load_name = f"{load_prefix}{sum(load.startswith(load_prefix) for load in snapshot.loads):08d}"
        versions_df = materialize(
            get_window_versions(closed_messages_df, self.seconds, self.id_field)
        )
        latest_df = materialize(
            keep_latest_per_key(versions_df, WINDOW_GROUP, PUBLISH_ORDER)
        )
        missing_df = materialize(
            latest_df.join(existing_keys_df, _LINEAGE_COLUMNS, "left_anti")
        )
        self.deliver(load_name, self._outcomes_of(missing_df, closed_messages_df), LATE)
        superseded_df = find_superseded_versions(versions_df, latest_df).join(
            existing_keys_df, _LINEAGE_COLUMNS, "left_semi"
        )
        delete_rows(self.table.snapshot(), broadcast_up_to(materialize(superseded_df)))

    def _outcomes_of(self, latest_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        """Return the outcomes for the versions in ``latest_df``, parsing only the messages that contain them."""
        # A struct join key is null-safe: unlike a plain column, it also matches when the id is null.
        join_key = struct("message_id", "publish_time")
        matched_df = messages_df.join(
            broadcast_up_to(latest_df.select(join_key.alias("sent"))),
            join_key == col("sent"),
            "left_semi",
        )
        return self.outcomes(matched_df).join(
            latest_df.select(*WINDOW_GROUP), list(WINDOW_GROUP), "left_semi"
        )

    def deliver(
        self, load_name: str, outcomes_df: DataFrame, route: str = WINDOW
    ) -> bool:
        """Archive, then load, complete windows. Return False if ``load_name`` is taken. Safe to retry on failure."""
        with Load(self.table, load_name, outcomes_df, self.policy) as load:
            # Every partition has been read at this point, which the streaming state store needs to commit its batch.
            if load.rows.isEmpty():
                return True
            if load_name in self.table.loads:
                return False
            run_concurrently(
                self.table.spark,
                partial(self.archive, filter_valid(load.rows), load_name),
                load.grow,
            )
            routed_df = load.rows.withColumn("route", lit(route))
            return append_windows(
                self.table, load_name, self.prefix, routed_df, load.growth
            )

    def archive(self, latest_df: DataFrame, load_name: str) -> None:
        """Archive a load, overwriting the output of its failed attempts but never that of another load.

        With ``same_on_retry``, the write is skipped if an earlier attempt archived the entire load.
        """
        if self.output_path is None or self._is_archived(load_name):
            return
        supplement = Supplement(
            f"{self.prefix}-supplement-{load_name.replace('/', '-')}", self.delivered
        )
        files = write_windows(
            latest_df, self.output_path, self.prefix, self.seconds, supplement
        )
        if self.same_on_retry:
            self._receipts().write(
                load_name, note={"settings": self._archive_settings(), "files": files}
            )

    def _is_archived(self, load_name: str) -> bool:
        """Return whether an earlier attempt archived the entire load and no other job has since replaced its files."""
        manifests = self._receipts()
        if load_name not in manifests:
            return False
        manifest = manifests.note(load_name)
        root = Location(self.table.spark, archive_root(self.output_path))
        all_files_exist = all((root / file).exists() for file in manifest["files"])
        return all_files_exist and manifest["settings"] == self._archive_settings()

    def _receipts(self) -> BatchFolder:
        return BatchFolder(self.table.root / "archived")

    def _archive_settings(self) -> dict:
        return {
            "prefix": self.prefix,
            "seconds": self.seconds,
            "id_field": self.id_field,
        }


def _filter_by_publish_time(
    messages_df: DataFrame, since: int, until: int
) -> DataFrame:
    return messages_df.where(
        f"publish_time >= timestamp_seconds({since}) AND publish_time < timestamp_seconds({until})"
    )
