"""Logic shared by all loads: evolve the schema, append valid records and quarantine the rest."""

import logging
from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftload.functions import sql
from driftload.operators.conform import conform
from driftload.operators.evolution import (
    EvolutionPolicy,
    plan_evolution,
    profile_findings,
)
from driftload.operators.findings import inspect_records
from driftload.operators.fit import AFTER_OWN_WINDOW, filter_valid, judge
from driftload.operators.payloads import DEAD_LETTER_REASONS, dead_letters
from driftload.schema import SchemaEvolution, TableSchema
from driftload.session import cached
from driftload.sinks.batches import BatchFolder
from driftload.sinks.table import QUARANTINE, SchemaVersion, Table

logger = logging.getLogger(__name__)

_IS_DEAD_LETTER = sql.is_one_of("reason", DEAD_LETTER_REASONS)


class Load:
    """Context manager for loading a named batch of records into a table.

    Within the ``with`` block, ``rows`` caches the records with their findings, so they are parsed and traversed once.
    Errors are logged with the load's name and propagated to the caller so that the load is retried.
    """

    def __init__(
        self, table: Table, name: str, records: DataFrame, policy: EvolutionPolicy
    ):
        self._table = table
        self._name = name
        self._policy = policy
        self._attempts = BatchFolder(table.root / "attempts")
        self._caches = ExitStack()
        self.rows = records

    def __enter__(self) -> "Load":
        self._inspect(self._starting_version())
        return self

    def __exit__(self, _exc_type, error, _traceback) -> None:
        self._caches.close()
        if error is not None:
            logger.error(
                "load %s into %s failed: %s", self._name, self._table.table_id, error
            )

    def grow(
        self, profile_filter: str = "true", planned: SchemaEvolution | None = None
    ) -> None:
        """Commit the schema changes required by the records' windows, and set ``growth``.

        Uses optimistic concurrency: if another loader commits the next version first, replan on top of it.
        ``planned`` is reused if its base matches the schema being evolved.
        """
        self._attempts.write(self._name, note={"version": self._version.number})
        while True:
            if planned is not None and planned.base == self._version.schema:
                self.growth = planned
            else:
                profile = profile_findings(
                    self.rows.where(profile_filter), self._policy
                )
                self.growth = plan_evolution(profile, self._version.schema)
            if not self.growth.changes or self._table.store_schema(
                self.growth.schema, after=self._version
            ):
                return
            self._inspect(self._table.version(self._version.number + 1))

    def _starting_version(self) -> SchemaVersion:
        """Return the first attempt's schema version so that retries are deterministic, unless retyped since."""
        latest_version = self._table.version()
        if self._name not in self._attempts:
            return latest_version
        return self._table.version(
            max(self._attempts.note(self._name)["version"], latest_version.retyped)
        )

    def _inspect(self, version: SchemaVersion) -> None:
        self._version = version
        self.growth = SchemaEvolution(version.schema)
        self.rows = self._caches.enter_context(
            cached(
                inspect_records(self.rows, version.schema, self._policy.detect_times)
            )
        )


def load_windows(
    table: Table,
    name: str,
    source: str,
    records: DataFrame,
    policy: EvolutionPolicy,
    planned: SchemaEvolution | None = None,
) -> None:
    """Load any number of windows in one pass, with the same result as loading them sequentially.

    Each record is validated once, against the schema after the changes for its own ``window_start``.
    """
    if name not in table.loads:
        with Load(table, name, records, policy) as load:
            load.grow(planned=planned)
            append_windows(table, name, source, load.rows, load.growth)


def append_windows(
    table: Table,
    name: str,
    source: str,
    inspected_df: DataFrame,
    evolution: SchemaEvolution,
    metadata: dict | None = None,
) -> bool:
    """Write the windows' valid rows, quarantined rows and load log. Return False if the load name already exists.

    Schema changes must already be committed. Dead letters are also written if the rows include the message ``data``.
    """
    validated_df = judge(inspected_df, evolution, AFTER_OWN_WINDOW)
    conformed_df = conform(filter_valid(validated_df), evolution, AFTER_OWN_WINDOW)
    reports = {"log": _build_load_log(source, validated_df, evolution)}
    if "data" in inspected_df.columns:
        reports["dead_letters"] = dead_letters(inspected_df)
    is_written = table.append(
        name,
        conformed_df,
        {QUARANTINE: validated_df.where(f"NOT {_IS_DEAD_LETTER}")},
        reports,
        metadata,
    )
    if is_written and logger.isEnabledFor(logging.INFO):
        metrics = ("loaded_rows", "rejected_rows", "schema_changes", "dead_letters")
        totals = (
            table.log([name])
            .selectExpr(*(f"nvl(sum({metric}), 0) AS {metric}" for metric in metrics))
            .first()
        )
        logger.info("load %s into %s: %s", name, table.table_id, totals.asDict())
    return is_written


def evolve_schema(
    table: Table,
    build_profile: Callable[[TableSchema], DataFrame],
    planned: SchemaEvolution | None = None,
) -> SchemaEvolution:
    """Commit the schema changes required by a window profile, like :meth:`Load.grow`, without loading any data."""
    while True:
        version = table.version()
        if planned is None or planned.base != version.schema:
            planned = plan_evolution(build_profile(version.schema), version.schema)
        if not planned.changes or table.store_schema(planned.schema, after=version):
            return planned


def _build_load_log(
    source: str, validated_df: DataFrame, evolution: SchemaEvolution
) -> DataFrame:
    change_counts = sql.constant(
        Counter(change.window for change in evolution.changes), "MAP<STRING, BIGINT>"
    )
    window_counts_df = validated_df.groupBy("window_start").agg(
        expr("count_if(reason IS NULL) AS loaded_rows"),
        expr(f"count_if(NOT {_IS_DEAD_LETTER}) AS rejected_rows"),
        expr(f"count_if({_IS_DEAD_LETTER}) AS dead_letters"),
    )
    return window_counts_df.selectExpr(
        f"{sql.string(source)} AS source",
        "*",
        "loaded_rows + rejected_rows AS offered_rows",
        f"nvl({change_counts}[string(unix_seconds(window_start))], 0) AS schema_changes",
    )
