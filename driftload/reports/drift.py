"""Reports on schema drift in records and its effect on a table's schema.

``structures`` arguments are the output of :func:`driftload.operators.structures.distinct_structures`.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    row_number,
    struct,
    timestamp_seconds,
    when,
)

from driftload.functions import sql
from driftload.functions.columns import constant_frame, with_costly_column
from driftload.functions.json_paths import nodes, path_segment
from driftload.functions.times import DAY, date_label, window_start
from driftload.operators.evolution import ADD_ONLY, plan_evolution, profile_findings
from driftload.operators.findings import inspect_records
from driftload.operators.fit import (
    AFTER_OWN_WINDOW,
    BEFORE_OWN_WINDOW,
    schema_violations,
)
from driftload.operators.inference import (
    count_values,
    infer_field_coverage,
    merged_type,
    shape,
)
from driftload.operators.latest import PUBLISH_ORDER
from driftload.operators.ordering import OrderedGroups, lag_struct
from driftload.operators.payloads import PUBLISH_TIME_FIELD
from driftload.operators.structures import (
    count_structure_occurrences,
    distinct_structures,
    get_structure_occurrences,
)
from driftload.schema import (
    ELEMENT_SUFFIX,
    FLOAT,
    INTEGER,
    NULL,
    RECORD,
    VALUE_TYPES,
    TableSchema,
)
from driftload.session import materialize

_LISTED_FIELDS_TYPE = "ARRAY<STRUCT<place: ARRAY<INT>, path: STRING, entry: VARIANT>>"


def list_stored_fields(schemas: DataFrame) -> DataFrame:
    """Flatten each ``schema_json`` to one row per field at any depth, numbered depth-first by ``field_no``."""

    def build_field_nodes(entries: str, parent_position: str, prefix: str) -> str:
        path = f"{prefix} || " + path_segment("variant_get(entry, '$.name', 'STRING')")
        node = f"named_struct('place', array_append({parent_position}, index), 'path', {path}, 'entry', entry)"
        return f"transform({entries}, (entry, index) -> {node})"

    field_type, mode = (
        f"variant_get(node.entry, '$.{key}', 'STRING')" for key in ("type", "mode")
    )
    children = f"nvl(IF({field_type} = '{RECORD}', variant_get(node.entry, '$.fields', 'ARRAY<VARIANT>'), NULL), array())"
    child_nodes = build_field_nodes(
        children,
        "node.place",
        f"node.path || IF({mode} = 'REPEATED', '{ELEMENT_SUFFIX}.', '.')",
    )
    root_nodes = build_field_nodes(
        "CAST(parse_json(schema_json) AS ARRAY<VARIANT>)",
        "CAST(array() AS ARRAY<INT>)",
        "''",
    )
    fields = sql.breadth_first(
        root_nodes, f"{field_type} = '{RECORD}'", child_nodes, _LISTED_FIELDS_TYPE
    )
    summary = f"struct(node.place, node.path, {field_type} AS type, {mode} AS mode, size({children}) AS child_count)"
    depth_first = f"sort_array(transform({fields}, node -> {summary}))"
    return schemas.selectExpr("table_id", f"posexplode({depth_first})").selectExpr(
        "table_id",
        "pos + 1 AS field_no",
        "col.path AS field_path",
        "col.type AS field_type",
        "col.mode AS field_mode",
        "size(col.place) AS depth",
        "col.child_count",
    )


def measure_column_completeness(latest_records: DataFrame) -> DataFrame:
    """Count non-null, null and missing values per window and top-level key of the timestamped records."""
    column_counts = (
        latest_records.selectExpr(
            "window_start", "explode(record) AS (column_name, value)"
        )
        .groupBy("window_start", "column_name")
        .agg(
            expr("count(*) AS present"),
            expr("count_if(is_variant_null(value)) AS null_rows"),
        )
    )
    # Every record has the publish time field, so the highest key count equals the window's record count.
    absent_rows = (
        "max(present) OVER (PARTITION BY window_start) - present AS absent_rows"
    )
    return column_counts.selectExpr(
        "window_start",
        "column_name",
        "present - null_rows AS filled_rows",
        "null_rows",
        absent_rows,
    )


def infer_window_schemas(latest_records: DataFrame) -> DataFrame:
    """Infer each window's field paths and types, along with each path's previously observed type."""
    fields = infer_field_coverage(latest_records, "window_start")
    timeline = OrderedGroups.of(fields, ["field_path"], ["window_start"]).measure(
        before=lag_struct("field_type")
    )
    return timeline.rows.select(
        *fields.columns, col("before.field_type").alias("previous_type")
    )


def plan_schema_evolution(structures: DataFrame, schema: TableSchema) -> DataFrame:
    """Report which field paths a single-batch load of the timestamped records would keep, add, relax or reject."""
    object_count = expr(f"sum(IF(type = '{RECORD}', record_count, 0)) AS objects")
    incoming_fields = materialize(
        structures.selectExpr(
            "record_count", f"inline({nodes()}) AS (field_path, type, value)"
        )
        .groupBy("field_path")
        .agg(merged_type(), count_values("record_count"), object_count)
    )
    evolution = plan_evolution(
        incoming_fields.withColumn("window_start", timestamp_seconds(lit(0))), schema
    )
    field_rows = [{"field_path": f.path, "stored_type": f.type} for f in schema.fields]
    field_rows += [
        {"field_path": change.path, "added": True} for change in evolution.changes
    ]
    planned_fields = constant_frame(
        structures.sparkSession,
        field_rows,
        "field_path STRING, stored_type STRING, added BOOLEAN",
    )
    is_assignable = f"field_type = stored_type OR (field_type = '{INTEGER}' AND stored_type = '{FLOAT}')"
    is_compatible = f"nvl(value_count, 0) = 0 OR {is_assignable}"
    return incoming_fields.join(planned_fields, "field_path", "full").select(
        "field_path",
        "stored_type",
        col("field_type").alias("incoming_type"),
        expr(
            f"nvl2(stored_type, IF({is_compatible}, 'kept', 'conflict'), nvl2(added, 'added', 'refused')) AS verdict"
        ),
        col("field_path")
        .isin(_find_fields_to_relax(incoming_fields, schema))
        .alias("relaxed"),
    )


def _find_fields_to_relax(incoming_fields: DataFrame, schema: TableSchema) -> list[str]:
    """Return the paths of required fields that have fewer values than parent objects.

    Every record has the publish time field, so its count is the parent count for top-level fields.
    """
    required = [field for field in schema.fields if field.required]
    paths = [
        PUBLISH_TIME_FIELD,
        *(field.path for field in required),
        *(field.parent for field in required),
    ]
    counts = incoming_fields.where(col("field_path").isin(paths)).collect()
    value_counts = Counter({row.field_path: row.value_count for row in counts})
    parent_counts = Counter(
        {row.field_path: row.objects for row in counts}
        | {None: value_counts[PUBLISH_TIME_FIELD]}
    )
    return [
        field.path
        for field in required
        if value_counts[field.path] < parent_counts[field.parent]
    ]


def build_type_timeline(records: DataFrame, seconds: int) -> DataFrame:
    """Return first and last seen times, window count and fraction of packed records per ``feed``, path and type."""
    # Track the windows in which a structure occurs as a bitmap, with 64 windows per block.
    window_index = f"floor(unix_seconds(publish_time) / {seconds})"
    structures = distinct_structures(
        records.selectExpr("*", f"floor({window_index} / 64) AS block"),
        "feed",
        "block",
        windows=f"bit_or(shiftleft(1L, int(pmod({window_index}, 64))))",
        last_seen="max(publish_time)",
    ).withColumnRenamed("publish_time", "first_seen")
    # Encode terms as strings so that ``array_distinct`` can hash them. A null term represents the record itself.
    distinct_terms = f"array_distinct(transform({nodes(*VALUE_TYPES, NULL)}, node -> node.type || ':' || node.path))"
    aggregations = [
        expr("sum(record_count) AS record_count"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    ]
    timeline = materialize(
        structures.selectExpr(
            "* EXCEPT (record)",
            f"explode(array_append({distinct_terms}, string(NULL))) AS term",
        )
        .groupBy("feed", "term", "block")
        .agg(*aggregations, expr("bit_or(windows) AS windows"))
        .groupBy(
            "feed",
            expr("split(term, ':', 2)[1] AS field_path"),
            expr("split(term, ':', 2)[0] AS value_type"),
        )
        .agg(*aggregations, expr("sum(bit_count(windows)) AS window_count"))
    )
    feed_totals = timeline.where(isnull("field_path")).selectExpr(
        "feed", "record_count AS feed_records"
    )
    return (
        timeline.where(isnotnull("field_path"))
        .join(broadcast(feed_totals), "feed")
        .withColumn("record_share", expr("record_count / feed_records"))
        .drop("feed_records")
    )


def _count_shapes(occurrences: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``record_count`` and the ``first`` record's publish order per group and set of ``terms``."""
    structures = count_structure_occurrences(occurrences, *group_cols)
    return structures.groupBy(*group_cols, expr(f"{shape()} AS terms")).agg(
        F.sum("record_count").alias("record_count"),
        F.min(struct(*PUBLISH_ORDER)).alias("first"),
    )


def get_distinct_shapes(records: DataFrame) -> DataFrame:
    """Return each distinct set of scalar paths and types in the packed records, with its count and first record."""
    return _count_shapes(get_structure_occurrences(records)).selectExpr(
        "array_join(terms, ',') AS shape",
        "bigint(size(terms)) AS term_count",
        "record_count",
        "first.message_id AS first_message_id",
        "first.pos AS first_pos",
    )


def find_sampling_misses(records: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Report, per day and sample size, what a schema inferred from only the day's first packed records would miss.

    Operates on distinct shapes. ``needs`` is the minimum sample size that covers a term (a path and type pair).
    """
    # ``explode_outer`` keeps a null-term row for the empty shape, so that its records are counted.
    shape_terms = materialize(_rank_shapes(records, max(sizes))).selectExpr(
        "day", "first", "record_count", "rank", "explode_outer(terms) AS term"
    )
    term_sample_sizes = _get_min_sample_sizes(shape_terms)
    shape_sample_sizes = (
        shape_terms.join(
            term_sample_sizes.where(f"needs > {min(sizes)}"), ["day", "term"], "left"
        )
        .groupBy("day", "first", "record_count")
        .agg(F.max("needs").alias("needs"))
    )
    return (
        term_sample_sizes.selectExpr("day", "needs", "1 AS terms", "0 AS records")
        .union(shape_sample_sizes.selectExpr("day", "needs", "0", "record_count"))
        .withColumn("sample_size", explode(lit(list(sizes))))
        .groupBy(date_label("day"), "sample_size")
        .agg(
            expr("sum(records) AS record_count"),
            expr("sum(terms) AS term_count"),
            expr("sum(IF(needs > sample_size, terms, 0)) AS missed_terms"),
            expr("sum(IF(needs > sample_size, records, 0)) AS affected_records"),
        )
    )


def _rank_shapes(records: DataFrame, max_sample_size: int) -> DataFrame:
    """Return each day's shapes with their first record's ``rank``, capped at ``max_sample_size + 1``."""
    occurrences = materialize(
        get_structure_occurrences(
            records.withColumn("day", window_start("publish_time", DAY)), "day"
        )
    )
    # Spark applies the ``max_sample_size`` limit within each task before the shuffle.
    rank = row_number().over(Window.partitionBy("day").orderBy("sent"))
    ranked_df = occurrences.where("sent IS NOT NULL").select(
        "day", col("sent").alias("first"), rank.alias("rank")
    )
    sample_df = ranked_df.where(f"rank <= {max_sample_size}")
    return (
        _count_shapes(occurrences, "day")
        .join(sample_df, ["day", "first"], "left")
        .fillna(max_sample_size + 1, "rank")
    )


def _get_min_sample_sizes(shape_terms: DataFrame) -> DataFrame:
    """Return the rank at which each term is first covered per day. A FLOAT covers an INTEGER at the same path."""
    term_ranks = (
        shape_terms.where("term IS NOT NULL")
        .groupBy("day", "term")
        .agg(F.min("rank").alias("rank"))
    )
    widened_term = regexp_replace("term", rf":{INTEGER}\z", f":{FLOAT}")
    covering_rank = when(
        col("term") != widened_term,
        F.min("rank").over(Window.partitionBy("day", widened_term)),
    )
    return term_ranks.select(
        "day", "term", coalesce(covering_rank, "rank").alias("needs")
    )


def count_repair_outcomes(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Count the records that a real-time load would append directly, repair or quarantine per ``window_start``."""
    # Records with the same findings have the same outcome, so keep only the distinct findings and their counts.
    finding_counts = materialize(
        inspect_records(records, schema).groupBy("window_start", "findings").count()
    )
    evolution = plan_evolution(profile_findings(finding_counts, ADD_ONLY), schema)
    outcome = f"""
        CASE 0
            WHEN size({schema_violations(evolution, BEFORE_OWN_WINDOW)}) THEN 'direct'
            WHEN size({schema_violations(evolution, AFTER_OWN_WINDOW)}) THEN 'repaired'
            ELSE 'quarantined'
        END
    """
    counts = (
        f"sum(IF(fate = '{name}', count, 0)) AS {name}_rows"
        for name in ("direct", "repaired", "quarantined")
    )
    change_windows = sql.constant(
        [change.window for change in evolution.changes], "ARRAY<BIGINT>"
    )
    return (
        with_costly_column(finding_counts, "fate", outcome)
        .groupBy("window_start")
        .agg(*map(expr, counts))
        .selectExpr(
            "*",
            f"bigint(size(filter({change_windows}, added -> added = {AFTER_OWN_WINDOW}))) AS paths_added",
            f"{len(schema.fields)}L + size(filter({change_windows}, added -> added <= {AFTER_OWN_WINDOW})) AS schema_paths",
        )
    )
