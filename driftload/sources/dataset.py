"""A directory of Parquet exports from a customer-service system, used as input to the named queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftload.files import Location
from driftload.operators.payloads import deduplicate_messages
from driftload.schema import TableSchema
from driftload.sources.messages import MESSAGE_SCHEMA, repartition_if_small

CHATS = "crm.chats"
CASES = "crm.cases"

DATASET_SCHEMAS = {
    "change_messages": MESSAGE_SCHEMA,
    "case_messages": MESSAGE_SCHEMA,
    "failed_rows": "message_id BIGINT, destination STRING, proc_time TIMESTAMP, record STRING",
    "archive_lines": "file_path STRING, line_no BIGINT, line_text STRING",
    "table_schemas": "table_id STRING, schema_json STRING",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def location(self, table_name: str) -> Location:
        return Location(self.spark, self.path(table_name))

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def for_parsing(self, table_name: str, num_batches: int = 1) -> DataFrame:
        """Read a table, repartitioning it if needed so that parsing uses all cores."""
        return repartition_if_small(
            self.read(table_name), self.location(table_name), num_batches
        )

    def changes(self) -> DataFrame:
        """Read the change messages, each containing a JSON array of chat records."""
        return self.for_parsing("change_messages")

    def cases(self) -> DataFrame:
        """Read the case messages, each containing one support case as a JSON object."""
        return self.for_parsing("case_messages")

    def distinct_changes(self) -> DataFrame:
        """Read and deduplicate the change messages."""
        return deduplicate_messages(self.read("change_messages"))

    def distinct_cases(self) -> DataFrame:
        """Read and deduplicate the case messages."""
        return deduplicate_messages(self.read("case_messages"))

    def deliveries(self) -> DataFrame:
        """Union both feeds without repartitioning, for queries that do not parse payloads."""
        return union_feeds(self.read("change_messages"), self.read("case_messages"))

    def failed_rows(self, for_parsing: bool = True) -> DataFrame:
        """Read the rejected rows: ``message_id``, ``destination``, ``proc_time`` and the row's JSON ``text``."""
        df = (
            self.for_parsing("failed_rows") if for_parsing else self.read("failed_rows")
        )
        return df.withColumnRenamed("record", "text")

    def archive_lines(self) -> DataFrame:
        """Read the extracted archive lines: ``file_path``, ``line_no`` and ``text``."""
        return self.for_parsing("archive_lines").withColumnRenamed("line_text", "text")

    def loaded_chats(self) -> DataFrame:
        """Read the typed rows already loaded into the chats table."""
        return self.spark.read.parquet(self.path("loaded_chats"))

    def schema(self, table_id: str) -> TableSchema:
        """Return a table's warehouse schema, or an empty schema if the table does not exist."""
        return TableSchema.from_warehouse_json(self._stored_schemas.get(table_id, "[]"))

    @cached_property
    def _stored_schemas(self) -> dict[str, str]:
        return dict(self.read("table_schemas").collect())


def union_feeds(changes_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Union both feeds, adding a ``feed`` column that identifies each row's source."""
    return changes_df.withColumn("feed", lit("changes")).unionByName(
        cases_df.withColumn("feed", lit("cases")), allowMissingColumns=True
    )
