"""Input dataset access and output locations for the named queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from driftload.files import Location, OwnedDirectory
from driftload.session import checkpoint_root
from driftload.sinks.table import Table
from driftload.sources.dataset import CHATS, DATASET_SCHEMAS, Dataset
from driftload.sources.messages import stream_files
from driftload.sources.replay import Replay, steps_by_quantile
from driftload.streaming.control import StreamControl

# The name of the change feed in the archive and in the load log.
PREFIX = "chats"


class Workspace:
    """An input dataset and a new output directory under the session's shared checkpoint directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.root = OwnedDirectory(Location(spark, checkpoint_root(spark)), "workspace")
        self.warehouse = (self.root / "warehouse").path
        self.archive = (self.root / "archive").path

    def absent_table(self, table_id: str) -> Table:
        return Table(self.spark, self.warehouse, table_id)

    def empty_table(self, table_id: str) -> Table:
        """Create an empty table with the dataset's schema for ``table_id``."""
        return self.absent_table(table_id).create(self.data.schema(table_id))

    def loaded_chats_table(self, kind: type[Table] = Table) -> Table:
        """Create a shallow clone of the chats table that shares its existing data files."""
        table = kind(self.spark, self.warehouse, CHATS)
        return table.create(
            self.data.schema(CHATS), adopt=self.data.path("loaded_chats")
        )

    def control(self) -> StreamControl:
        return StreamControl(self.root / "job")

    def replay(self, table: str, step: Column, expected_steps: int) -> Replay:
        """Build a streaming replay of a table with one step per value of ``step``."""
        return Replay.in_steps(
            self.data.for_parsing(table, expected_steps), step, self.root / "replay"
        )

    def replay_in_order(self, table: str, time_col: str, *quantiles: float) -> Replay:
        """Build a streaming replay of a table in time order, split into steps at the given quantiles."""
        return self.replay(
            table,
            steps_by_quantile(self.data.read(table), time_col, quantiles),
            len(quantiles) + 1,
        )

    def stream(self, table: str) -> DataFrame:
        """Stream a table in place. All its files already exist, so they form one micro-batch with no late data."""
        return stream_files(
            self.spark.readStream.schema(DATASET_SCHEMAS[table]),
            self.data.location(table),
        )

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        path = (self.root / name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
