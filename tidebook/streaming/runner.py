"""Read raw tables as streams and run jobs on them in micro-batches.

Bars and corrections may arrive months late and must still be processed, so watermarks cannot be
used to expire state. Jobs store their state in partitioned tables instead and read only the
partitions a batch affects. Applying a batch is idempotent, which together with Spark's offset
log ensures that a restart neither loses nor duplicates rows.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidebook.session import freeing_shuffles, create_scratch_folder
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import RAW_SCHEMAS, read_raw
from tidebook.sources.tables import Table

ARRIVAL_TIME_COLUMNS = {
    "price_bars": "landed_at",
    "price_corrections": "received_at",
    "raw_holdings": "uploaded_at",
    "feed_responses": "fetched_at",
}


class StreamingJob(ABC):
    """Base class for jobs that update the tables under ``name`` from a raw ``source`` stream."""

    name: str
    source: str

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.spark = lake.spark
        self.folder = f"{lake.silver}/live/{self.name}"

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch into the stored tables. Must be safe to retry after a partial run."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an ``interval`` such as "1 minute"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/offsets")
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, schema: str, partition_by: str, *sort_by: str) -> Table:
        """Return a table stored under this job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by, sort_by)

    def log(self, name: str, rejected_rows: DataFrame, batch_id: int) -> None:
        """Log one batch's rejected rows."""
        self.lake.log(name, rejected_rows, f"{self.name}_{batch_id}")


def read_raw_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the raw table ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[source])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(
    spark: SparkSession, data_dir: str, source: str, num_batches: int = 3
) -> DataFrame:
    """Replay a whole raw table as a stream of batches, range-partitioned by arrival time.

    A row hash breaks ties, so a bulk load with a single timestamp is still distributed evenly.
    """
    df = read_raw(spark, data_dir, source)
    files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / 2))
    folder = f"{create_scratch_folder(spark)}/{source}"
    range_keys = ARRIVAL_TIME_COLUMNS[source], F.xxhash64(*df.columns)
    partitioned = df.repartitionByRange(num_batches * files_per_batch, *range_keys)
    with freeing_shuffles(spark):
        partitioned.write.parquet(folder, compression="zstd")
    return read_raw_stream(spark, folder, source, files_per_batch)
