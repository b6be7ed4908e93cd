"""Streaming ingestion of incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.plans.ingest import get_source_records
from offercast.schemas import SOURCE_SCHEMAS
from offercast.sources.deliveries import decode, typed_blocks
from offercast.sources.folders import staged
from offercast.streaming.job import BatchTable, StreamingJob


class FileIngest(StreamingJob):
    """Ingest one source from a stream of files, appending parsed rows to `records` and failed files to `rejected`."""

    def __init__(self, spark: SparkSession, folder: str, source: str):
        super().__init__(spark, folder)
        self.source = source
        self.records = BatchTable(spark, f"{folder}/records")
        self.rejected = BatchTable(spark, f"{folder}/rejected")

    def transform(self, files: DataFrame) -> DataFrame:
        return files.filter(col("source_table") == self.source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        schemas = {self.source: SOURCE_SCHEMAS[self.source]}
        with staged(typed_blocks(decode(batch_df, schemas), schemas)) as blocks:
            self.records.write(
                get_source_records(blocks, self.source).drop("scrubbed_cells"), batch_id
            )
            rejected_df = blocks.filter(col("status") != "loaded")
            self.rejected.write(
                rejected_df.select("file_id", "status", "reason"), batch_id
            )
