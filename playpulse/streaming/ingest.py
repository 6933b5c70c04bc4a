"""Streaming ingestion: land export files as they arrive, exactly once.

The file source records which files each micro-batch read in the checkpoint, and the
file sink commits each batch to its own metadata log, so a restart resumes where the
last committed batch ended: no file is lost or landed twice. There is no watermark or
event-time window: a late row lands in the shard that carries it whenever its file
arrives. Readers must read the sink folder itself, which honours the sink's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.schema import RAW_EVENT
from playpulse.sources.shards import LANDED, open_shards, read_landed
from playpulse.sources.tables import is_daily_shard, shard_date


def export_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_EVENT).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def landed_stream(stream: DataFrame) -> DataFrame:
    """Daily-shard rows with their ``shard_date``."""
    return stream.where(is_daily_shard()).withColumn("shard_date", shard_date()).select(*[f.name for f in LANDED.fields])


def streaming_shard_ingest(
    spark: SparkSession,
    source_dir: str,
    landed_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run until caught up with the files present, then stop; returns the landed table."""
    landed = (
        landed_stream(export_stream(spark, source_dir, file_glob, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("shard_date")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with open_shards(spark):
        landed.start(landed_path).awaitTermination()
    return read_landed(spark, landed_path)
