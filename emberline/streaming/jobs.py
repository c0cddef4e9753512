"""Incremental versions of the burst rule, the signal upsert and the ingest.

All three read their input as a Structured Streaming source with a
checkpoint, so a stopped query resumes where it left off:

* bursts aggregate per host and window under a watermark and are emitted
  once the watermark closes a window; events for closed windows are dropped;
* signals are built per micro-batch and upserted by signal id, which is
  idempotent, so a micro-batch replayed after a failure changes nothing;
* ingested launches are written as one load per micro-batch; a micro-batch
  replayed after a failure replaces its load, so every line lands exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.operators import bursts
from emberline.operators import signals as sig_ops
from emberline.operators.signatures import ROW_SIGNATURES, RowRule, run_signatures
from emberline.sinks import tables as sink
from emberline.sources import sysmon


def read_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of a Parquet table, be it one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches the path itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def burst_findings_stream(launches: DataFrame, delay: str = "1 hour",
                          tools: Sequence[str] = bursts.WATCHED_TOOLS,
                          window: str = "5 minutes", threshold: int = 5) -> DataFrame:
    """The burst rule over a stream of launches, in append mode under a watermark."""
    watched = (launches.where(F.col("time").isNotNull() & bursts.is_watched(tools))
               .withWatermark("time", delay))
    groups = (watched.groupBy("host", F.window("time", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("count"),
                   F.array_sort(F.collect_set("process_image")).alias("unique_processes"),
                   F.array_sort(F.collect_set("process_cmd")).alias("unique_cmd_lines"))
              .select(F.col("w.start").alias("time"), F.col("w.end").alias("window_end"),
                      "host", "count", "unique_processes", "unique_cmd_lines"))
    return bursts.bursts_to_findings(groups, threshold)


def start_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                     partition_by: Sequence[str] = (), available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files through the exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start(path)


def start_signal_upserts(spark: SparkSession, launches: DataFrame, table: str, root: str,
                         checkpoint: str, rules: Sequence[RowRule] = ROW_SIGNATURES,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert the signals of each micro-batch of launches into ``table`` by signal id."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = sig_ops.build_signals(run_signatures(batch, rules))
        sink.upsert_table(spark, table, updates, ["signal_id"], root)

    writer = (launches.writeStream.foreachBatch(upsert_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ingest(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Write the launches among a stream's collector lines to ``table``, one load per micro-batch.

    ``table`` is a launch table partitioned by load. The checkpoint remembers
    which files were read and which lines each micro-batch held, so a stopped
    query goes on without losing or repeating any. Each checkpoint names its own
    loads; several may fill one table.
    """
    source = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def load(batch: DataFrame, batch_id: int) -> None:
        sink.write_load(sysmon.normalize_launches(batch), table, f"{source}-{batch_id:08d}")

    return (lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
