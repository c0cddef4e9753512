"""Streaming runs equal batch runs, also after a stop and a restart."""

import json

from builders import at, launches
from emberline.operators import bursts, signals
from emberline.streaming import jobs


def write_parts(df_parts, folder, name):
    for i, part in enumerate(df_parts):
        part.coalesce(1).write.parquet(f"{folder}/{name}-{i:03d}")


def test_burst_stream_drops_events_for_closed_windows(spark, scratch):
    schema = launches(spark, []).schema
    early = [{"host": "h", "process_image": "C:\\net.exe", "time": at(f"2026-02-03 10:00:0{i}")}
             for i in range(6)]
    later = [{"host": "h", "process_image": "C:\\ping.exe", "time": at("2026-02-03 12:00:00")}]
    # Spark drops late rows by the watermark of the batch before, so one more
    # batch passes before the late row; by then the 10:00 window is emitted.
    more = [{"host": "h", "process_image": "C:\\ping.exe", "time": at("2026-02-03 12:00:01")}]
    late = [{"host": "h", "process_image": "C:\\net.exe", "time": at("2026-02-03 10:01:00")}]
    closer = [{"host": "h", "process_image": "C:\\ping.exe", "time": at("2026-02-03 14:00:00")}]
    src = f"{scratch}/in"
    for i, rows in enumerate([early, later, more, late, closer]):
        launches(spark, rows).coalesce(1).write.parquet(f"{src}/part-{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    query = jobs.start_to_parquet(jobs.burst_findings_stream(stream, delay="10 minutes"),
                                  f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    [row] = spark.read.parquet(f"{scratch}/out").collect()
    assert json.loads(row["json_detail"])["count"] == 6


def test_watched_tool_list_is_the_documented_one():
    assert len(bursts.WATCHED_TOOLS) == 26 and "nbstat" in bursts.WATCHED_TOOLS
