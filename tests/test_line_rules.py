"""Which collector lines count, what their times mean, and streams over tables of many files."""

import datetime as dt
import json

from pyspark.sql import functions as F

from emberline.sources.sysmon import normalize_launches, parse_event_time
from emberline.streaming.jobs import read_stream


def test_zone_names_hold_in_summer(spark):
    texts = ["2024-07-02 03:04:05.678 MST", "2024-01-02 03:04:05.678 MST", "2024-07-02 03:04:05.999 UTC",
             "2024-07-02 03:04:05.000 PST", "2024-07-02 03:04:05.000 EST", "2024-07-02 03:04 UTC", "soon"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, raw string").select(
        "i", F.date_format(parse_event_time(F.col("raw")), "MM-dd HH:mm:ss").alias("t")).orderBy("i").collect()
    assert [r.t for r in rows] == ["07-02 10:04:05", "01-02 10:04:05", "07-02 03:04:05", "07-02 11:04:05",
                                   "07-02 08:04:05", None, None]


def test_only_whole_records_with_a_text_code_are_launches(spark):
    # Made-up records: numeric code, stray text after the object, and a line cut after the code.
    record = json.dumps({"_time": "2024-07-02 03:04:05.678 UTC", "EventCode": "1", "Image": "a.exe"})
    lines = [record, record.replace('"1"', "1"), record + " junk", record[:record.index("Image")]]
    table = spark.createDataFrame([("raw/layout-v2/x.json", i, line) for i, line in enumerate(lines)],
                                  "source_file string, line_no long, line string")
    assert normalize_launches(table).count() == 1


def test_streams_read_files_and_folders_of_files(spark, scratch):
    path = f"{scratch}/table.parquet"
    spark.range(100).repartition(4).write.parquet(path)
    one_file = next(f for f in spark.read.parquet(path).inputFiles())
    for source, expected in ((path, 100), (one_file, spark.read.parquet(one_file).count())):
        out, name = f"{scratch}/out-{expected}", f"{scratch}/state-{expected}"
        (read_stream(spark, source, spark.range(1).schema).writeStream.format("parquet")
         .option("checkpointLocation", name).trigger(availableNow=True).start(out).awaitTermination())
        assert spark.read.parquet(out).count() == expected


def test_dates_prune_a_partitioned_table(spark, scratch):
    from emberline.operators.hunting import between
    rows = spark.createDataFrame([(dt.datetime(2026, 2, d, 12), dt.date(2026, 2, d)) for d in (1, 2, 3)],
                                 "time timestamp, event_date date")
    rows.write.partitionBy("event_date").parquet(f"{scratch}/dated")
    start, end = (F.lit(f"2026-02-0{d} 00:00:00").cast("timestamp") for d in (2, 3))
    found = between(spark.read.parquet(f"{scratch}/dated"), start, end)
    assert found.count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
