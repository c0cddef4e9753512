"""Collector ingest, keyed upserts, CSV export and event delivery."""

import glob
import json
import os
import uuid

import pytest

from pyspark.sql import functions as F

from builders import at, launches
from emberline.operators import signals, signatures
from emberline.operators.risk_events import to_risk_events
from emberline.sinks.events import FileTransport, send_risk_events
from emberline.sources import sysmon


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_event_time_parsing(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05.678 MST",), ("not a time",),
                                ("2026-02-27 05:14:36.999 UTC",)], "t string")
    got = [r[0] for r in df.select(sysmon.parse_event_time(F.col("t"))).collect()]
    assert got[0].isoformat(sep=" ") == "2024-01-02 10:04:05" and got[1] is None
    assert got[2].isoformat(sep=" ") == "2026-02-27 05:14:36"


def test_three_layouts_normalize_to_the_launch_schema(spark):
    # Made-up collector records in the three layouts, plus broken lines.
    v1 = {"preview": False, "result": {"_time": "2026-02-27 00:00:01.500 EST", "EventCode": "1",
                                       "Computer": "h1", "ProcessGuid": "{A}", "IMPHASH": "I1",
                                       "SHA1": "S1", "CommandLine": "a b"}}
    v2 = {"_time": "2026-02-27 00:00:02.000 UTC", "EventCode": "1", "Computer": "h2",
          "ProcessGuid": "{B}", "IMPHASH": "ignored", "SHA1": "S2", "commandLine": "stray"}
    v3 = {"_time": "bad", "EventCode": "1", "Computer": "h3", "ProcessGuid": "{C}",
          "SHA1": "ignored"}
    other = {"_time": "2026-02-27 00:00:03.000 UTC", "EventCode": "3", "Computer": "h4"}
    df = lines(spark, [
        ("raw/layout-v1/a.json", 1, json.dumps(v1)), ("raw/layout-v2/a.json", 1, json.dumps(v2)),
        ("raw/layout-v3/a.json", 1, json.dumps(v3)), ("raw/layout-v3/a.json", 2, json.dumps(other)),
        ("raw/layout-v3/a.json", 3, '{"_time": "2026'), ("raw/layout-v3/a.json", 4, ""),
        ("raw/layout-v2/a-resend.json", 1, json.dumps(v2))])
    out = {r["process_guid"] + str(i): r for i, r in enumerate(sysmon.normalize_launches(df).collect())}
    assert len(out) == 4 and len(sysmon.normalize_launches(df).columns) == 48
    rows = sorted(out.values(), key=lambda r: r["process_guid"])
    a, b1, b2, c = rows
    assert a["time"].isoformat(sep=" ") == "2026-02-27 05:00:01" and a["process_imphash"] == "I1"
    assert a["process_sha1"] == "S1" and a["process_cmd"] == "a b" and a["host"] == "h1"
    assert b1["process_imphash"] is None and b1["process_sha1"] == "S2" and b1["process_cmd"] is None
    assert c["time"] is None and c["process_sha1"] is None and c["source"] == "sysmon"
    assert b1 == b2


def test_only_whole_objects_with_a_text_code_give_launches(spark):
    # Made-up lines: the second of each pair says what becomes of it.
    good = '{"EventCode":"1","ProcessGuid":"{A}"}'
    rows = [(good, "launch"), (f" {good} ", "launch"), ('{"a":{"EventCode":1},"EventCode":"1"}', "launch"),
            ('{"EventCode":"1","EventCode":"1"}', "launch"), ('{"EventCode":1}', "other_event"),
            ('{"EventCode":"3"}', "other_event"), ("{}", "other_event"), ('{"EventCode":null}', "other_event"),
            ("", "rejected"), ("  ", "rejected"), (good[:-1], "rejected"), (good + good, "rejected"),
            (f"{good},{good}", "rejected"), (f"{good} x", "rejected"), (f"{good}]", "rejected"),
            (f"{good}],[{good}", "rejected"), (f"[{good}]", "rejected"), ("1", "rejected"), ("null", "rejected"),
            ('"text"', "rejected"), ("{'EventCode':'1'}", "rejected"), (good + "}", "rejected")]
    df = lines(spark, [("raw/layout-v2/a.json", i, line) for i, (line, _) in enumerate(rows)])
    found = {r["line_no"]: r for r in sysmon.batch_outcomes(df).collect()}
    assert [(line, found[i]["outcome"]) for i, (line, _) in enumerate(rows)] == rows
    assert all(r["line"] == (rows[i][0] if r["outcome"] == "rejected" else None) for i, r in found.items())
    assert sysmon.normalize_launches(df).count() == 4
    nested = lines(spark, [("raw/layout-v1/a.json", 1, '{"result":{"EventCode":"1"},"EventCode":3}'),
                           ("raw/layout-v1/a.json", 2, '{"result":{"EventCode":1}}'),
                           ("raw/layout-v1/a.json", 3, '{"result":"EventCode"}')])
    assert [r["outcome"] for r in sysmon.batch_outcomes(nested).orderBy("line_no").collect()] == [
        "launch", "other_event", "other_event"]


def test_risk_events_are_delivered_once_in_bounded_batches(spark, scratch):
    rows = [{"host": f"h{i}", "time": at("2026-02-03 10:00:00"), "process_image": "C:\\reg.exe",
             "process_parent_image": "C:\\cmd.exe", "process_guid": f"g{i}"} for i in range(23)]
    built = signals.build_signals(signatures.run_signatures(launches(spark, rows)))
    events = to_risk_events(built, "risk", "st", "src", "collector").repartition(3)
    send_risk_events(events, FileTransport(scratch), batch_size=4)
    files = glob.glob(f"{scratch}/*.jsonl")
    payloads = [json.loads(line) for f in files for line in open(f)]
    assert all(sum(1 for _ in open(f)) <= 4 for f in files)
    assert sorted(p["signal_id"] for p in payloads) == sorted(r["signal_id"] for r in built.collect())
    event = json.loads(payloads[0]["event"])
    assert event["risk_object_type"] == "system" and isinstance(event["time"], int)
    assert event["references"][0] == "CAR-2013-03-001"
