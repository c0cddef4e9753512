"""Detection rules on hand-made launches (all rows are made up for the tests)."""

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from builders import at, launches
from emberline.operators import bursts, first_seen, hunting, long_commands, signals, signatures


def test_evidence_drops_nulls_and_placeholders_but_keeps_empty_and_numbers(spark):
    df = launches(spark, [{
        "time": at("2026-02-03 10:00:00"), "process_image": "C:\\Windows\\reg.exe",
        "process_parent_image": "C:\\Windows\\cmd.exe", "process_user": "  ",
        "process_cwd": "", "process_uptime": 5, "process_cmd": None}])
    [row] = signatures.detect_registry_from_shell(df).collect()
    evidence = json.loads(row["json_detail"])
    assert "process_user" not in evidence and "process_cmd" not in evidence
    assert evidence["process_cwd"] == "" and evidence["process_uptime"] == 5
    assert evidence["time"] == "2026-02-03 10:00:00"
    assert row["evidence_key"] == "g-0" and row["risk_score"] == 10


def test_row_signature_matching_is_case_sensitive_where_the_rule_says(spark):
    df = launches(spark, [
        {"process_image": "C:\\X\\REG.EXE", "process_parent_image": "C:\\cmd.exe"},
        {"process_image": "C:\\X\\myreg.exe", "process_parent_image": "C:\\cmd.exe"},
        {"process_image": "C:\\wevtutil.exe", "process_cmd": "wevtutil cl security"},
        {"process_image": "C:\\wevtutil.exe", "process_cmd": "wevtutil clear\nSystem"},
        {"process_image": "C:\\wevtutil.exe", "process_cmd": None},
        {"process_image": "C:\\powershell.exe", "process_cmd": "powershell -EncodedCommand AA"},
    ])
    names = sorted(r["detection_name"] + ":" + r["evidence_key"]
                   for r in signatures.run_signatures(df).collect())
    assert names == ["Encoded Powershell:g-5", "Reg.exe called from Command Shell:g-1",
                     "wevtutil clearing event log:g-3"]


def test_capitalised_enc_fires_the_rule_but_not_the_hunt(spark):
    # A made-up hidden-window launcher spelt with '-Enc'.
    df = launches(spark, [{"process_image": "C:\\ps\\powershell.exe",
                           "process_cmd": "powershell.exe -NoP -NonI -W Hidden -Enc QQBCAA=="}])
    assert signatures.detect_encoded_powershell(df).count() == 1
    assert hunting.hunt_powershell_launchers(df).count() == 0


def test_repeated_rows_give_repeated_findings(spark):
    row = {"time": at("2026-02-03 10:00:00"), "process_image": "C:\\reg.exe",
           "process_parent_image": "C:\\cmd.exe", "process_guid": "g-same"}
    assert signatures.run_signatures(launches(spark, [row, row])).count() == 2


def _burst_rows(host, image, times):
    return [{"host": host, "process_image": image, "time": at(t), "process_cmd": f"{image} /x"}
            for t in times]


def test_burst_threshold_and_window_boundaries(spark):
    five = [f"2026-02-03 10:0{i}:00" for i in range(5)]
    six = [f"2026-02-03 10:0{i}:10" for i in range(5)] + ["2026-02-03 10:04:59"]
    split = ["2026-02-03 10:02:00", "2026-02-03 10:03:00", "2026-02-03 10:04:00",
             "2026-02-03 10:05:00", "2026-02-03 10:06:00", "2026-02-03 10:07:00"]
    rows = (_burst_rows("five", "C:\\w\\ping.exe", five)
            + _burst_rows("six", "C:\\w\\net.exe", six)
            + _burst_rows("split", "C:\\w\\ipconfig.exe", split)
            + _burst_rows("netstat", "C:\\w\\netstat.exe", six)
            + _burst_rows("other", "C:\\w\\notepad.exe", six))
    found = bursts.detect_command_bursts(launches(spark, rows)).collect()
    assert sorted(r["object"] for r in found) == ["netstat", "six"]
    six_row = [r for r in found if r["object"] == "six"][0]
    assert six_row["evidence_key"] == "six|2026-02-03 10:00:00"
    detail = json.loads(six_row["json_detail"])
    assert detail["count"] == 6 and detail["window"] == {"start": "2026-02-03 10:00:00",
                                                         "end": "2026-02-03 10:05:00"}


def test_first_seen_history_choice(spark):
    rows = [
        {"host": "h", "process_image": "C:\\a.exe", "time": at("2026-02-10 00:00:00"),
         "process_guid": "g-old"},
        {"host": "h", "process_image": "C:\\a.exe", "time": at("2026-02-20 00:00:00"),
         "process_guid": "g-new"},
        {"host": "h", "process_image": "C:\\b.exe", "time": at("2026-02-20 00:00:00"),
         "process_guid": "g-b2"},
        {"host": "h", "process_image": "C:\\b.exe", "time": at("2026-02-20 00:00:00"),
         "process_guid": "g-b1"},
        {"host": "h", "process_image": "C:\\c.exe", "time": None, "process_guid": "g-c"},
    ]
    df = launches(spark, rows)
    full = first_seen.detect_new_process(df, "2026-02-15 00:00:00").collect()
    assert [(r["object"], r["evidence_key"]) for r in full] == [("h", "g-b1")]
    period = first_seen.detect_new_process(df, "2026-02-15 00:00:00", history="period")
    assert sorted(r["evidence_key"] for r in period.collect()) == ["g-b1", "g-new"]


def _length_rows(host, groups, huge):
    rows = [{"host": host, "process_user": "u", "process_image": "C:\\x.exe",
             "process_cmd": f"cmd-{i:05d}", "time": at("2026-02-03 10:00:00")}
            for i in range(groups - 1)]
    rows.append({"host": host, "process_user": None, "process_image": "C:\\x.exe",
                 "process_cmd": "y" * huge, "time": at("2026-02-04 10:00:00")})
    return rows


def test_long_command_needs_enough_groups(spark):
    rows = (_length_rows("n37", 37, 10_000) + _length_rows("n38", 38, 10_000)
            + [{"host": "single", "process_cmd": "z" * 5000, "process_image": "C:\\x.exe"}]
            + [{"host": "n38", "process_cmd": "b" * 9000, "process_image": "C:\\chrome.exe"}])
    df = launches(spark, rows)
    found = long_commands.detect_long_commands(df).collect()
    assert [r["object"] for r in found] == ["n38"]
    detail = json.loads(found[0]["json_detail"])
    assert detail["process_cmd_length"] == 10_000 and "process_user" not in detail
    baseline = {r["host"]: r for r in long_commands.host_length_baseline(
        long_commands.command_profile(df)).collect()}
    assert baseline["single"]["stdev"] is None and baseline["n38"]["groups"] == 38


def test_same_second_on_two_hosts_gives_two_signal_ids(spark):
    rows = [{"host": h, "time": at("2026-02-03 10:00:00"), "process_image": "C:\\reg.exe",
             "process_parent_image": "C:\\cmd.exe", "process_guid": f"g-{h}"} for h in "ab"]
    built = signals.build_signals(signatures.run_signatures(launches(spark, rows))).collect()
    assert len({r["signal_id"] for r in built}) == 2
    refs = built[0]["references"]
    assert refs[0]["id"] == "CAR-2013-03-001" and refs[0]["kind"] == "car"
    assert refs[1]["url"] == "https://attack.mitre.org/techniques/T1012/"


def test_alert_threshold_is_strict(spark):
    rows = [("s1", "a", 100), ("s2", "a", 50), ("s3", "b", 100), ("s4", "b", 51)]
    sig = (spark.createDataFrame(rows, "signal_id string, object string, risk_score int")
           .withColumn("time", F.lit("2026-02-03 10:00:00+00:00").cast("timestamp"))
           .withColumn("detection_name", F.lit("r"))
           .withColumn("references", F.array(F.struct(F.lit("T1").alias("id"),
                                                      F.lit("attack").alias("kind"),
                                                      F.lit("u").alias("url")))))
    alerts = signals.risk_alerts(sig).collect()
    assert [(a["object"], a["total_risk"], a["signal_ids"]) for a in alerts] == [
        ("b", 151, ["s3", "s4"])]
    assert alerts[0]["reference_ids"] == ["T1"]


def test_rare_activity_ignores_null_and_breaks_ties_by_value(spark):
    rows = ([{"process_cmd": None, "process_image": "C:\\n.exe"}] * 5
            + [{"process_cmd": "b", "process_image": "C:\\i.exe"}] * 2
            + [{"process_cmd": "a", "process_image": "C:\\i.exe"}] * 2
            + [{"process_cmd": "c", "process_image": "C:\\j.exe"}])
    df = launches(spark, rows)
    top = hunting.most_frequent(df, "process_cmd", 1).collect()
    assert [(r["process_cmd"], r["launches"], r["rank"]) for r in top] == [("a", 2, 1)]
    rare = hunting.rare_activity(df, top_commands=1, top_images=1).collect()
    assert sorted(r["process_cmd"] for r in rare) == ["b", "b", "c"]


def test_indicator_search_is_literal(spark):
    # Made-up indicators: '_' and '%' must match only themselves.
    df = launches(spark, [{"process_cmd": "open inv_1.doc"}, {"process_cmd": "open invX1.doc"},
                          {"process_cmd": "50% off"}, {"process_cmd": None}])
    watch = spark.createDataFrame([(" inv_1.doc ",), ("inv_1.doc",), ("50%",), ("  ",)],
                                  "indicator string")
    found = hunting.search_indicators(df, watch).collect()
    assert sorted((r["indicator"], r["process_cmd"]) for r in found) == [
        ("50%", "50% off"), ("inv_1.doc", "open inv_1.doc")]
    assert hunting.search_indicators(df, watch.where("false")).count() == 0


def test_indicator_search_equals_brute_force(spark):
    # Made-up commands over few letters, so that runs of every size repeat and overlap.
    draw = random.Random(9)
    words = ["".join(draw.choices("abé.😀\n", k=draw.randint(1, 14))) for _ in range(60)]
    commands = ["".join(draw.choices([*words, *"ab "], k=draw.randint(0, 6))) for _ in range(300)] + ["a" * 9000]
    df = launches(spark, [{"process_cmd": c} for c in commands])
    found = hunting.search_indicators(df, spark.createDataFrame([(w,) for w in words], "indicator string"))
    wanted = {w.strip() for w in words} - {""}
    assert Counter((r["process_cmd"], r["indicator"]) for r in found.collect()) == Counter(
        (c, w) for c in commands for w in wanted if w in c)


def test_rule_overlap_counts_launches_per_rule_pair(spark):
    from emberline.operators.detections import rule_overlap
    rows = [("g1", "a"), ("g1", "b"), ("g1", "c"), ("g1", "a"),   # a repeated finding counts once
            ("g2", "a"), ("g2", "c"), ("g3", "b"), (None, "a"), (None, "b"), ("g4", "z")]
    findings = spark.createDataFrame(rows, "evidence_key string, detection_name string")
    got = {(r["rule_a"], r["rule_b"]): r["shared_launches"]
           for r in rule_overlap(findings, ["a", "b", "c"]).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 1}
