"""Entity pivot over hand-made alerted signals (all rows are made up for the tests)."""

import json
from collections import Counter, defaultdict

from emberline.operators import entities as ent

SIGNAL_SCHEMA = "signal_id string, object string, detection_name string, risk_score int, json_detail string"


def signal(sid, obj, rule, risk, **evidence):
    return (sid, obj, rule, risk, json.dumps(evidence))


def test_pivot_equals_brute_force_and_skips_unshared(spark):
    rows = [
        signal("s1", "h1", "rule-a", 10, host="h1", process_user="svc",
               process_cmd="curl http://evil.test/x 10.0.0.1 http://evil.test/x"),
        signal("s2", "h1", "rule-b", 40, host="h1", process_user="svc", process_image="C:\\t.exe"),
        signal("s3", "h2", "rule-a", 10, host="h2", process_user="svc",
               process_cmd="ping 10.0.0.1", process_image="C:\\t.exe"),
        signal("s4", "h3", "rule-c", 5, host="h3", process_user=None,
               process_cmd="wget http://evil.test/y"),
        signal("s5", "h2", "rule-a", 10, host="h2", process_user="svc"),
    ]
    alerted = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    found = ent.extract_entities(alerted)
    got = {(r["entity_id"], r["object"]): (r["signals"], r["risk"], tuple(r["detection_names"]),
                                           r["objects_sharing"])
           for r in ent.entity_pivot(alerted, found).collect()}

    meta = {r[0]: r for r in rows}
    per = defaultdict(lambda: [0, 0, set()])
    for r in found.collect():
        sid, obj, rule, risk, _ = meta[r["signal_id"]]
        acc = per[(r["entity_id"], obj)]
        acc[0] += 1
        acc[1] += risk
        acc[2].add(rule)
    sharing = Counter(e for e, _ in per)
    want = {k: (v[0], v[1], tuple(sorted(v[2])), sharing[k[0]])
            for k, v in per.items() if sharing[k[0]] >= 2}
    assert got == want
    assert got[("user:svc", "h2")] == (2, 20, ("rule-a",), 2)
    assert got[("ip:10.0.0.1", "h1")][3] == 2
    assert got[("domain:evil.test", "h3")] == (1, 5, ("rule-c",), 2)
    assert not any(e.startswith("host:") for e, _ in got)
