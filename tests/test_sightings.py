"""The inventory of sightings, on made-up launches."""

from builders import at, launches
from emberline.operators import sightings


def test_batches_merge_in_any_order(spark):
    def seen(host, image, day, guid):
        return {"host": host, "process_image": image, "time": day and at(f"2026-02-{day:02d} 10:00:00"), "process_guid": guid}

    parts = [launches(spark, rows) for rows in (
        [seen("a", "x", 5, "g5"), seen("a", "x", 5, "g4"), seen("a", "x", None, "g0")],
        [seen("a", "x", 3, None), seen("a", "X", 9, "g9"), seen(None, "x", 1, "g1")],
        [seen("a", "x", 3, "g3"), seen("a", "x", 7, "g7"), seen("a", "x", 7, "g7")])]
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    want = sorted(map(tuple, sightings.inventory(whole).collect()))
    assert [(r[1], r[2], r[5], r[6]) for r in want] == [("a", "X", "g9", 1), ("a", "x", "g3", 6)]
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 2)):
        found = sightings.inventory(parts[order[0]])
        for i in order[1:]:
            found = sightings.add_batch(found, parts[i]).drop("is_new")
        assert sorted(map(tuple, found.collect())) == want
    marks = {r["value"]: r["is_new"] for r in sightings.add_batch(sightings.inventory(parts[0]), parts[1]).collect()}
    assert marks == {"x": False, "X": True}
