"""Small launch tables built inside tests."""

from __future__ import annotations

import datetime as dt

from emberline.schemas import LAUNCH_COLUMN_NAMES, LAUNCH_SCHEMA

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def launches(spark, rows: list[dict]):
    """A DataFrame in the 48-column launch schema; absent columns are NULL."""
    data = []
    for i, r in enumerate(rows):
        full = {"source": "sysmon", "source_detail": "1", "process_guid": f"g-{i}",
                "process_image": "C:\\bin\\tool.exe", "host": "host-a"}
        full.update(r)
        data.append(tuple(full.get(c) for c in LAUNCH_COLUMN_NAMES))
    return spark.createDataFrame(data, LAUNCH_SCHEMA)
