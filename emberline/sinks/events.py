"""Delivering risk events to an event collector.

Events are delivered from the executors: each task walks its partition and
hands batches of at most ``batch_size`` JSON payloads to a transport
supplied by the caller. Nothing is collected on the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame

Transport = Callable[[Sequence[str], str], None]

RISK_EVENT_COLUMNS = ["signal_id", "index", "sourcetype", "source", "host", "event"]


class FileTransport:
    """A transport that writes each batch as one JSON-lines file in a folder.

    The file name is the batch's identity (partition and batch number), so a
    retried task rewrites the same file instead of delivering twice.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, payloads: Sequence[str], batch_key: str) -> None:
        os.makedirs(self.folder, exist_ok=True)
        final = os.path.join(self.folder, f"batch-{batch_key}.jsonl")
        partial = final + ".partial"
        with open(partial, "w", encoding="utf-8") as out:
            for p in payloads:
                out.write(p)
                out.write("\n")
        os.replace(partial, final)


def _batches(rows: Iterable, batch_size: int):
    batch: list[str] = []
    for row in rows:
        batch.append(json.dumps(row.asDict(), ensure_ascii=False))
        if len(batch) >= batch_size:
            yield batch
            batch = []
    if batch:
        yield batch


def send_risk_events(events: DataFrame, transport: Transport, batch_size: int = 100) -> None:
    """Deliver every event row exactly once, in batches of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def deliver(rows):
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(_batches(rows, batch_size)):
            transport(batch, f"{part:05d}-{i:06d}")

    events.select(*RISK_EVENT_COLUMNS).foreachPartition(deliver)
