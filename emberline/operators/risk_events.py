"""Signals shaped as risk events for an event collector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sinks.events import RISK_EVENT_COLUMNS


def to_risk_events(signals: DataFrame, index: str, sourcetype: str, source: str, host: str,
                   risk_score: int | None = None, risk_object: str | None = None,
                   risk_object_type: str = "system") -> DataFrame:
    """One event per signal, with routing envelope columns.

    ``risk_score`` and ``risk_object`` override the signal's values when
    given; the object type is always set. Members whose value is NULL are
    left out of the event JSON.
    """
    score = F.lit(risk_score).cast("int") if risk_score is not None else F.col("risk_score")
    obj = F.lit(risk_object) if risk_object is not None else F.col("object")
    event = F.struct(
        F.unix_seconds("time").alias("time"), score.alias("risk_score"),
        obj.alias("risk_object"), F.lit(risk_object_type).alias("risk_object_type"),
        F.col("detection_name"), F.col("description"), F.col("json_detail"),
        F.col("signal_id"), F.col("evidence_key"),
        F.col("references.id").alias("references"))
    return signals.select(
        "signal_id", F.lit(index).alias("index"), F.lit(sourcetype).alias("sourcetype"),
        F.lit(source).alias("source"), F.lit(host).alias("host"),
        F.to_json(event, {"ignoreNullFields": "true"}).alias("event")).select(
        *RISK_EVENT_COLUMNS)
