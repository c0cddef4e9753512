"""Jobs that keep the signal, alert, graph and run tables up to date.

Tables live in the session catalog. A job run gets its own folder under the
cluster's checkpoint folder for the table versions it writes; stored inputs
are only ever read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import entities as ent
from emberline.operators import signals as sig_ops
from emberline.operators.detections import REVIEW_PERIOD_START, run_detections
from emberline.operators.risk_events import to_risk_events as shape_risk_events
from emberline.schemas import ALERT_COLUMNS, FINDING_SCHEMA, SIGNAL_COLUMNS
from emberline.session import cut_lineage, ensure_utc, scratch_path
from emberline.sinks import tables as sink
from emberline.sinks.events import FileTransport, RISK_EVENT_COLUMNS
from emberline.sinks.events import send_risk_events as deliver_events
from emberline.sources.tables import launches as read_launches
from emberline.sources.tables import load_source, read_table, table_path

# Routing constants of the risk events this package sends.
RISK_INDEX = "risk"
RISK_SOURCETYPE = "emberline:risk"
RISK_SOURCE = "emberline"
RISK_HOST = "emberline-detections"


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def detection_job(spark: SparkSession, launches: DataFrame, signal_table: str,
                  alert_table: str, vertex_table: str, edge_table: str, root: str,
                  period_start: str = REVIEW_PERIOD_START) -> DataFrame:
    """Run all rules, store signals, recompute and store alerts, build the graph.

    Signals are upserted by signal id; alerts are recomputed from the whole
    stored signal table and upserted by object; the entity graph of alerted
    objects replaces the previous one. Rerunning on the same input changes no
    table. Returns the alert table.
    """
    return store_findings(spark, run_detections(launches, period_start), signal_table, alert_table,
                          vertex_table, edge_table, root)


def store_findings(spark: SparkSession, findings: DataFrame, signal_table: str, alert_table: str,
                   vertex_table: str, edge_table: str, root: str) -> DataFrame:
    """The part of :func:`detection_job` that follows the rules: signals, alerts and graph."""
    signals = sig_ops.build_signals(findings)
    sink.upsert_table(spark, signal_table, signals, ["signal_id"], f"{root}/signals")
    stored = spark.table(signal_table).select(*SIGNAL_COLUMNS)
    alerts = sig_ops.risk_alerts(stored)
    sink.upsert_table(spark, alert_table, alerts, ["object"], f"{root}/alerts")
    alerted = sig_ops.alert_signals(stored, spark.table(alert_table))
    found = ent.extract_entities(alerted)
    sink.repoint_table(spark, vertex_table, sink.write_new_version(
        ent.entity_vertices(alerted, found), f"{root}/vertices"))
    sink.repoint_table(spark, edge_table, sink.write_new_version(
        ent.entity_edges(found), f"{root}/edges"))
    return spark.table(alert_table).select(*ALERT_COLUMNS)


def process_launch_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detection job over the stored launches and the stored signal table."""
    ensure_utc(spark)
    root = scratch_path(spark, "detection-job")
    view = unique_name("launches")
    read_launches(spark, data_dir).createOrReplaceTempView(view)
    launches = load_source(spark, f"SELECT * FROM {view}")
    signal_table = unique_name("signals")
    sink.register_table(spark, signal_table, table_path(data_dir, "signal_store"))
    return detection_job(spark, launches, signal_table, unique_name("alerts"),
                         unique_name("entity_vertices"), unique_name("entity_edges"), root)


def _built_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sig_ops.build_signals(run_detections(read_launches(spark, data_dir)))


def upsert_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly built signals into the stored signal table by signal id."""
    name = unique_name("signals")
    sink.register_table(spark, name, table_path(data_dir, "signal_store"))
    return sink.upsert_table(spark, name, _built_signals(spark, data_dir), ["signal_id"],
                             scratch_path(spark, "signals")).select(*SIGNAL_COLUMNS)


def upsert_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh alerts into the alert table of the stored signals, by object."""
    root = scratch_path(spark, "alerts")
    name = unique_name("alerts")
    stored = read_table(spark, data_dir, "signal_store").select(*SIGNAL_COLUMNS)
    sink.upsert_table(spark, name, sig_ops.risk_alerts(stored), ["object"], root)
    fresh = sig_ops.risk_alerts(_built_signals(spark, data_dir))
    return sink.upsert_table(spark, name, fresh, ["object"], root).select(*ALERT_COLUMNS)


def _alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of alerted objects; the rules run once, and their signals are stored."""
    built = cut_lineage(_built_signals(spark, data_dir))
    return sig_ops.alert_signals(built, sig_ops.risk_alerts(built))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.extract_entities(_alerted(spark, data_dir))


def entity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    alerted = _alerted(spark, data_dir)
    return ent.entity_vertices(alerted, ent.extract_entities(alerted))


def entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.entity_edges(ent.extract_entities(_alerted(spark, data_dir)))


def entity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities that link two or more alerted objects, per entity and object."""
    alerted = cut_lineage(_alerted(spark, data_dir))
    return ent.entity_pivot(alerted, ent.extract_entities(alerted))


def to_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_risk_events(_built_signals(spark, data_dir), RISK_INDEX, RISK_SOURCETYPE,
                             RISK_SOURCE, RISK_HOST)


def _local_folder(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def send_risk_events(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Deliver every risk event through a file transport and read the payloads back.

    The file transport needs the checkpoint folder to be a shared file
    system mount; collectors reached over the network take their own
    transport.
    """
    folder = _local_folder(scratch_path(spark, "risk-events"))
    os.makedirs(folder, exist_ok=True)
    deliver_events(to_risk_events(spark, data_dir), FileTransport(folder), batch_size)
    schema = ", ".join(f"`{c}` string" for c in RISK_EVENT_COLUMNS)
    return spark.read.schema(schema).json(f"{folder}/*.jsonl").select(*RISK_EVENT_COLUMNS)


def export_findings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rule's findings as CSV, one folder per rule, and read them back."""
    ensure_utc(spark)
    path = scratch_path(spark, "findings-csv")
    findings = run_detections(read_launches(spark, data_dir))
    sink.export_csv_by(findings, path, "detection_name")
    return sink.read_csv_export(spark, path, FINDING_SCHEMA, "detection_name")


def risk_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload rows written by a :class:`FileTransport` folder."""
    return spark.read.json(folder).select(*[F.col(c) for c in RISK_EVENT_COLUMNS])
