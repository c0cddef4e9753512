"""Entities in signal evidence, and the alert entity graph.

Entities are read from the parsed evidence with built-in JSON, regular
expression and array functions, so extraction stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The evidence members entities are taken from.
EVIDENCE_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("process_user", T.StringType()),
    T.StructField("process_image", T.StringType()),
    T.StructField("process_parent_image", T.StringType()),
    T.StructField("process_cmd", T.StringType()),
    T.StructField("process_parent_cmd", T.StringType()),
    T.StructField("unique_processes", T.ArrayType(T.StringType())),
    T.StructField("unique_cmd_lines", T.ArrayType(T.StringType())),
])

# 'http' or 'https', '://', then the longest run without white space, quotes or '<>'.
URL_PATTERN = r"""https?://[^\s"'<>]+"""
# A dotted quad of numbers 0 to 255, not touching another digit or dot.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9.])"
# The host part of a url: after '://' up to '/', ':', '?' or the end.
DOMAIN_PATTERN = r"^https?://([^/:?]*)"


def _pair(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("entity_type"), value.alias("entity_value"))


def _tagged(kind: str, values: Column) -> Column:
    return F.transform(values, lambda v: _pair(kind, v))


def _matches(texts: Column, pattern: str) -> Column:
    return F.flatten(F.transform(
        texts, lambda t: F.coalesce(F.regexp_extract_all(t, F.lit(pattern), 0),
                                    F.array().cast("array<string>"))))


def extract_entities(signals: DataFrame) -> DataFrame:
    """Typed entities (host, user, file, url, ip, domain) per signal.

    ``signals`` needs ``signal_id``, ``risk_score`` and ``json_detail``.
    One row per distinct (signal_id, entity_id); entity ids are the type and
    value joined by ':'. NULL or empty values give nothing.
    """
    e = F.from_json(F.col("json_detail"), EVIDENCE_SCHEMA)
    empty = F.array().cast("array<string>")
    texts = F.concat(F.array(e["process_cmd"], e["process_parent_cmd"]),
                     F.coalesce(e["unique_cmd_lines"], empty))
    files = F.concat(F.array(e["process_image"], e["process_parent_image"]),
                     F.coalesce(e["unique_processes"], empty))
    parsed = signals.select("signal_id", "risk_score", texts.alias("texts"),
                            files.alias("files"), e["host"].alias("host"),
                            e["process_user"].alias("user"))
    urls = _matches(F.filter(F.col("texts"), lambda t: t.isNotNull()), URL_PATTERN)
    ips = _matches(F.filter(F.col("texts"), lambda t: t.isNotNull()), IPV4_PATTERN)
    domains = F.transform(urls, lambda u: F.regexp_extract(u, DOMAIN_PATTERN, 1))
    every = F.concat(
        F.array(_pair("host", F.col("host")), _pair("user", F.col("user"))),
        _tagged("file", F.col("files")), _tagged("url", urls), _tagged("ip", ips),
        _tagged("domain", domains))
    return (parsed.select("signal_id", "risk_score", F.explode(every).alias("e"))
            .where(F.col("e.entity_value").isNotNull() & (F.col("e.entity_value") != ""))
            .select("signal_id",
                    F.concat(F.col("e.entity_type"), F.lit(":"), F.col("e.entity_value"))
                    .alias("entity_id"),
                    F.col("e.entity_type").alias("entity_type"),
                    F.col("e.entity_value").alias("entity_value"), "risk_score")
            .dropDuplicates(["signal_id", "entity_id"]))


def entity_vertices(alerted_signals: DataFrame, entities: DataFrame) -> DataFrame:
    """One vertex per alerted signal and one per distinct entity."""
    signal_vertices = alerted_signals.select(
        F.col("signal_id").alias("vertex_id"), F.lit("signal").alias("vertex_kind"),
        F.concat(F.col("object"), F.lit(" - "), F.col("detection_name")).alias("label"),
        F.get_json_object("json_detail", "$.process_guid").alias("process_guid"))
    entity_rows = (entities.select(F.col("entity_id").alias("vertex_id"),
                                   F.col("entity_type").alias("vertex_kind"),
                                   F.col("entity_value").alias("label"))
                   .dropDuplicates(["vertex_id"])
                   .withColumn("process_guid", F.lit(None).cast("string")))
    return signal_vertices.unionByName(entity_rows)


def entity_edges(entities: DataFrame) -> DataFrame:
    """Signal -> entity edges weighted by the signal's risk."""
    return entities.select(F.col("signal_id").alias("src"), F.col("entity_id").alias("dst"),
                           F.col("risk_score").cast("int").alias("weight"))


def entity_pivot(alerted_signals: DataFrame, entities: DataFrame) -> DataFrame:
    """Entities shared by two or more alerted objects, one row per entity and object.

    Each row carries how many of the object's signals name the entity, their
    summed risk and the sorted rule names (at most one per rule), plus how
    many alerted objects share the entity, which links hosts through a common
    user, file, address or domain. Both groupings are counts and sums with
    partial aggregation; no list of objects is gathered for an entity, so an
    entity shared by every host costs one row per host.
    """
    named = entities.join(alerted_signals.select("signal_id", "object", "detection_name"),
                          "signal_id")
    per_object = named.groupBy("entity_id", "entity_type", "entity_value", "object").agg(
        F.count(F.lit(1)).alias("signals"), F.sum("risk_score").alias("risk"),
        F.array_sort(F.collect_set("detection_name")).alias("detection_names"))
    shared = (per_object.groupBy("entity_id").agg(F.count(F.lit(1)).alias("objects_sharing"))
              .where(F.col("objects_sharing") >= 2))
    return per_object.join(shared, "entity_id").select(
        "entity_id", "entity_type", "entity_value", "object", "signals",
        F.col("risk").cast("long").alias("risk"), "detection_names", "objects_sharing")
