"""Deterministic identifiers for signals and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_text(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp as decimal text."""
    return F.unix_seconds(ts).cast("string")


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def md5_of_parts(*parts: Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``, NULL parts as empty."""
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(part.cast("string"), F.lit("")))
    return F.md5(F.concat(*pieces))


def signal_id(time: Column, obj: Column, name: Column, evidence_key: Column) -> Column:
    """Signal id: MD5 of epoch seconds, object, rule name and evidence key.

    The evidence key (a process guid, or a group key for aggregate rules)
    keeps two hosts flagged in the same second apart.
    """
    return md5_of_parts(epoch_text(time), obj, name, evidence_key)


def alert_id(earliest: Column, obj: Column) -> Column:
    """Alert id: MD5 of the earliest epoch second immediately followed by the object."""
    return F.md5(F.concat(F.coalesce(epoch_text(earliest), F.lit("")),
                          F.coalesce(obj, F.lit(""))))
