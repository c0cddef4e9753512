"""Evidence attached to a finding, serialized as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collectors write two spaces for an empty field; evidence leaves them out
# like NULLs.
PLACEHOLDER = "  "

# Timestamps inside evidence are UTC wall-clock text.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC",
                "ignoreNullFields": "true"}


def to_evidence_json(col: Column) -> Column:
    """JSON text of a struct column, NULL members left out."""
    return F.to_json(col, JSON_OPTIONS)


def row_evidence(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """JSON object of a row's columns without NULLs or two-space strings.

    Only string columns are compared with the placeholder; numbers and times
    are kept as they are.
    """
    wanted = set(columns) if columns is not None else None
    members = []
    for field in schema.fields:
        if wanted is not None and field.name not in wanted:
            continue
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            col = F.nullif(col, F.lit(PLACEHOLDER))
        members.append(col.alias(field.name))
    return to_evidence_json(F.struct(*members))
