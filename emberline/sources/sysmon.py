"""Raw collector lines to process-launch rows.

The collector writes one JSON record per line in three layouts: v1 nests the
fields under ``result``; v2 and v3 are flat, v2 without ``IMPHASH`` and v3
without ``SHA1`` and ``IMPHASH``. The layout is named by the folder of the
source file. All values are strings and every layout has an explicit
schema, so no pass is spent on inference and keys that differ only by case
(``commandLine``) are ignored.

A line counts only as a whole: one that is empty, cut, followed by other text
or holds several objects is rejected, see ``parse_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from emberline.sinks.tables import conform_launches

# Raw field -> launch column, for the fields every layout carries.
FIELD_MAP: list[tuple[str, str]] = [
    ("Computer", "host"), ("ProcessGuid", "process_guid"),
    ("ParentProcessGuid", "process_parent_guid"), ("CommandLine", "process_cmd"),
    ("ParentCommandLine", "process_parent_cmd"), ("ProcessId", "process_pid"),
    ("ParentProcessId", "process_ppid"), ("Image", "process_image"),
    ("ParentImage", "process_parent_image"), ("User", "process_user"),
    ("SecurityID", "process_uid"), ("CurrentDirectory", "process_cwd"),
    ("Level", "process_level"), ("MD5", "process_md5"), ("SHA256", "process_sha256"),
    ("SHA1", "process_sha1"), ("IMPHASH", "process_imphash"),
]

# Raw fields each layout does not carry. A file outside the known layouts is read as a flat one with all fields.
LAYOUT_ABSENT: dict[str, set[str]] = {"v1": set(), "v2": {"IMPHASH"}, "v3": {"SHA1", "IMPHASH"}, "": set()}

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS XXX"
# Offsets of the zone names that collectors write; they hold in summer too.
ZONE_OFFSETS = {"UTC": "+00:00", "MST": "-07:00", "PST": "-08:00", "EST": "-05:00"}
PROCESS_CREATE = "1"

RAW_FIELDS = ["_time", "EventCode"] + [raw for raw, _ in FIELD_MAP]


def layout_schema(layout: str) -> T.StructType:
    """Explicit schema of one layout: every field a string."""
    fields = [T.StructField(f, T.StringType()) for f in RAW_FIELDS
              if f not in LAYOUT_ABSENT[layout]]
    if layout == "v1":
        return T.StructType([T.StructField("preview", T.StringType()),
                             T.StructField("result", T.StructType(fields))])
    return T.StructType(fields)


def layout_of(source_file: Column) -> Column:
    """'v1', 'v2' or 'v3' from a path such as ``raw/layout-v2/batch.json``; else empty."""
    return F.regexp_extract(source_file, r"layout-(v[123])(?![0-9])", 1)


def parse_event_time(raw: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss.SSS z``, cut to whole seconds.

    The zone name gives the offset; text that does not fit gives NULL.
    """
    with_offset = F.lit(None).cast("string")
    for zone, offset in ZONE_OFFSETS.items():
        with_offset = F.when(raw.endswith(f" {zone}"), F.regexp_replace(raw, f"{zone}$", offset)).otherwise(with_offset)
    return F.date_trunc("second", F.try_to_timestamp(with_offset, F.lit(TIME_PATTERN)))


# The parser's defaults would also take single quotes and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A field of the object that is put after every line, to see that the line ends where its object does.
END_MARK = "__end_of_line"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file, number, layout and raw fields, parsed once with its layout's schema.

    ``is_object`` is false for a line that isn't exactly one JSON object; its
    fields are NULL. The JSON parser alone wouldn't tell, as it ignores what
    follows an object. So a line is parsed as the first of two array elements,
    the second being a known one, and must give just these two.
    ``is_launch`` marks process-create records, whose event code is a string.
    """
    end = T.StructField(END_MARK, T.IntegerType())
    in_array = F.concat(F.lit("["), F.col("line"), F.lit(f',{{"{END_MARK}":1}}]'))
    parsed = lines.select("source_file", "line_no", "line", layout_of(F.col("source_file")).alias("layout"))
    for layout in LAYOUT_ABSENT:
        schema = T.ArrayType(T.StructType([*layout_schema(layout).fields, end]))
        parsed = parsed.withColumn(f"found_{layout}", F.when(
            F.col("layout") == layout, F.from_json(in_array, schema, STRICT_JSON)))

    def by_layout(value) -> Column:
        """``value(layout, parsed array)`` of the line's own layout."""
        return F.coalesce(*[F.when(F.col("layout") == layout, value(layout, F.col(f"found_{layout}")))
                            for layout in LAYOUT_ABSENT])

    def field(raw: str) -> Column:
        def value(layout: str, found: Column) -> Column:
            if raw in LAYOUT_ABSENT[layout]:
                return F.lit(None).cast("string")
            record = F.get(found, F.lit(0))
            return (record["result"] if layout == "v1" else record)[raw]
        return F.when(F.col("is_object"), by_layout(value)).alias(raw)

    whole = by_layout(lambda _, found: (F.size(found) == 2) & F.get(found, F.lit(0)).isNotNull()
                      & F.get(found, F.lit(1))[END_MARK].isNotNull())
    fields = parsed.withColumn("is_object", F.coalesce(whole, F.lit(False))).select(
        "source_file", "line_no", "line", "layout", "is_object", *[field(raw) for raw in RAW_FIELDS])
    # Read as a number, a code in quotes gives NULL. Few lines need the second look.
    number = F.from_json("line", "EventCode bigint, result struct<EventCode: bigint>")
    is_number = F.when(F.col("line").rlike(r'"EventCode"\s*:\s*[^"\s]'), F.when(
        F.col("layout") == "v1", number["result"]["EventCode"]).otherwise(number["EventCode"]).isNotNull())
    return fields.withColumn("is_launch", F.coalesce(F.col("EventCode") == PROCESS_CREATE, F.lit(False))
                             & ~F.coalesce(is_number, F.lit(False)))


def event_times(lines: DataFrame) -> DataFrame:
    """Raw and parsed event time of every JSON line that holds one."""
    return (parse_lines(lines).where(F.col("_time").isNotNull())
            .select("source_file", "line_no", F.col("_time").alias("raw_time"),
                    parse_event_time(F.col("_time")).alias("time")))


def normalize_launches(lines: DataFrame) -> DataFrame:
    """Process-create records of all layouts in the 48-column launch schema."""
    return conform_launches(parse_lines(lines).where("is_launch").select(
        parse_event_time(F.col("_time")).alias("time"), F.lit("sysmon").alias("source"),
        F.col("EventCode").alias("source_detail"), *[F.col(raw).alias(col) for raw, col in FIELD_MAP]))


def read_collector_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The lines of all (gzipped) text files below ``folder``, with the file each comes from.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Text files don't keep
    line numbers, so ``line_no`` is NULL.
    """
    return reader.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"))


def batch_outcomes(lines: DataFrame) -> DataFrame:
    """What became of every line: ``outcome`` launch, other_event or rejected.

    ``untimed`` marks launches without a readable time. ``digest`` stands for
    the exact text, which only rejected lines keep.
    """
    rejected = ~F.col("is_object")
    return parse_lines(lines).select(
        "source_file", "line_no",
        F.when(rejected, "rejected").when(F.col("is_launch"), "launch").otherwise("other_event").alias("outcome"),
        (F.col("is_launch") & parse_event_time(F.col("_time")).isNull()).alias("untimed"),
        F.sha2(F.col("line").cast("binary"), 256).alias("digest"), F.when(rejected, F.col("line")).alias("line"))


def batch_audit(outcomes: DataFrame) -> DataFrame:
    """Per source file: its lines, how many gave launches, other events or nothing, and repeated texts.

    Lines are first counted per file and text, so neither a large file nor a
    text that is repeated very often gathers in one task.
    """
    texts = outcomes.groupBy("source_file", "digest", "outcome").agg(
        F.count("*").alias("lines"), F.count_if("untimed").alias("untimed"))
    copies = texts.groupBy("digest").agg(F.sum("lines").alias("copies")).where("copies > 1")

    def total(condition: str, column: str = "lines") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col(column))), F.lit(0))

    return texts.join(copies, "digest", "left").groupBy("source_file").agg(
        F.sum("lines").alias("lines"), total("outcome = 'launch'").alias("launches"),
        total("outcome = 'other_event'").alias("other_events"), total("outcome = 'rejected'").alias("rejected"),
        F.sum("untimed").alias("untimed_launches"),
        total("outcome != 'rejected' and copies is not null").alias("repeated_lines"))


def launches_per_year(launches: DataFrame) -> DataFrame:
    """Launch counts per UTC calendar year (NULL year for rows without time)."""
    return launches.groupBy(F.year("time").alias("year")).agg(
        F.count(F.lit(1)).alias("launches"))
