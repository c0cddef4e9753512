"""Token ids as Parquet files for training readers.

Each row is one document: its id, the number of ids, where they start in the
whole corpus's id stream, and the ids as a list column. Ids repeat, so the
list is dictionary-encoded; row groups are small enough to be read one at a
time, and page indexes let a reader fetch a few documents, or only the
metadata columns, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.scans import scan_texts
from emberline.llm.tokens import id_lists, library_encoder, pack_ids, vocabulary_file
from emberline.session import scratch_path
from emberline.sources.tables import read_table

# Reader-facing layout: bytes per row group and per page, dictionary on.
LAYOUT = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
          "parquet.enable.dictionary": "true", "compression": "zstd"}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      keeps_spaces: bool = False, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and write the ids in ascending id order.

    File numbers follow the id order, so the folder's files, read by name, are
    the corpus in order. Null and empty texts hold the end id alone. Rows with
    the same id stand beside each other in text order; null ids come first.
    Extra columns are left out.
    """
    in_order = (docs.select(id_col, text_col).repartitionByRange(F.col(id_col))
                .sortWithinPartitions(id_col, text_col))

    def encode(found: Iterator[tuple[list, list[str | None]]]) -> Iterator[list]:
        encoder, end, start = library_encoder(tokenizer, keeps_spaces), pack_ids([end_id]), 0
        part = TaskContext.get().partitionId()
        for ids, texts in found:
            packed = [ids + end for ids in encoder.encode_all(texts)]
            counts = np.array([len(p) // 4 for p in packed], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield [ids, np.full(len(ids), part, np.int32), starts, counts, id_lists(packed)]

    rows = scan_texts(in_order, id_col, text_col,
                      "part int, start_in_part long, n_tokens long, ids array<int>", encode)
    rows.write.options(**LAYOUT).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per file part, how many ids the parts before it hold; reads two metadata columns only."""
    parts = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("held_before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: id column, ``start`` in the corpus's id stream, ``ids``."""
    stored = spark.read.parquet(path)
    # One row per file, so the index is small beside any table it describes.
    return (stored.join(F.broadcast(read_token_index(spark, path)), "part")
            .withColumn("start", F.col("start_in_part") + F.col("held_before"))
            .drop("part", "start_in_part", "held_before"))


def checksum_ids(stored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id column, start, number of ids and the crc32 of the ids as unsigned 32-bit integers."""
    kind = stored.schema[id_col].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()),
                 pa.array(crcs, pa.int64())], [id_col, "start", "n_tokens", "ids_crc32"])

    return stored.select(id_col, "start", "ids").mapInArrow(
        check, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back and fingerprint each one's ids.

    ``tokenizer`` defaults to word_bpe_49k.json (see vocabulary_file()).
    """
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer or vocabulary_file("word_bpe_49k.json"), end_id)
    return checksum_ids(read_token_files(spark, path))
