"""Token IDs as Parquet list columns, in document order, for selective reads of IDs and metadata."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalegap.llm.encoding import slices, word_encoder

SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, encoding: str = "dictionary",
    row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10,
) -> None:
    """Encodes `docs` (doc_id, text) and writes them in ascending doc_id order.

    encoding: "dictionary" (bit-packed dictionary codes) or "delta" (DELTA_BINARY_PACKED).  Row groups and
    pages have the given sizes; Parquet's page index lets a reader that filters by doc_id skip pages, and
    readers of metadata never touch the column of IDs.  A null or empty text holds the end ID alone; an
    empty table writes no rows; rows with equal doc_id are kept side by side; other columns are ignored.
    """

    def encode(batches):
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, starts = word_encoder(tokenizer).encode(rows["text"], end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), part, np.int32)), rows["doc_id"], pa.array(starts[:-1] + done),
                    pa.array(np.diff(starts)), pa.ListArray.from_arrays(starts.astype(np.int32), ids.view(np.int32)),
                ], names=["part", "doc_id", "part_start", "n_tokens", "ids"])
                done += int(starts[-1])

    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, SCHEMA).write
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
        .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
        .option("compression", "zstd").parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (IDs of all documents before it), n_tokens and ids.

    Columns and doc_id filters reach the scan.  Each part holds its own running position; the sums of the
    parts, one row per written partition and so few enough to broadcast, turn it into the position in the whole corpus.
    """
    rows = spark.read.parquet(path)
    sums = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replaces the column `ids` by ids_crc32, the CRC-32 of their little-endian 32-bit form, to compare token tables cheaply."""
    names = ["ids_crc32" if c == "ids" else c for c in tokens.columns]

    def digest(batches):
        for batch in batches:
            ids = batch["ids"]
            flat, at = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
            columns = [sums if name == "ids" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kinds = ["ids_crc32 long" if c == "ids" else f"`{c}` {kind}" for c, kind in tokens.dtypes]
    return tokens.mapInArrow(digest, ", ".join(kinds))
