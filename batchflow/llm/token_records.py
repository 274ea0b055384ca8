"""Token ids as framed binary records, with an index for shuffled reads.

A data file is a row of records, one per document::

    length  8 bytes  length of the payload, little-endian
    check   4 bytes  masked CRC-32 of the length field
    payload          doc_id (8 bytes, signed), then the ids (2 or 4 bytes each)
    check   4 bytes  masked CRC-32 of the payload

The masking (rotate right by 15 bits, add a constant) keeps a checksum apart
from one computed over data that holds checksums.  The offset index is a
Parquet table with the file, byte offset and ids of each record, and with the
position of its first id in the whole corpus; a reader that wants records in
another order seeks by it and never scans.

Files hold documents in ascending doc_id order.  Each task writes one file
under a name of its own, and only the files of tasks that succeeded get into
the index, so a repeated task leaves an unused file and no wrong record.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.byte_bpe import ByteBpe
from batchflow.operators import cut_lineage
from batchflow.paths import fresh_dir, on_default_store

FRAME = 16  # bytes of a record besides its payload

INDEX = "doc_id long, file string, file_no long, at long, first long, n_tokens long, width int"


def masked(data: bytes) -> int:
    """Masked CRC-32."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if a byte is damaged or missing."""
    length = record[:8]
    if len(record) < FRAME or struct.unpack("<I", record[8:12])[0] != masked(length):
        raise ValueError("damaged length field")
    payload = record[12:-4]
    if struct.unpack("<Q", length)[0] != len(payload) or struct.unpack("<I", record[-4:])[0] != masked(payload):
        raise ValueError("damaged payload")
    return payload


def shared_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as Arrow names it: on the cluster's default store if it names none, and ``s3://`` for Hadoop's ``s3a://``."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return re.sub("^s3[an]://", "s3://", on_default_store(folder, default))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, given as a path or a URI."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_records(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write them as records under ``folder`` and return the stored offset index.

    Every document ends with ``end_id``; null and empty texts are that id
    alone.  Repeated doc_ids get a record each; rows without a doc_id are
    left out.  ``folder`` must be reachable from all executors.  The index has
    doc_id, file, at (byte offset), start (ids of all records before it),
    n_tokens and width (bytes per id).
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteBpe(tokenizer)
        width = 2 if encoder.library.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        store, path = open_folder(folder)
        name, out, at, first = f"{uuid.uuid4().hex}.rec", None, 0, 0
        for batch in batches:
            rows = []
            for doc_id, text, file_no in zip(batch["doc_id"], batch["text"], batch["file_no"]):
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}")
                ids = np.append(encoder.encode(text), end_id).astype(f"<u{width}")
                record = frame(struct.pack("<q", doc_id) + ids.tobytes())
                out.write(record)
                rows.append((doc_id, name, file_no, at, first, len(ids), width))
                at, first = at + len(record), first + len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "file", "file_no", "at", "first", "n_tokens", "width"])
        if out is not None:
            out.close()

    folder = shared_uri(spark, folder)
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("file_no", F.spark_partition_id().cast("long"))
    index = cut_lineage(spark, ordered.mapInPandas(write, INDEX), "index")
    # One row per file: where each file starts in the corpus.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("_ids"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_start"))
    return index.join(F.broadcast(files), "file_no").select(
        "doc_id", "file", "at", (F.col("_start") + F.col("first")).alias("start"), "n_tokens", "width")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in its order: doc_id, start and ids (little-endian unsigned 32-bit).

    Raises ValueError on a damaged record.
    """
    folder = shared_uri(index.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        name, data = None, None
        for batch in batches:
            for begin in range(0, len(batch), 256):
                rows = []
                for row in batch[begin:begin + 256].itertuples(index=False):
                    if row.file != name:
                        name, data = row.file, store.open_input_file(f"{path}/{row.file}")
                    data.seek(row.at)
                    payload = unframe(data.read(FRAME + 8 + row.n_tokens * row.width))
                    ids = np.frombuffer(payload, dtype=f"<u{row.width}", offset=8).astype("<u4")
                    rows.append((struct.unpack("<q", payload[:8])[0], row.start, ids.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    return index.select("file", "at", "start", "n_tokens", "width").mapInPandas(read, "doc_id long, start long, ids binary")


def record_digests(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as records in the shared work folder and describe what the files hold.

    Per document, as read back: doc_id, start, n_tokens and ids_crc32.
    """
    folder = fresh_dir(spark, "records")
    ids = read_records(write_records(spark, docs, tokenizer, folder, end_id), folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
