"""Token sequences as length-delimited binary records with a separate offset index.

A data file is a run of records::

    length of the payload   8 bytes
    masked CRC-32 of these  4 bytes
    payload                 doc_id (8 bytes), 1 if doc_id is null (1 byte), token ids
    masked CRC-32 of it     4 bytes

All numbers are little-endian. Token ids take 2 bytes when the vocabulary
allows, else 4. The index file beside it holds each record's byte position (8
bytes each), so a reader can fetch records in any order. The manifest, a
Parquet table, lists the files in the order of their records, with their numbers of records
and tokens; files of failed task attempts are not in it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.corpus import texts_of
from parkflow.llm.encoding import REMEMBERED_WORDS, shared_definition, worker_encoder
from parkflow.sources.files import FileStore, file_store

MANIFEST = "file string, first_doc long, width int, records long, tokens long, start long"
HEAD, CHECK, KEY = "<QI", "<I", "<q?"
HEAD_SIZE, CHECK_SIZE, KEY_SIZE = map(struct.calcsize, (HEAD, CHECK, KEY))
FLUSH_BYTES = 4 << 20


class CorruptRecord(ValueError):
    """A record's checksum does not match its bytes, or records are missing."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and offset so that data holding checksums stays well mixed."""
    c = crc32(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(CHECK, masked_crc(length)), payload, struct.pack(CHECK, masked_crc(payload))))


def read_frame(source) -> bytes | None:
    """The next payload of an open file, or None at its end."""
    head = source.read(HEAD_SIZE)
    if not head:
        return None
    if len(head) < HEAD_SIZE or masked_crc(head[:8]) != struct.unpack(HEAD, head)[1]:
        raise CorruptRecord("record length")
    payload, check = source.read(struct.unpack(HEAD, head)[0]), source.read(CHECK_SIZE)
    if len(check) < CHECK_SIZE or masked_crc(payload) != struct.unpack(CHECK, check)[0]:
        raise CorruptRecord("record payload")
    return payload


def read_at(store: FileStore, file: str, numbers: Iterable[int]) -> Iterator[bytes]:
    """Payloads of the records with these numbers, in this order, by the offset index."""
    fs, base = store.open()
    with fs.open_input_file(f"{base}/{file}.index") as index, fs.open_input_file(f"{base}/{file}.records") as data:
        for n in numbers:
            index.seek(8 * n)
            data.seek(struct.unpack("<Q", index.read(8))[0])
            yield read_frame(data)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2, order: list[str] | None = None, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Encode ``doc_id, text`` into ``folder`` in ascending order of ``order``; return the manifest.

    The default order is that of ``doc_id``. Every document ends with
    ``end_id``; a null text is an empty one, and nulls come first in the order.
    Rows that share its values stay together. The manifest has one row per file.
    """
    spark = docs.sparkSession
    definition, store = shared_definition(spark, tokenizer_path), file_store(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = worker_encoder(definition.value, remembered_words)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        fs, base = store.open()
        fs.create_dir(base, recursive=True)
        at = records = tokens = 0
        first = batch.column(0)[0].as_py()
        with fs.open_output_stream(f"{base}/{name}.records") as data, fs.open_output_stream(f"{base}/{name}.index") as index:
            while batch is not None:
                offsets = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts_of(batch))):
                    framed = frame(struct.pack(KEY, doc_id or 0, doc_id is None) + ids + end)
                    offsets.append(at)
                    at += data.write(framed) or len(framed)
                    tokens += len(ids) // encoder.width + 1
                index.write(np.array(offsets, "<u8").tobytes())
                records += len(offsets)
                batch = next(batches, None)
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": first, "width": encoder.width, "records": records, "tokens": tokens}], schema=_WRITTEN)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    order = order or ["doc_id"]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c for c in order if c != "doc_id"))
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    # Partitions, and so the collected rows, are in the order of their ranges.
    files = ordered.mapInArrow(write, MANIFEST.rpartition(",")[0]).collect()
    rows, start = [], 0
    for r in files:
        rows.append((*r, start))
        start += r["tokens"]
    manifest = spark.createDataFrame(rows, MANIFEST)
    manifest.coalesce(1).write.parquet(f"{folder.rstrip('/')}/manifest")
    return manifest


_WRITTEN = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("width", pa.int32()), ("records", pa.int64()), ("tokens", pa.int64())])


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers. A damaged file fails the read.
    """
    store = file_store(spark, folder)
    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest").collect()
    rows = [(f["file"], f["width"], f["start"], f["records"]) for f in files]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            for row in batch.to_pylist():
                start, held, size, records = row["start"], [], 0, 0
                with fs.open_input_stream(f"{base}/{row['file']}.records", buffer_size=1 << 20) as data:
                    while (payload := read_frame(data)) is not None:
                        doc_id, missing = struct.unpack_from(KEY, payload)
                        ids = np.frombuffer(payload, f"<u{row['width']}", offset=KEY_SIZE).astype("<u4").tobytes()
                        records += 1
                        held.append({"doc_id": None if missing else doc_id, "start": start, "ids": ids})
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > FLUSH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=_SEQUENCES)
                            held, size = [], 0
                if records != row["records"]:
                    raise CorruptRecord(f"{row['file']} ends after {records} of {row['records']} records")
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=_SEQUENCES)

    named = spark.createDataFrame(rows, "file string, width int, start long, records long").repartition(max(1, len(rows)))
    return named.mapInArrow(read, "doc_id long, start long, ids binary")


_SEQUENCES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
