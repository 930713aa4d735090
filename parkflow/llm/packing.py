"""Packing texts into token sequences of a fixed capacity, with as few as possible.

Texts become pieces of at most the capacity. Each task packs its pieces by best
fit, largest first, and passes on what it could not fill. In each further round
those underfull sequences are items themselves: fewer tasks each take more of
them and combine them by best fit again, until one task has seen the rest or a
round saves nothing. Full sequences never move again.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import stored, texts_of
from parkflow.llm.encoding import shared_definition, worker_encoder

# A sequence that lacks at most this share of its capacity counts as full.
SLACK = 1 / 1024
PIECES_AT_ONCE = 500_000
PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document, whole unless longer than ``capacity``.

    A document's ids end with ``end_id``; a null text is an empty one. Only the
    last piece of a cut document may be shorter than the capacity. The checksum
    is that of the ids as little-endian unsigned 32-bit numbers.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        for batch in batches:
            of, rows = [], []
            for n, coded in enumerate(encoder.encode(texts_of(batch))):
                ids = np.frombuffer(coded + end, f"<u{encoder.width}").astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    of.append(n)
                    rows.append({"piece": piece, "start": start, "length": len(part), "ids_crc32": crc32(part.tobytes())})
            if rows:
                pieces = pa.array(rows, PIECE)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of)), *pieces.flatten()], names=["doc_id", *PIECE.names])

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows grouped by best fit: the largest first, each where the least room is left over.

    Open groups are kept by their room, and one number has a bit set for every
    room that occurs, so the tightest one that fits is found by its lowest bit.
    """
    groups, by_room, rooms = [], [[] for _ in range(capacity + 1)], 0
    for row in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[row])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            groups[group].append(row)
        else:
            room, group = capacity, len(groups)
            groups.append([row])
        if room > size:
            by_room[room - size].append(group)
            rooms |= 1 << (room - size)
    return groups


def _packer(capacity: int, turn: int, schema: pa.Schema):
    """Combine the rows of one task, each a sequence so far, into fuller ones."""

    def combined(table: pa.Table, sequence_ids: Iterator[int]) -> pa.RecordBatch:
        sizes = np.asarray(table.column("size").combine_chunks())
        groups = best_fit(sizes, capacity)
        order = np.array([row for g in groups for row in g])
        bounds = np.cumsum([0, *map(len, groups)])
        filled = np.concatenate([[0], np.cumsum(sizes[order])])
        items = table.column("pieces").combine_chunks().take(pa.array(order))
        held = items.flatten()
        counts = np.asarray(items.value_lengths())
        # Where each combined row begins in its new sequence.
        base = filled[:-1] - np.repeat(filled[bounds[:-1]], np.diff(bounds))
        columns = dict(zip((f.name for f in held.type), held.flatten()))
        columns["offset"] = pa.array(np.asarray(columns["offset"]) + np.repeat(base, counts), pa.int64())
        moved = pa.StructArray.from_arrays(list(columns.values()), fields=list(held.type))
        ends = np.concatenate([[0], np.cumsum(counts)])[bounds]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), moved)
        ids = pa.array([next(sequence_ids) for _ in groups], pa.int64())
        return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(filled[bounds]), pa.int64()), lists.cast(schema.field("pieces").type)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        sequence_ids = iter(range(first, first + (1 << 32)))
        held, pieces = [], 0
        for batch in batches:
            held.append(batch)
            pieces += len(batch.column("pieces").flatten())
            if pieces >= PIECES_AT_ONCE:
                yield combined(pa.Table.from_batches(held), sequence_ids)
                held, pieces = [], 0
        if pieces:
            yield combined(pa.Table.from_batches(held), sequence_ids)

    return run


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place every row of ``pieces`` in a sequence: adds ``sequence_id`` and ``offset``.

    ``length`` is a row's tokens, from 1 to ``capacity``; any other length, null
    included, is an error. All columns are kept, but for earlier ones of the two
    names. Offsets leave no gaps. Rows are told apart by their place, so repeated
    ones are packed each for itself. Sequence numbers are unique, not dense.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = pieces.drop("sequence_id", "offset")
    size = F.when(F.col("length").between(1, capacity), F.col("length").cast("long")).otherwise(
        F.raise_error(F.lit("a piece's length must lie between 1 and the capacity")).cast("long")
    )
    item = F.struct(*rows.columns, F.lit(0).cast("long").alias("offset"))
    open_ = rows.select(F.lit(0).cast("long").alias("sequence_id"), size.alias("size"), F.array(item).alias("pieces"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in open_.schema])
    arrow, full, finished = to_arrow_schema(schema), F.col("size") >= capacity * (1 - SLACK), None
    turn, tasks, before = 0, None, float("inf")
    while True:
        packed = stored(open_.mapInArrow(_packer(capacity, turn, arrow), schema), "packed-sequences")
        left = packed.where(~full).agg(F.count(F.lit(1)).alias("sequences"), F.sum(F.size("pieces")).alias("pieces")).first()
        last = left["sequences"] < 2 or tasks == 1 or left["sequences"] >= before
        done = packed if last else packed.where(full)
        finished = done if finished is None else finished.unionByName(done)
        if last:
            break
        turn, tasks, before = turn + 1, 1 + left["pieces"] // PIECES_AT_ONCE, left["sequences"]
        open_ = packed.where(~full).repartition(tasks)
    return finished.select("sequence_id", F.explode("pieces").alias("piece")).select("piece.*", "sequence_id").select(*rows.columns, "sequence_id", "offset")
