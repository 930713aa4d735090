"""Passages that repeat across a corpus, found by content-defined chunking.

A gear hash rolls over each text's bytes, and the text is cut wherever the hash
is smallest within a fixed distance. Cuts therefore depend on the nearby text
alone: an insertion moves the chunks after it but does not change them. Chunks
with equal digests are copies; all but the first in document order are repeats,
and adjoining repeats form passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import map_texts, stored, texts_of

REACH = 20
GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, dtype=np.uint16)


def _least_before(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of the ``reach`` values before each position."""
    out = np.full(len(values), 0xFFFF, np.uint16)
    span, least = 1, values
    done = 0
    while done < reach:
        step = min(span, reach - done)
        if len(values) > done + 1:
            out[done + 1 :] = np.minimum(out[done + 1 :], least[: len(values) - done - 1])
        done += step
        if len(least) > span and done < reach:
            wider = least.copy()
            wider[span:] = np.minimum(least[span:], least[:-span])
            least, span = wider, 2 * span
    return out


def cut_positions(data: bytes, reach: int = REACH) -> np.ndarray:
    """Starts of the chunks of ``data``, and its length as the last entry."""
    if len(data) <= reach:
        return np.array([0, len(data)])
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        rolled[width:] = rolled[width:] + (rolled[:-width] << width)
    before = _least_before(rolled, reach)
    after = _least_before(rolled[::-1], reach)[::-1]
    cuts = np.flatnonzero((rolled < before) & (rolled <= after)) + 1
    cuts = cuts[(cuts > reach) & (cuts < len(data))]
    return np.concatenate([[0], cuts, [len(data)]])


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, version, start, size, digest`` of every chunk; positions count UTF-8 bytes.

    ``version`` is a hash of the text, which keeps texts that share an id apart.
    """

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            starts, sizes, digests, ends = [], [], [], [0]
            for text in texts_of(batch):
                data = text.encode("utf-8", "replace")
                cuts = cut_positions(data) if data else np.array([0])
                at = cuts.tolist()
                digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(at, at[1:])]
                starts.append(cuts[:-1])
                sizes.append(np.diff(cuts))
                ends.append(len(digests))
            values = (np.concatenate(starts).astype(np.int32), np.concatenate(sizes).astype(np.int32), np.array(digests, np.uint64).view(np.int64))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in values]

        return compute

    fields = [("start", T.ArrayType(T.IntegerType())), ("size", T.ArrayType(T.IntegerType())), ("digest", T.ArrayType(T.LongType()))]
    lists = map_texts(docs.select("doc_id", F.hash("text").alias("version"), "text"), make, fields, ["doc_id", "version"])
    return lists.select("doc_id", "version", F.inline(F.arrays_zip("start", "size", "digest")))


def repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Every passage of at least ``least_bytes`` that stands earlier in the corpus too.

    Returns ``doc_id, version, start, size, first_doc``: where the repeat is, and
    the document that holds the first copy of its opening chunk. Documents are
    ordered by ``doc_id``; different texts with one id are told apart by
    ``version``, a hash of the text, and a row that is stored twice counts once.
    The outermost words of a passage share chunks with the text around it and are
    not part of the result, so the default finds passages of fifty words and more.
    Null and empty texts have no chunks.
    """
    pieces = stored(chunks(docs.where("doc_id is not null")), "chunks")
    place = F.struct("doc_id", "version", "start")
    copies = pieces.groupBy("digest", "size").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeats = pieces.join(stored(copies, "copied-chunks"), ["digest", "size"]).where(place > F.col("first"))
    in_order = Window.partitionBy("doc_id", "version").orderBy("start")
    end = F.col("start") + F.col("size")
    # The chunks of a row that is stored twice lie on top of each other.
    joined = F.lag(end).over(in_order) >= F.col("start")
    runs = repeats.withColumn("breaks", F.when(joined, 0).otherwise(1)).withColumn("run", F.sum("breaks").over(in_order))
    passages = runs.groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("size"), F.min_by("first.doc_id", "start").alias("first_doc")
    )
    return passages.where(F.col("size") >= least_bytes).drop("run")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts; other columns stay, whatever their names."""
    cuts = passages.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), F.col("version").alias("cut_version"), "spans")
    rows = docs.select("doc_id", F.col("text").alias("whole"), F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    cut = (F.col("doc_id") == F.col("cut_id")) & (F.hash("whole") == F.col("cut_version"))
    joined = rows.join(cuts, cut, "left").select("others", "whole", "spans")

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            out = []
            for text, spans in zip(batch.column(batch.schema.get_field_index("whole")).to_pylist(), batch.column(batch.schema.get_field_index("spans")).to_pylist()):
                if spans:
                    data, at, kept = text.encode("utf-8", "replace"), 0, []
                    for span in spans:
                        kept.append(data[at : span["start"]])
                        at = span["start"] + span["size"]
                    text = b"".join([*kept, data[at:]]).decode("utf-8", "ignore")
                out.append(text)
            return [pa.array(out, pa.string())]

        return compute

    shortened = map_texts(joined, make, [("text", T.StringType())], ["others"])
    return shortened.select(*(c if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))
