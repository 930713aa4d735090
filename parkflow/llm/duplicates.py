"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its word shingles and a signature of which only
the low four bits of every minimum are kept, packed into a few bytes. Documents
that share a band of full minima are candidates. Candidates form families;
inside a family similarity is first estimated from the packed bits, corrected
for chance agreement, and then confirmed on the full sets.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import map_texts, stored, without
from parkflow.operators.components import connected_components

MINIMA, ROWS, BITS = 128, 4, 4
CHANCE = 2.0**-BITS
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 1_000_000
_RNG = np.random.default_rng(99)
_FACTORS = _RNG.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0x1111111111111111)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 300_000 and len(word) < 40:
            self[word] = value
        return value


def shingle_set(text: str, words_each: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words_each`` words.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer words has one shingle, its whole sequence; without words, none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(words_each, len(h))
    mixed = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed + np.uint64(size))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the hash functions."""
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = (shingles[at : at + 2048, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(out, part.min(axis=0), out=out)
    return out


def packed_bits(least: np.ndarray) -> bytes:
    """The low four bits of every minimum, sixteen to a 64-bit word."""
    low = (least & np.uint64(15)).astype(np.uint8)
    return (low[::2] | (low[1::2] << 4)).tobytes()


def similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed bits; agreement by chance is taken off."""
    x = bits ^ others
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    agree = 1 - np.bitwise_count(x & _LOW).sum(axis=-1) / MINIMA
    return (agree - CHANCE) / (1 - CHANCE)


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (a digest of the set), ``bits`` and ``bands``."""

    def make():
        hashes = _WordHashes()

        def compute(batch: pa.RecordBatch) -> list:
            sizes, contents, bits, bands = [], [], [], []
            for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
                shingles = shingle_set(text or "", words_each, hashes)
                least = minima(shingles)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bits.append(packed_bits(least))
                grouped = least.astype(np.uint32).reshape(-1, ROWS)
                bands.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=i) - (1 << 63) for i, b in enumerate(grouped)] if len(shingles) else [])
            return [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

        return compute

    fields = [("n_shingles", T.LongType()), ("content", T.BinaryType()), ("bits", T.BinaryType()), ("bands", T.ArrayType(T.LongType()))]
    return map_texts(docs.select("doc_id", "text"), make, fields, ["doc_id"])


class Sets:
    """Shingle sets of some documents, laid end to end."""

    def __init__(self, ids: list[int], texts: list[str], bits: list[bytes], words_each: int, hashes: dict):
        order = np.argsort(np.array(ids, np.int64))
        self.ids = np.array(ids, np.int64)[order]
        self.bits = np.frombuffer(b"".join(bits[i] for i in order), np.uint64).reshape(len(ids), -1)
        each = [shingle_set(texts[i], words_each, hashes) for i in order]
        self.sizes = np.array([len(s) for s in each])
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.values = np.concatenate(each)


def links_between(left: Sets, right: Sets, percent: int, classes: dict[int, int], same: bool) -> list[tuple[int, int]]:
    """Links that join classes: no pair is compared once its documents are joined.

    ``classes`` maps document ids to their class so far. Every pair of
    documents in different classes whose estimate is not far below the
    threshold is compared on the full sets.
    """
    threshold = percent / 100
    cut = threshold - 4.5 * sqrt(threshold * (1 - threshold) / MINIMA) - 0.01
    vocabulary, codes = np.unique(right.values, return_inverse=True)
    mark = np.zeros(len(vocabulary) + 1, np.int64)
    own = np.array([classes[i] for i in right.ids.tolist()])
    found = []
    for i, doc in enumerate(left.ids.tolist()):
        near = np.flatnonzero(similarity(left.bits[i], right.bits) >= cut)
        if same:
            near = near[near > i]
        near = near[own[near] != classes[doc]]
        if not len(near):
            continue
        values = left.values[left.ends[i] : left.ends[i + 1]]
        at = np.searchsorted(vocabulary, values)
        at[at == len(vocabulary)] = 0
        at = at[vocabulary[at] == values]
        mark[at] = 1
        shared = np.array([mark[codes[right.ends[j] : right.ends[j + 1]]].sum() for j in near])
        mark[at] = 0
        total = left.sizes[i] + right.sizes[near] - shared
        for j in near[100 * shared >= percent * total].tolist():
            a, b = classes[doc], int(own[j])
            if a != b:
                found.append((doc, int(right.ids[j])))
                keep, gone = min(a, b), max(a, b)
                for k in [k for k, c in classes.items() if c == gone]:
                    classes[k] = keep
                own[own == gone] = keep
    return found


LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _family_links(words_each: int, percent: int):
    """Links inside whole blocks; a group may hold several small families."""

    def compute(table: pa.Table) -> pa.Table:
        hashes, families = _WordHashes(), {}
        for row in zip(*(table.column(c).to_pylist() for c in ("family", "doc_id", "text", "bits"))):
            families.setdefault(row[0], []).append(row[1:])
        found = []
        for rows in families.values():
            sets = Sets(*map(list, zip(*rows)), words_each, hashes)
            found += links_between(sets, sets, percent, {i: i for i in sets.ids.tolist()}, True)
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in found], schema=LINK)

    return compute


def _block_links(words_each: int, percent: int):
    """Links between two blocks of one family, given the classes found inside each."""

    def compute(table: pa.Table) -> pa.Table:
        hashes, sides, classes = _WordHashes(), ([], []), {}
        for side, cls, *row in zip(*(table.column(c).to_pylist() for c in ("side", "class", "doc_id", "text", "bits"))):
            sides[side].append(row)
            classes[row[0]] = cls
        left, right = (Sets(*map(list, zip(*rows)), words_each, hashes) for rows in sides)
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in links_between(left, right, percent, classes, False)], schema=LINK)

    return compute


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; a component's id is its smallest ``doc_id``, whose document is
    the one kept. Texts without words link with nothing. Documents with equal
    sets are one node of the search, so exact copies cost no comparisons.
    Large families are split into blocks and compared block by block, each
    pair of blocks in a task of its own; documents that are joined already are
    not compared again. Rows that share an id count as one document; a row
    without an id joins a component but never leads one.
    """
    signed = stored(signatures(docs, words_each), "signatures")
    nodes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"), F.first("bands").alias("bands")
        ),
        "distinct-sets",
    )
    banded = nodes.select("doc_id", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    families = connected_components(banded.join(leads, "band").select("doc_id", "lead"), "doc_id", "lead")

    members = families.toDF("doc_id", "family").join(nodes.select("doc_id", "n_shingles", "bits"), "doc_id")
    sizes = families.join(nodes.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy(F.col("component").alias("family")).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.sum("n_shingles").alias("shingles"),
    )
    packs = max(1, int((sizes.agg(F.sum("shingles")).first()[0] or 0) // (BLOCK_SHINGLES // 4)))
    placed = stored(
        members.join(sizes.select("family", "blocks"), "family")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .join(docs.select("doc_id", "text"), "doc_id"),
        "families",
    )
    group = [F.when(F.col("blocks") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(packs))).alias("pack"), F.col("block")]
    inside = placed.select(*group, "family", "doc_id", "text", "bits").groupBy("pack", "block").applyInArrow(_family_links(words_each, percent), "a long, b long")
    links = stored(inside, "links")
    classes = connected_components(links)
    if not placed.where("blocks > 1").isEmpty():
        split = placed.where("blocks > 1").join(classes.toDF("doc_id", "class"), "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        paired = split.withColumn("other", other).where("other <> block").select(
            "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"), "class", "doc_id", "text", "bits",
        )
        across = paired.groupBy("family", "low", "high").applyInArrow(_block_links(words_each, percent), "a long, b long")
        classes = connected_components(links.union(stored(across, "links-between-blocks")))
    return _labelled(signed, nodes, classes)


def _labelled(signed: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Carry each node's component to all documents with the same set."""
    found = nodes.select("content", "doc_id").join(classes.toDF("doc_id", "component_id"), "doc_id", "left")
    found = stored(found.select("content", F.coalesce("component_id", "doc_id").alias("component_id")), "components")
    own = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "content").join(found, "content", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every component; rows without an id stay."""
    return without(docs, near_duplicates(docs, words_each, percent).where("not kept"))
