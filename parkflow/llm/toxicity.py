"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: its author wrote a
plain word, then swapped letters for look-alikes, stretched letters or spaced
them out. Each such token becomes a lattice of plain readings, and a Viterbi
search under a character model of the whole corpus picks the likeliest. The
restored text is then scored with the words and word beginnings that mark
toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import balanced_sample, map_texts, texts_of

# Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SWAP_COST, COLLAPSE_COST, KEEP_SIGN_COST, BREAK_COST = 1.0, 0.5, 6.0, 2.0

SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+€])(?:[ ._*\-](?:[^\W_]|[@$!|+€])){2,}(?![^\W_])")
STRETCHED = re.compile(r"[^\W_]*([^\W\d_])\1\1[^\s]*")
# After a quote, bracket or hyphen, a letter must follow in the same run of letters,
# digits and signs: so each part of a token is searched once.
SWAPPED = re.compile(
    r"(?:(?<![^\s])[^\W\d_]*[0134578@$!|+€9](?=[^\s]*[^\W\d_])"
    r"|(?<![^\W_])(?<![@$!|+€])[^\W\d_]*[0134578@$!|+€9](?=(?:[^\W_]|[@$!|+€])*[^\W\d_]))[^\s]*"
)
TRIPLE, SIGN = re.compile(r"([^\W\d_])\1\1"), re.compile(r"[0134578@$!|+€9]")
WORD = re.compile(r"[^\W\d_]+")
RUNS = re.compile(r"(.)\1*", re.S)
GAP = " ._*-"
LONGEST_REMEMBERED = 40

# Character classes of the model: 0 is anything but a letter, then a-z, the
# accented Latin-1 letters, and one class for every other letter.
CLASSES = 61


def _class_table() -> np.ndarray:
    table = np.zeros(0x10000, np.uint8)
    for code in range(0x80, 0x10000):
        if chr(code).isalpha():
            table[code] = 60
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[0xDF:0x100] = np.arange(27, 60)
    table[0xF7] = 0
    return table


CLASS_OF = _class_table()


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return CLASS_OF[np.minimum(codes, 0xFFFF)].astype(np.int32)


def character_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all character triples of the lower-cased corpus.

    Every task adds up its own texts; the sums form a table whose size is
    fixed by the alphabet, not by the corpus.
    """
    size = CLASSES**3

    def triples(texts: list[str]) -> np.ndarray:
        c = _classes(f" {' '.join(texts)} ")
        return np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, length = np.zeros(size, np.int64), [], 0
        for batch in batches:
            for text in texts_of(batch):
                waiting.append(text.lower())
                length += len(text)
                if length > 1_000_000:
                    total += triples(waiting)
                    waiting, length = [], 0
        total += triples(waiting)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["triple", "n"])

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rows = docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, np.float64)
    for r in rows:
        counts[r["triple"]] = r["n"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Finds disguised tokens and replaces each by its likeliest plain reading."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.01
        backed = pairs / pairs.sum(axis=1, keepdims=True)
        self.cost = -np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)
        self.known: dict[str, str] = {}

    def lattice(self, token: str) -> list[list[tuple[str, float]]]:
        """The readings of each part of a token, with what the channel charges for them."""
        spaced = len(token) > 2 and token[1] in GAP
        steps = []
        for run in RUNS.finditer(token):
            char, n = run[1], len(run[0])
            if spaced and char in GAP:
                steps.append([("", 0.0), (" ", BREAK_COST)])
                continue
            readings = [(c, SWAP_COST) for c in LOOKALIKES.get(char, "")] + [(char, KEEP_SIGN_COST if char in LOOKALIKES else 0.0)]
            if n > 1:
                readings = [(c * k, cost + COLLAPSE_COST * (n > k)) for c, cost in readings for k in (1, 2)]
            steps.append(readings)
        return steps

    def decode(self, token: str) -> str:
        """Viterbi search; a state is the last two characters read."""
        best: dict = {(0, 0): (0.0, None)}
        for readings in [*self.lattice(token), [(" ", 0.0)]]:
            ahead: dict = {}
            for (a, b), (cost, before) in best.items():
                for string, charge in readings:
                    x, y, total = a, b, cost + charge
                    for c in string:
                        code = int(CLASS_OF[min(ord(c), 0xFFFF)])
                        total += float(self.cost[x, y, code])
                        x, y = y, code
                    if (x, y) not in ahead or total < ahead[x, y][0]:
                        ahead[x, y] = (total, (before, string))
            best = ahead
        read, link = [], min(best.values(), key=lambda state: state[0])[1]
        while link:
            link, string = link
            read.append(string)
        return "".join(reversed(read)).strip()

    def _plain(self, found: re.Match) -> str:
        token = found[0]
        if token in self.known:
            return self.known[token]
        body = token.rstrip("!|+.,;:?*%&#$\"')")
        plain = self.decode(body) if body else token
        if len(token) <= LONGEST_REMEMBERED:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[token] = plain
        return plain

    def restore(self, text: str) -> str:
        """Lower-cased text with every disguised token spelt out."""
        text = SPACED.sub(self._plain, text.lower())
        if TRIPLE.search(text):
            text = STRETCHED.sub(self._plain, text)
        return SWAPPED.sub(self._plain, text) if SIGN.search(text) else text


def _marks(word: str) -> tuple:
    """What a word can be recognised by: itself and its first letters."""
    return (f"{word} ", word[:4], word[:5], word[:6]) if len(word) > 3 else (f"{word} ",)


class ToxicityModel:
    """Marks of toxic documents with their precision, and the share of toxic texts without one."""

    def __init__(self, restorer: Restorer, marks: dict[str, float], floor: float):
        self.restorer, self.marks, self.floor = restorer, marks, floor
        self.known: dict[str, float] = {}

    def word_precision(self, word: str) -> float:
        p = self.known.get(word)
        if p is None:
            if len(self.known) > 300_000:
                self.known.clear()
            p = self.known[word] = max(self.marks.get(m, 0.0) for m in _marks(word))
        return p

    def score(self, text: str) -> float:
        clean = 1.0 - self.floor
        for word in set(WORD.findall(self.restorer.restore(text))):
            clean *= 1.0 - self.word_precision(word)
        return min(1.0, max(0.0, 1.0 - clean))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 4000, longest_example: int = 20_000) -> ToxicityModel:
    """Learn the character model from all ``docs`` and the marks from labelled ones.

    ``labels`` holds ``doc_id, toxic``; about ``per_label`` texts of
    each label, none over ``longest_example`` characters, are read as
    examples. Near copies among them count once: of texts whose smallest
    hashed word pair agrees, one is kept. A mark is accepted only if chance
    would hardly give any of the candidates so many toxic examples, and a word
    beginning only if no single word accounts for most of them.
    """
    restorer = Restorer(character_counts(docs))
    chosen = balanced_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1)), "toxic", "doc_id", per_label)
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest_example)
    sample = texts.join(F.broadcast(chosen), "doc_id").collect()
    sample.sort(key=lambda r: str(r["doc_id"]))
    found, totals, seen = (Counter(), Counter()), [0, 0], set()
    for row in sample:
        words = WORD.findall(restorer.restore(row["text"]))
        if not words:
            continue
        family = (row["toxic"], min(crc32(f"{a} {b}".encode()) for a, b in zip(words, [*words[1:], ""])))
        if family not in seen:
            seen.add(family)
            totals[row["toxic"]] += 1
            found[row["toxic"]].update({m for w in set(words) for m in _marks(w)})
    if not totals[1]:
        return ToxicityModel(restorer, {}, 0.0)
    share = totals[1] / sum(totals)
    needed = log(len(found[0]) + len(found[1]) + 1) + 3
    single: Counter = Counter()
    for mark, k in found[1].items():
        if mark[-1] == " ":
            for start in _marks(mark[:-1])[1:]:
                single[start] = max(single[start], k)
    marks = {}
    for mark, k in found[1].items():
        if single[mark] > 0.6 * k:
            continue
        n = k + found[0][mark]
        p = k / n
        surprise = n * (p * log(p / share) + ((1 - p) * log((1 - p) / (1 - share)) if p < 1 else 0)) if share < 1 else 0
        if p > max(0.9, share) and surprise > needed:
            marks[mark] = k / (n + 0.5)
    return ToxicityModel(restorer, marks, 0.02)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, carry: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without any mark. Columns of
    these names in ``docs`` are replaced.
    """
    fields = [("score", T.DoubleType()), ("predicted", T.IntegerType())]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("score", "predicted")]

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            scores = np.array([model.score(t) for t in texts_of(batch)])
            return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

        return compute

    return map_texts(docs.select(*dict.fromkeys([*carry, "text"])), make, fields, carry)
