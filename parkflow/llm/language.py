"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word forwards and backwards and gives every byte a
distribution over the languages; a document's distribution is the mean over
all its bytes. Separating white space carries no evidence and is not read.
A word's result does not depend on its neighbours, so each task keeps the
results of the words it has met.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.llm.corpus import balanced_sample, map_texts, texts_of

UNDETERMINED = "und"
PIECE = re.compile(r"\S{1,24}")
LETTER = regex.compile(r"\p{L}")
REMEMBERED_WORDS = 200_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """The network: two gated recurrent layers (one per direction) and a softmax per byte."""

    def __init__(self, labels: list[str], hidden: int = 12, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.hidden = hidden
        n = len(labels)
        self.weights = {}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_rec"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_out"] = rng.normal(0, 0.3, (hidden, n)).astype(np.float32)
        self.weights["bias"] = np.zeros(n, np.float32)

    def _run(self, side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step; codes is (steps, words) in reading order."""
        h_size = self.hidden
        w_in, w_rec = self.weights[f"{side}_in"], self.weights[f"{side}_rec"]
        h = np.zeros((codes.shape[1], h_size), np.float32)
        states = np.empty((*codes.shape, h_size), np.float32)
        for t, code in enumerate(codes):
            x, rec = w_in[code], h @ w_rec
            gates = _sigmoid(x[:, : 2 * h_size] + rec[:, : 2 * h_size])
            update, reset = gates[:, :h_size], gates[:, h_size:]
            new = np.tanh(x[:, 2 * h_size :] + reset * rec[:, 2 * h_size :])
            if trace is not None:
                trace.append((h, update, reset, new, rec[:, 2 * h_size :]))
            h = new + update * (h - new)
            states[t] = h
        return states

    def probabilities(self, codes: np.ndarray, traces: tuple | None = None) -> tuple:
        """Label distribution of every byte: (steps, words, labels), and both layers' states."""
        ahead = self._run("ahead", codes, traces and traces[0])
        back = self._run("back", codes[::-1], traces and traces[1])[::-1]
        w = self.weights
        logits = ahead @ w["ahead_out"] + back @ w["back_out"] + w["bias"]
        logits -= logits.max(axis=-1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=-1, keepdims=True)
        return logits, ahead, back

    def gradients(self, codes: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all bytes and its gradient by backpropagation through time."""
        traces = ([], [])
        p, ahead, back = self.probabilities(codes, _Traces(traces))
        words = np.arange(codes.shape[1])
        loss = float(-np.log(p[:, words, label] + 1e-9).mean())
        d = p.copy()
        d[:, words, label] -= 1
        d /= codes.size
        grads = {"bias": d.sum((0, 1))}
        for side, states, order, trace in (("ahead", ahead, codes, traces[0]), ("back", back[::-1], codes[::-1], traces[1])):
            d_side = d if side == "ahead" else d[::-1]
            grads[f"{side}_out"] = np.einsum("twh,twl->hl", states, d_side)
            grads |= self._backward(side, order, d_side @ self.weights[f"{side}_out"].T, trace)
        return loss, grads

    def _backward(self, side: str, codes: np.ndarray, d_states: np.ndarray, trace: list) -> dict:
        w_rec = self.weights[f"{side}_rec"]
        g_in, g_rec = np.zeros((256, w_rec.shape[1]), np.float32), np.zeros_like(w_rec)
        dh = np.zeros_like(d_states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, update, reset, new, rec_new = trace[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * rec_new * reset * (1 - reset)
            d_in = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_rec = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            one_hot = np.zeros((len(h), 256), np.float32)
            one_hot[np.arange(len(h)), codes[t]] = 1
            g_in += one_hot.T @ d_in
            g_rec += h.T @ d_rec
            dh = dh * update + d_rec @ w_rec.T
        return {f"{side}_in": g_in, f"{side}_rec": g_rec}

    def train(self, words: list[bytes], labels: np.ndarray, epochs: int = 4, batch: int = 512, rate: float = 0.01) -> None:
        """Fit by Adam on batches of words of one length."""
        rng = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        groups = list(_by_length(words))
        step = 0
        for epoch in range(epochs):
            parts = []
            for rows, codes in groups:
                order = rng.permutation(len(rows))
                parts += [(codes[:, o], labels[rows[o]]) for o in np.array_split(order, -(-len(order) // batch))]
            for i in rng.permutation(len(parts)):
                step += 1
                _, grads = self.gradients(*parts[i])
                pace = rate * (1 - 0.9 * epoch / epochs) * min(1.0, len(parts[i][1]) / batch + 0.1)
                for k, g in grads.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.weights[k] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word, its bytes' distributions summed, then its number of bytes."""
        out = np.empty((len(words), len(self.labels) + 1), np.float32)
        for rows, codes in _by_length(words):
            for at in range(0, len(rows), 4096):
                part = slice(at, at + 4096)
                out[rows[part], :-1] = self.probabilities(codes[:, part])[0].sum(axis=0)
            out[rows, -1] = len(codes)
        return out


class _Traces(tuple):
    """A pair of lists that counts as true even while both are empty."""

    def __bool__(self) -> bool:
        return True


def _by_length(words: list[bytes]):
    """Words grouped by length: (row numbers, codes as (steps, words))."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            codes = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
            yield rows, codes.reshape(len(rows), -1).T


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class DocumentTagger:
    """Pools a text's byte distributions, remembering words between batches."""

    def __init__(self, network: ByteTagger):
        self.network = network
        self.seen, self.sums = _Numbers(), np.empty((0, len(network.labels) + 1), np.float32)

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean distribution of each text; rows of zeros for texts without bytes."""
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen, self.sums = _Numbers(), self.sums[:0]
        number = self.seen.__getitem__
        ids = [np.fromiter(map(number, PIECE.findall(t.lower())), np.int64) for t in texts]
        new = [w.encode("utf-8", "replace") for w in list(self.seen)[len(self.sums) :]]
        if new:
            self.sums = np.concatenate([self.sums, self.network.word_sums(new)])
        total = np.stack([self.sums[i].sum(axis=0, dtype=np.float64) for i in ids])
        return total[:, :-1] / np.maximum(total[:, -1:], 1)


def fit_language_model(labelled: DataFrame, documents_per_language: int = 300, words_per_document: int = 30) -> ByteTagger | None:
    """Train on a bounded sample of ``doc_id, text, lang``.

    The sample holds about ``documents_per_language`` documents of each
    language and ``words_per_document`` words spread evenly over each whole
    text. Words without a letter teach nothing. None if no word is left.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))

    def make():
        def compute(batch: pa.RecordBatch) -> list:
            words = [PIECE.findall(t.lower()) or [""] for t in texts_of(batch)]
            spread = [{w[i * len(w) // words_per_document] for i in range(words_per_document)} for w in words]
            return [pa.array([sorted(s) for s in spread], pa.list_(pa.string()))]

        return compute

    chosen = balanced_sample(rows, "lang", "doc_id", documents_per_language)
    sample = map_texts(chosen, make, [("words", T.ArrayType(T.StringType()))], ["doc_id", "lang"]).collect()
    sample.sort(key=lambda r: (str(r["doc_id"]), r["lang"]))
    labels = sorted({r["lang"] for r in sample})
    pairs = [(w.encode("utf-8", "replace"), labels.index(r["lang"])) for r in sample for w in r["words"] if LETTER.search(w)]
    if not pairs:
        return None
    network = ByteTagger(labels)
    network.train([w for w, _ in pairs], np.array([y for _, y in pairs]))
    return network


def identify_language(docs: DataFrame, network: ByteTagger | None, carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the pooled probability of that language).

    A null or letterless text gets ``und`` and 0.0, as does every text when
    there is no model. Columns of these names in ``docs`` are replaced;
    ``carry`` limits the other columns returned.
    """
    fields = [("lang_pred", T.StringType()), ("score", T.DoubleType())]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]

    def make():
        tagger = network and DocumentTagger(network)

        def compute(batch: pa.RecordBatch) -> list:
            texts = texts_of(batch)
            if tagger is None:
                return [pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))]
            pooled = tagger.pool(texts)
            lettered = [LETTER.search(t) is not None for t in texts]
            best = pooled.argmax(axis=1)
            return [
                pa.array([network.labels[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]),
                pa.array(np.where(lettered, np.clip(pooled.max(axis=1), 0, 1), 0.0)),
            ]

        return compute

    needed = list(dict.fromkeys([*carry, "text"]))
    return map_texts(docs.select(*needed), make, fields, carry)
