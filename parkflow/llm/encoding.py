"""Token ids of whole texts from a public tokenizer file, word by word.

The tokenizer drops white space and never joins two words, so a text's ids are
the ids of its words in turn. Each task encodes a word once and keeps its ids.
Added tokens such as an end-of-text mark are found in the text as it stands, also
inside a word, and are words of their own.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parkflow.llm.corpus import map_texts, texts_of

WORD = re.compile(r"[^ \t-\r]+")
# Put before an added token; half a surrogate pair, which no text holds.
ADDED = "\ud800"
REMEMBERED_WORDS, LONGEST_REMEMBERED = 1_300_000, 40


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts as little-endian ids of ``width`` bytes."""

    def __init__(self, definition: str, remembered_words: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered_words = Tokenizer.from_str(definition), remembered_words
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Added tokens are taken out of the texts first; what looks like one after lower-casing is text.
        self.tokenizer.encode_special_tokens = True
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        self.known: dict[str, bytes] = {ADDED + t: np.array([i], f"<u{self.width}").tobytes() for t, i in self.added.items()}

    def _words(self, text: str) -> list[str]:
        for token in self.added:
            if token in text:
                return WORD.findall(self.added_pattern.sub(f" {ADDED}\\g<0> ", text))
        return WORD.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes.

        The first words met stay known for good, which keeps the frequent ones;
        once the memory is full, other words are encoded for this call only.
        """
        words = [self._words(t) for t in texts]
        coded = self._encode_new([w for w in set().union(*words) if w not in self.known])
        if len(self.known) < self.remembered_words:
            self.known.update((w, c) for w, c in coded.items() if len(w) <= LONGEST_REMEMBERED)
        out = []
        for w in words:
            try:
                out.append(b"".join(map(self.known.__getitem__, w)))
            except KeyError:
                out.append(b"".join([self.known[x] if x in self.known else coded[x] for x in w]))
        return out

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of unknown words, from those of their plain forms.

        A full stop or comma after a letter or digit is a token of its own, and
        the tokenizer lower-cases, so many words differ from a known one in
        nothing else.
        """
        stems = {}
        for w in words:
            stem = w[:-1] if w[-1] in ".," and w[-2:-1].lower().isalnum() else w
            stems[w] = stem.lower() if stem.isascii() else stem
        new = [s for s in set(stems.values()) if s not in self.known]
        coded = self._encode_apart([s for s in new if not s.isalpha()] + [".", ","]) | self._encode_joined([s for s in new if s.isalpha()])
        tails = {"": b"", ".": coded["."], ",": coded[","]}
        for w, stem in stems.items():
            if w not in coded:
                coded[w] = (coded[stem] if stem in coded else self.known[stem]) + tails[w[len(stem) :]]
        return coded

    def _encode_apart(self, words: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, f"<u{self.width}").tobytes() for w, e in zip(words, found)}

    def _encode_joined(self, words: list[str]) -> dict[str, bytes]:
        """Words of letters only, encoded many at a time with commas between them."""
        comma = self.tokenizer.encode(",", add_special_tokens=False).ids
        groups = [words[i : i + 500] for i in range(0, len(words), 500)]
        if len(comma) != 1:
            return self._encode_apart(words)
        out = {}
        for group, e in zip(groups, self.tokenizer.encode_batch_fast([" , ".join([*g, ""]) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, f"<u{self.width}")
            data, ends = ids.tobytes(), (np.flatnonzero(ids == comma[0]) * self.width).tolist()
            for word, start, end in zip(group, [0, *[x + self.width for x in ends]], ends):
                out[word] = data[start:end]
        return out


_ENCODERS: dict[tuple[int, int], WordEncoder] = {}


def worker_encoder(definition: str, remembered_words: int = REMEMBERED_WORDS) -> WordEncoder:
    """This process's encoder for a tokenizer, shared by the tasks that it runs in turn."""
    key = hash(definition), remembered_words
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition, remembered_words)
    return _ENCODERS[key]


def shared_definition(spark: SparkSession, tokenizer_path: str | None):
    """The tokenizer file, read once by the driver and sent to the executors."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def count_tokens(docs: DataFrame, carry: list[str], tokenizer_path: str | None = None, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """``carry`` and ``n_tokens`` of every text; null and empty texts have none.

    ``remembered_words`` trades memory (about 200 MB a million) for speed.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    def make():
        encoder = worker_encoder(definition.value, remembered_words)
        return lambda batch: [pa.array([len(ids) // encoder.width for ids in encoder.encode(texts_of(batch))], pa.int64())]

    return map_texts(docs.select(*dict.fromkeys([*carry, "text"])), make, [("n_tokens", T.LongType())], carry)
