"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SYLLABLES = {"en": ["the", "ing", "and", "er", "sh", "wh", "ou", "ti"], "fr": ["eau", "é", "ou", "que", "ç", "ier", "aux", "le"]}
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    """A documents table from ``(doc_id, text)`` or longer rows."""
    full = [(*r, *["en", "web"][len(r) - 2 :], len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENT)


ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "12 34 !!"), (905, "x" * 30_000), (906, "word " * 8_000)]
