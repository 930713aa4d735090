"""Benchmark questions in a corpus, found even when their values were changed.

Texts are rewritten as templates in which numbers, units and names are typed
placeholders. Windows of a few template words are hashed and joined with the
benchmark's. A question whose numbers or names were swapped still has the same
template; it counts as the same question only if each original value was
replaced by one new value throughout. Windows copied word for word always count.
Whether the first word of a sentence is a name cannot be seen, so windows that
hold one are also looked up as if it were. Questions shorter than a window are
looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.corpus import stored, without

WINDOW = 8
BROADCAST_WINDOWS = 200_000
UNITS = (
    "km|cm|mm|kg|mg|g|m|l|ml|lb|lbs|oz|ft|inches|inch|feet|miles|mile|metres|meters|litres|liters|grams|kilometers|kilometres"
    "|seconds|minutes|hours|days|weeks|months|years|percent|dollars|euros|pounds|cents|degrees"
)
# Marks put before names, before units and before capitalised words that open a
# sentence; numbers are known by their first characters.
NAME, UNIT, OPENER = "\x01", "\x02", "\x03"
VALUE = r"^(?:[\x01\x02]|[$€£+-]?\d)"


def _words(text: Column) -> Column:
    """Lower-case words without punctuation; names, units and openers marked.

    A name is a capitalised word inside a sentence, a unit a word from the
    list after a number.
    """
    marked = F.regexp_replace(text, r"(\p{Lu})(?<=[^\s.!?:;|\"] .)(?=\p{Ll})", NAME + "$1")
    marked = F.regexp_replace(marked, r"(\p{Lu})(?<![^\s\"“«(\[*|].)(?=\p{Ll})", OPENER + "$1")
    plain = F.regexp_replace(marked, r"[.,]+(?!\d)|[;:!?\"()\[\]{}“”«»…*]+", "")
    words = F.split(F.lower(F.regexp_replace(plain, r"(\d\s)(?=(?:" + UNITS + r")(?!\S))", "$1" + UNIT)), r"\s+")
    return F.array_remove(words, "")


def _unmarked(word: Column) -> Column:
    return F.when(word < " ", F.substring(word, 2, 1 << 30)).otherwise(word)


def _template_hash(word: Column, literal: Column) -> Column:
    """The word's own hash, or that of its type if it is a name, a unit or a number."""
    kind = F.when(word.startswith(NAME), F.lit(1)).when(word.startswith(UNIT), F.lit(2)).when(word.rlike(VALUE), F.lit(3))
    typed = (word < ":") | word.startswith("£") | word.startswith("€")
    return F.when(typed & kind.isNotNull(), F.xxhash64(kind)).otherwise(literal)


def _hashed(texts: DataFrame, key: str) -> DataFrame:
    """``key, word, literal, digest, opened``: each text's words and three hashes of each.

    ``digest`` hashes the template, ``opened`` the template with openers as names.
    """
    lists = texts.select(key, _words(F.col("text")).alias("word"))
    lists = lists.select(key, "word", F.transform("word", lambda w: F.xxhash64(_unmarked(w))).alias("literal"))
    lists = lists.select(key, "word", "literal", F.zip_with("word", "literal", _template_hash).alias("digest"))
    as_name = F.zip_with("word", "digest", lambda w, h: F.when(w.startswith(OPENER), F.xxhash64(F.lit(1))).otherwise(h))
    return lists.select("*", as_name.alias("opened"))


def template_windows(texts: DataFrame, key: str) -> DataFrame:
    """``key, at, digest, opener, literal, word`` for every window of a text's template.

    ``literal`` is the hash of the window's words and ``word`` the first of
    them, with its mark. A window with an opener has a second row, with
    ``opener`` set, in which it counts as a name. Windows are hashed by joining
    hashes of neighbouring halves. Texts shorter than a window have none.
    """
    lists, hashes = _hashed(texts, key), ("literal", "digest", "opened")
    width = 1
    while width < WINDOW:
        lists = lists.select(key, "word", *(_joined(h, width).alias(h) for h in hashes))
        width *= 2
    rows = lists.select(key, F.posexplode(F.arrays_zip(*hashes, "word")).alias("at", "window")).select(key, "at", "window.*").where("digest is not null")
    plain = F.struct("digest", F.lit(False).alias("opener"))
    named = F.struct(F.col("opened").alias("digest"), F.lit(True).alias("opener"))
    each = F.explode(F.when(F.col("digest") == F.col("opened"), F.array(plain)).otherwise(F.array(plain, named)))
    return rows.select(key, "at", "literal", "word", each.alias("as")).select(key, "at", "as.*", "literal", "word")


def _joined(hashes: str, width: int) -> Column:
    """Hashes of windows twice as wide; null where the text ends too early."""
    ahead = F.slice(hashes, width + 1, F.greatest(F.size(hashes) - width, F.lit(0)))
    return F.zip_with(hashes, ahead, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _phrases(lists: DataFrame, key: str, width: int) -> DataFrame:
    """``key, digest, words`` for every run of ``width`` words, under each of its different hashes."""
    starts = F.sequence(F.lit(1), F.size("word") - width + 1)

    def phrase(at: Column) -> Column:
        digests = F.array_distinct(F.array(*(F.xxhash64(F.lit(width), F.slice(h, at, width)) for h in ("literal", "digest", "opened"))))
        return F.struct(digests.alias("digests"), F.slice("word", at, width).alias("words"))

    rows = lists.where(F.size("word") >= width).select(key, F.explode(F.transform(starts, phrase)).alias("phrase"))
    return rows.select(key, F.explode("phrase.digests").alias("digest"), F.transform("phrase.words", _unmarked).alias("words"))


def _short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Hits of items shorter than a window, or None if there is no such item.

    All words are compared: each must have one new word throughout. At least
    half must have stayed, since a template of hardly more than names and
    numbers says nothing.
    """
    short = _hashed(benchmark, "item_id").where(F.size("word").between(1, WINDOW - 1))
    widths = sorted(r[0] for r in short.select(F.size("word")).distinct().collect())
    if not widths:
        return None
    lists, found = _hashed(docs, "doc_id"), None
    for width in widths:
        items = _phrases(short.where(F.size("word") == width), "item_id", width).withColumnRenamed("words", "item_words")
        hits = _phrases(lists, "doc_id", width).join(items, "digest")
        swaps = hits.select("doc_id", "item_id", F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("old"), b.alias("new"))).alias("swaps"))
        stayed = F.size(F.filter("swaps", lambda s: s["old"] == s["new"]))
        fits = swaps.where((F.size(F.array_distinct("swaps")) == F.size(F.array_distinct("swaps.old"))) & (2 * stayed >= width))
        fits = fits.select("doc_id", "item_id", (stayed < width).alias("changed"))
        found = fits if found is None else found.unionByName(fits)
    whole = found.groupBy("doc_id", "item_id").agg(F.max("changed").alias("changed"))
    return whole.select("doc_id", "item_id", F.lit(1).alias("windows"), F.lit(1.0).alias("share"), "changed")


def contaminated(docs: DataFrame, benchmark: DataFrame, least_windows: int = 6) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id, item_id, windows, share, changed``: the item's windows
    found in the document, their share of all its windows, and whether any
    value differs. Needed are ``least_windows`` windows, or all of a shorter
    item. Windows with changed values count if each old value has one new value
    within the alignment of document and item, so two variants of a question in
    one document do not disturb each other. Only values that start a window are
    compared, so not those in an item's last words. An item shorter than a
    window is one window of its own length. Null texts contain nothing.
    """
    docs, benchmark = docs.where("doc_id is not null"), benchmark.where("item_id is not null")
    is_value = F.col("word").rlike(VALUE) | (F.col("opener") & F.col("word").startswith(OPENER))
    value = F.when(is_value, _unmarked(F.col("word"))).alias("item_value")
    windows = template_windows(benchmark, "item_id")
    items = stored(windows.select("item_id", F.col("at").alias("item_at"), "digest", F.col("opener").alias("item_opener"), F.col("word").startswith(OPENER).alias("item_opens"), F.col("literal").alias("item_literal"), value), "benchmark-windows")
    n = items.count()
    found = template_windows(docs, "doc_id").join(F.broadcast(items) if n <= BROADCAST_WINDOWS else items, "digest")
    pair = ["doc_id", "item_id"]
    swap = F.when(F.col("item_value").isNotNull(), F.struct("item_value", _unmarked(F.col("word")).alias("value")))
    same = F.col("literal") == F.col("item_literal")
    named = F.col("opener") | F.col("item_opener")
    aligned = found.groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"), F.collect_set(F.when(~named, F.col("item_at"))).alias("unnamed"),
        F.collect_set(F.when(same, F.col("item_at"))).alias("copied"),
        F.collect_set(swap).alias("swaps"), F.collect_set(F.when(~F.col("item_opens"), swap)).alias("values"), F.max(~same).alias("changed"),
    )

    def consistent(swaps: str) -> Column:
        return F.size(swaps) == F.size(F.array_distinct(f"{swaps}.item_value"))

    # Openers that are no names may change freely; then only windows that match without them as names count.
    places = F.when(consistent("swaps"), F.col("places")).when(consistent("values"), F.array_union("unnamed", "copied")).otherwise(F.col("copied"))
    counted = aligned.withColumn("places", places).where(F.size("places") > 0)
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("all"))
    hits = counted.groupBy(*pair).agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("windows"), F.max("changed").alias("changed"))
    long = hits.join(sizes, "item_id").where(F.col("windows") >= F.least(F.lit(least_windows), "all")).select(
        *pair, "windows", (F.col("windows") / F.col("all")).alias("share"), "changed"
    )
    short = _short_items(docs, benchmark)
    return long if short is None else long.unionByName(short)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return without(docs, contaminated(docs, benchmark))
