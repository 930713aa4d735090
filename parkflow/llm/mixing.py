"""Mixing sources by temperature, within a repetition limit and a token budget.

Source shares are raised to a common exponent: 1 keeps the corpus as it is, 0
makes all sources equal. The exponent is found by bisection, either as the
largest that reaches a wanted entropy or as the smallest that repeats no
source too often. The weights are then realised in passes over each source.
Its documents lie in hashed blocks; a pass takes the blocks in a fresh random
order, and the last pass stops where the source's budget is used up.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
NO_SOURCE = "\x00"


def tempered(tokens: dict[str, float], exponent: float) -> dict[str, float]:
    """Normalised weights of shares raised to ``exponent``."""
    total = sum(tokens.values())
    logs = {s: exponent * log(n / total) for s, n in tokens.items()}
    top = max(logs.values())
    scaled = {s: exp(v - top) for s, v in logs.items()}
    return {s: v / sum(scaled.values()) for s, v in scaled.items()}


def passes_of(tokens: dict[str, float], weights: dict[str, float], budget: float | None) -> dict[str, float]:
    """How often each source is read; without a budget, the least-read source once."""
    if budget is None:
        budget = max(n / weights[s] for s, n in tokens.items())
    return {s: weights[s] * budget / n for s, n in tokens.items()}


def _bisect(fits: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that fits, if larger ones fit too."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def choose_weights(tokens: dict[str, float], budget: float | None = None, most_passes: float | None = 2.0, entropy: float | None = None) -> dict[str, float]:
    """Weights for the sources' token counts.

    With ``entropy`` (in nats), the mildest change that reaches it, or equal
    weights if none does; otherwise the most even weights that read no source
    more than ``most_passes`` times.
    """
    if entropy is not None:
        def spread(exponent: float) -> float:
            return -sum(w * log(w) for w in tempered(tokens, exponent).values() if w > 0)

        return tempered(tokens, 1 - _bisect(lambda x: spread(1 - x) >= entropy) if spread(0.0) >= entropy else 0.0)
    limit = most_passes * (1 + 1e-9)
    return tempered(tokens, _bisect(lambda x: max(passes_of(tokens, tempered(tokens, x), budget).values()) <= limit))


def permuted_blocks(blocks: dict[str, list[tuple[int, int]]], passes: dict[str, float], seed: int) -> list[tuple]:
    """``(source, block, pass, start, room, total)`` for every visit to a block.

    ``start`` is where the visit begins in the source's stream of ``total``
    tokens. ``room`` is null except in the block where the budget ends: there
    it is the number of tokens left.
    """
    rows = []
    for source, sizes in blocks.items():
        budget = round(passes[source] * sum(n for _, n in sizes))
        start, turn = 0, 0
        while start < budget:
            order = sorted(sizes)
            random.Random(f"{seed}/{source}/{turn}").shuffle(order)
            for block, n in order:
                if start >= budget:
                    break
                rows.append((source, block, turn, start, None if start + n <= budget else budget - start, budget))
                start += n
            turn += 1
    return rows


def mix_sources(
    docs: DataFrame, size: Column | None = None, budget: float | None = None,
    most_passes: float | None = 2.0, entropy: float | None = None, seed: int = 17, counts: DataFrame | None = None,
) -> DataFrame:
    """``docs`` as they should be read: a row for each reading of a document.

    Adds ``mix_pass`` (from 0) and ``mix_position`` (0 to 1), by which the rows
    are to be sorted; at any point of that order the sources stand in their
    target proportions. ``size`` gives a document's tokens (default: a quarter
    of its characters, at least 1), or ``counts`` holds them as ``doc_id, source,
    n_tokens``: then everything is decided on that narrow table, and no text is
    shuffled but for those of each source's last block. Without a ``budget`` the
    mix is the smallest in which every document is read, so none is lost. A null
    source is a source of its own. Rows that share an id are read together. The
    numbers of sources and blocks, not of documents, bound what the driver plans
    with. Other columns stay as they are, whatever their names.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_pass", "mix_position")
    if counts is None:
        counts = docs.select("doc_id", "source", (F.ceil(F.length("text") / 4) if size is None else size).alias("n_tokens"))
    source, draw = F.coalesce("source", F.lit(NO_SOURCE)).alias("src"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    sized = counts.select("doc_id", source, draw, F.greatest(F.lit(1), F.coalesce("n_tokens", F.lit(1))).cast("long").alias("size"))
    tokens = {r[0]: r[1] for r in sized.groupBy("src").agg(F.sum("size")).collect()}
    if not tokens:
        return docs.withColumns({"mix_pass": F.lit(0), "mix_position": F.lit(0.0)})
    total = sum(tokens.values())
    shares = F.broadcast(spark.createDataFrame([(s, max(1, BLOCKS * n // total)) for s, n in tokens.items()], "src string, blocks long"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(shares, "src").withColumn("block", F.pmod("draw", "blocks").cast("int")).drop("blocks")

    blocks: dict[str, list] = {}
    for r in in_blocks(sized).groupBy("src", "block").agg(F.sum("size").alias("n")).collect():
        blocks.setdefault(r["src"], []).append((r["block"], r["n"]))
    passes = passes_of(tokens, choose_weights(tokens, budget, most_passes, entropy), budget)
    visits = spark.createDataFrame(permuted_blocks(blocks, passes, seed), "src string, block int, mix_pass int, start long, room long, total long")
    held = spark.createDataFrame([(s, b, n) for s, x in blocks.items() for b, n in x], "src string, block int, held long")
    # At most BLOCKS blocks and one more per source, times the passes.
    visits = F.broadcast(visits.join(held, ["src", "block"]))
    within = F.pmod(F.xxhash64("draw", "mix_pass"), F.lit(1 << 30)) / (1 << 30)
    position = F.least(F.lit(1.0), (F.col("start") + within * F.least("held", F.coalesce("room", "held"))) / F.col("total"))

    def readings(rows: DataFrame) -> DataFrame:
        return in_blocks(rows).join(visits, ["src", "block"]).withColumn("mix_position", position)

    order = Window.partitionBy("src", "block", "mix_pass").orderBy("mix_position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = readings(sized).where("room is not null").withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0))).where("before < room")
    last = last.select(F.col("doc_id").alias("last_id"), F.col("mix_pass").alias("last_pass"))
    read = readings(docs.select("doc_id", source, draw, F.struct(*docs.columns).alias("row")))
    partly = read.where("room is not null").join(last, F.col("doc_id").eqNullSafe(F.col("last_id")) & (F.col("mix_pass") == F.col("last_pass")), "left_semi")
    return read.where("room is null").unionByName(partly).select("row.*", "mix_pass", "mix_position")
