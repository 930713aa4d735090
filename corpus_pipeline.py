"""From raw documents to training records, in five stages.

Each stage takes ``(spark, docs, table_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``, and the source mix adds the order
in which they are to be read. ``run`` writes each stage's result as Parquet and
reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.corpus import documents, stored
from parkflow.llm.decontamination import without_benchmark
from parkflow.llm.duplicates import without_near_duplicates
from parkflow.llm.encoding import count_tokens
from parkflow.llm.jobs import sequence_digests
from parkflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from parkflow.llm.mixing import mix_sources
from parkflow.llm.records import read_sequences, write_records
from parkflow.session import run_folder
from parkflow.sources.tables import read_table

READING_ORDER = ["mix_position", "mix_pass"]
# The workers have run other stages before, so their word memory is kept small.
REMEMBERED_WORDS = 500_000


def known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tell the language of unlabelled documents; texts without a letter go.

    If no document is labelled there is nothing to learn from, and languages stay unknown.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, read_table(spark, table_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice each, to even out the mix."""
    counted = stored(count_tokens(docs, ["doc_id", "source"], remembered_words=REMEMBERED_WORDS), "token-counts")
    return mix_sources(docs, counts=counted).select(*docs.columns, *READING_ORDER)


def encoded(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Write the token records in reading order; a document that is read twice has two."""
    folder = run_folder(spark, "training-records")
    write_records(docs, folder, order=[*READING_ORDER, "doc_id"], remembered_words=REMEMBERED_WORDS)
    return sequence_digests(read_sequences(spark, folder))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("source mix", mixed),
    ("token records", encoded),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, table_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
