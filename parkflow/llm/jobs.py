"""Corpus jobs over a folder of Parquet tables: ``job(spark, table_dir) -> DataFrame``.

The tables are ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and
``embeddings`` (``vec_id, embedding``). Jobs that learn leave out a fixed part
of the documents, flagged ``held_out``, on which they can be judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.clustering import cluster_vectors
from parkflow.llm.corpus import documents, key_remainder, stored
from parkflow.llm.decontamination import contaminated
from parkflow.llm.duplicates import near_duplicates
from parkflow.llm.encoding import count_tokens
from parkflow.llm.language import fit_language_model, identify_language
from parkflow.llm.mixing import mix_sources
from parkflow.llm.neighbours import nearest_vectors
from parkflow.llm.packing import pack, token_pieces
from parkflow.llm.passages import repeated_passages
from parkflow.llm.quality import classify_quality
from parkflow.llm.records import read_sequences, write_records
from parkflow.llm.toxicity import fit_toxicity_model, score_toxicity
from parkflow.session import run_folder
from parkflow.sources.tables import read_table


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = documents(spark, table_dir)
    held_out = key_remainder("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every long passage that an earlier document holds too."""
    return repeated_passages(documents(spark, table_dir)).select("doc_id", "start", "size", "first_doc")


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs = documents(spark, table_dir)
    held_out = key_remainder("doc_id", 3) == 1
    model = fit_toxicity_model(docs, read_table(spark, table_dir, "labels").where(~held_out))
    return score_toxicity(docs, model, carry=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with that item."""
    return contaminated(documents(spark, table_dir), read_table(spark, table_dir, "benchmark"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    held_out = key_remainder("doc_id", 5) == 0
    labels = read_table(spark, table_dir, "labels").where(~held_out)
    return classify_quality(documents(spark, table_dir), labels, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reading plan that evens out the sources without repeating any more than twice."""
    counted = stored(count_tokens(documents(spark, table_dir), ["doc_id", "source"]), "token-counts")
    mixed = mix_sources(counted, counts=counted)
    return mixed.select("doc_id", "source", "mix_pass", "mix_position")


def encoded_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold."""
    folder = run_folder(spark, "token-records")
    write_records(documents(spark, table_dir), folder)
    return sequence_digests(read_sequences(spark, folder))


def sequence_digests(sequences: DataFrame) -> DataFrame:
    """Position, length and checksum of every token sequence."""
    return sequences.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate class of every document by shingles of four words."""
    return near_duplicates(documents(spark, table_dir), words_each=4)


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each document's tokens stand in as few training sequences of 4096 as can be."""
    return pack(token_pieces(documents(spark, table_dir)))


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, in whole numbers."""
    return cluster_vectors(read_table(spark, table_dir, "embeddings"))
