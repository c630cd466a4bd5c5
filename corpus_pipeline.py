"""Prepare a document corpus for training: each stage's result is written and read by the next.

Languages are identified and texts without one removed; of similar documents one is kept; personal
data get surrogates; sources are mixed to target weights; texts become vocabulary ids.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.llm import languages, pieces, private_data, queries, similar_documents
from tablemirror.llm.scratch import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; texts in no language (null or without letters) go."""
    found = languages.identify_languages(docs, queries.language_model(docs), docs.columns).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.select([F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similar_documents.similar_documents(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; ``n_chars`` follows the new text."""
    new = private_data.replace_private_data(docs, queries.surrogate_key(spark))
    return new.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that forms, languages and sources meet their weights."""
    mixed = queries.mixed_documents(docs).where("epochs > 0")
    return mixed.withColumn("epochs", F.explode(F.sequence(F.lit(1), "epochs"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text, as doc_id and piece_ids."""
    return pieces.encode_pieces(docs, Path(queries.tokenizer_file("piece_bpe_32k.model")).read_bytes())


STAGES = [
    ("identify language", identify_language),
    ("drop similar documents", drop_similar),
    ("replace private data", replace_private_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
