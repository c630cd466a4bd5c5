"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.llm import dataset_manifest, hard_negatives, languages, mixing, nearest_vectors, pieces, private_data, repeated_bytes, similar_documents, similar_paragraphs, similar_vectors, token_files, toxicity
from tablemirror.session import new_run_folder


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as a compressed token file, read it back and return, per
    document, where its ids start, how many they are and their checksum."""
    path = new_run_folder(spark, "token-files")
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer, path)
    segments = token_files.read_segments(spark, path)
    digests = token_files.decode_documents(segments).select(
        "part", "seq", "segment_offset", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return token_files.with_starts(digests, segments).select("doc_id", "start", "n_tokens", "ids_crc32")


#: Whole labelled texts per language from which the language model learns.
TEXTS_PER_LANGUAGE = 120


def language_model(docs: DataFrame) -> languages.Model:
    """Fit on a bounded sample of labelled documents outside the held-out fifth."""
    return languages.fit(languages.labelled_sample(docs, ~held_out(), TEXTS_PER_LANGUAGE))


def held_out() -> Column:
    """Documents kept from training, a fifth by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, with its score and whether the document was held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = languages.identify_languages(docs, language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def piece_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids, and the checksum of the text decoded from them."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    encoded = pieces.encode_pieces(read_table(spark, sf_dir, "documents"), model)
    return pieces.decode_pieces(encoded, model).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates, from the session; a set default keeps test runs repeatable."""
    return spark.conf.get("spark.tablemirror.surrogateKey", "for tests only")


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return private_data.replace_private_data(read_table(spark, sf_dir, "documents"), surrogate_key(spark))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 90 percent of shared three-word shingles."""
    return similar_documents.similar_documents(read_table(spark, sf_dir, "documents"), size=3, percent=90)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors: links at a cosine of 0.95 or more and the groups they form."""
    return similar_vectors.similar_vectors(read_table(spark, sf_dir, "embeddings"), threshold=0.95)


#: Target weights of text forms and languages; sources within them count alike.
FORM_WEIGHTS = {"note": 1, "article": 4, "long": 3}
LANGUAGE_WEIGHTS = {"en": 4, "de": 2, "fr": 2, "es": 2}
BUDGET_SHARE = 0.9


def mixed_documents(docs: DataFrame) -> DataFrame:
    """How often each document is used when forms of text, languages and sources are balanced."""
    length = F.length("text")
    form = F.when(length < 1000, "note").when(length < 10_000, "article").when(length.isNotNull(), "long")
    levels = [mixing.Level("form", form, FORM_WEIGHTS), mixing.Level("lang", F.col("lang"), LANGUAGE_WEIGHTS), mixing.Level("source", F.col("source"))]
    words = length - F.length(F.translate("text", " \n\t", "")) + 1
    return mixing.mix_sources(docs, levels, words, BUDGET_SHARE)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the number of epochs that the target mix gives them."""
    return mixed_documents(read_table(spark, sf_dir, "documents")).drop("text")


def unrepeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, sf_dir, "documents")).drop("kept")


def unrepeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the parts that nearly repeat an earlier one."""
    return similar_paragraphs.remove_similar_paragraphs(read_table(spark, sf_dir, "documents"))


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against a Merkle manifest of the table, with texts lower-cased in a third
    of the documents: the tampered ones, and only those, fail."""
    docs = read_table(spark, sf_dir, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    seen = F.when(tampered, F.translate("text", upper, lower)).otherwise(F.col("text"))

    def leaf(text: Column) -> Column:
        return dataset_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(seen).alias("seen"))
    proved = dataset_manifest.prove(leaves, "leaf", "lang", "doc_id")
    found = dataset_manifest.folded(F.col("seen"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", dataset_manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        found.alias("folded_root"), (found == F.col("root")).alias("verified"),
    )


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Every seventh vector counts under the next label, so
    that classes also hold vectors unlike the rest."""
    next_label = (F.col("label") + 1) % 10
    label = F.when(F.col("vec_id") % 7 == 0, next_label).otherwise(F.col("label"))
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))


#: Whole labelled texts per class from which the toxicity model learns.
TEXTS_PER_TOXICITY = 2000


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learnt from labels outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, TEXTS_PER_TOXICITY))
    scored = toxicity.score_texts(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
