"""Prepare a document corpus for training: five stages, each written before the next one reads it.

`run(spark, sf_dir)` applies the stages to the documents table of a folder. Every stage takes
(spark, docs, sf_dir), works on all documents that the one before has kept, and returns a table
with the columns of documents; the last one returns the encoded texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import decontamination, language_id, ngram_join, pii, sentencepiece_lattice
from faregate.llm.storage import stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told with confidence. No column is replaced."""
    model = language_id.fit_language_model(docs, ~language_id.held_out())
    rows = docs.select("text", F.struct("*").alias("row"))
    return language_id.identify_language(rows, model).where("not lang_rejected").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies.

    Near copies have at least 80 % of their five-word sequences in common.
    Rows that share an id count as one document. Documents without an id stay, since nothing could
    name the copy to drop.
    """
    first = ngram_join.similarity_classes(docs, n=5, percent=80).where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table, with or without an id.

    Texts decide, not ids: of different texts that share an id, only those with an item go.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    found = decontamination.find_contained_items(texts, items, key="text_key").select("text_key").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring n_chars up to date; other columns stay."""
    done = pii.with_surrogates(docs, pii.surrogate_key(spark), count="_n_entities")
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    table = sentencepiece_lattice.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_lattice.encode_texts(docs, table).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir` and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
