"""Corpus preparation in stages, from raw documents to token ids.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with the columns of ``documents``; the last returns their token ids.
``run`` applies the stages in order and stores the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import (
    language_ppm,
    latent_decontamination,
    near_duplicates,
    piece_tokenizer,
    queries,
    secret_tagger,
)
from ratelens.llm.texts import staged, temporary_tables
from ratelens.session import run_folder

#: A document goes if no language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.5


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter (null texts included) or without a likely language.

    Each row is judged by itself, whatever its id.
    """
    return language_ppm.with_likely_language(docs, language_ppm.fit(docs), LEAST_LANGUAGE_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of repeated rows.

    Documents without words are no copies. Several texts with one id stay together:
    they go only if each of them is a copy of a document that stays. Rows without an
    id all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    ids = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    # Only ids that need attention are joined, so the texts are shuffled once at most.
    special = staged(ids.where("doc_id is not null and (not kept or rows > 1)"), "copies")
    ordinary = docs.join(special, "doc_id", "left_anti")
    repeated = docs.join(special.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return ordinary.unionByName(repeated)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each row judged by itself."""
    return latent_decontamination.without_leaks(docs, queries.read(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    redacted = secret_tagger.redact(docs, secret_tagger.fit(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_tokenizer.encode_documents(docs, queries.piece_vocabulary())


STAGES = [
    ("language identification", with_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("secret removal", without_secrets),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what a stage wrote for its own use is deleted when it is done."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{run_folder(spark, 'corpus')}/{name.replace(' ', '_')}.parquet"
        with temporary_tables():
            result = stage(spark, docs, tables_dir)
            result.write.option("compression", "zstd").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
