"""The text operators applied to whole tables, with their production settings.

Each function takes (spark, folder of <table>.parquet datasets).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import (
    fill_in_middle,
    hard_negatives,
    language_ppm,
    latent_decontamination,
    license_notices,
    main_text,
    near_duplicates,
    near_vectors,
    piece_tokenizer,
    quality_rules,
    repeated_strings,
    secret_tagger,
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def key_share(modulus: int) -> F.Column:
    """crc32 of the document's key, as text, modulo a number: a stable split into folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices per document."""
    scanned = license_notices.scan_notices(read(spark, tables_dir, "documents"))
    return scanned.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "starts", "ends",
    )


def piece_vocabulary(path: str | None = None) -> piece_tokenizer.PieceVocabulary:
    """The vocabulary file at a path, or the one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokenizer.PieceVocabulary.from_file(path)


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids per document, and whether they decode to exactly its text."""
    return piece_tokenizer.encode_documents(read(spark, tables_dir, "documents"), piece_vocabulary())


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed patterns, a digest of their spans, and all spans."""
    documents = read(spark, tables_dir, "documents")
    found = secret_tagger.find_secrets(documents, secret_tagger.fit(documents))
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long")
    span = lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"])
    spans = F.arrays_zip("kinds", "starts", "ends")
    fixed = F.filter(spans, lambda s: s["kinds"] != "field")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(fixed, span), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, span), ",").alias("spans"),
    )


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read(spark, tables_dir, "documents")
    trees = language_ppm.fit(documents.where(key_share(4) != 2))
    predicted = language_ppm.predict(documents, trees)
    return predicted.select("doc_id", (key_share(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and repetition counts per document, and whether it reads like prose of its language."""
    return quality_rules.judge(read(spark, tables_dir, "documents"))


def near_duplicates_by_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    found = latent_decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("item", "item_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables_dir, "pages")
    row = F.struct("page_id", "url").alias("page")
    texts = main_text.extract_main_text(pages.select(row, "html"), main_text.fit_weights(pages), key_column="page")
    return texts.select("page.page_id", "page.url", "text", "n_chars")


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings that occurred before."""
    cut = repeated_strings.without_repeats(read(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    texts = fill_in_middle.rearrange_documents(read(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return texts.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    The label of every seventh vector is moved to the next of ten, which stands for
    labelling errors that the mining has to live with.
    """
    vectors = read(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other vectors each embedding nearly equals, and the group that it belongs to."""
    return near_vectors.near_vector_groups(read(spark, tables_dir, "embeddings"))
