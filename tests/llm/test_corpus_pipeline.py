"""The stages of the corpus pipeline over rows with null, empty and repeated ones. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline as pipeline
import pytest

from ratelens.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
ENGLISH = "the people of this town went to the market and they were happy to see that it was open for the day"
GERMAN = "die Leute aus der Stadt gingen auf den Markt und sie waren froh dass er an diesem Tag offen war"
ITEM = "which river flows through the old capital of the northern province before it reaches the salt lake answer the grey heron river"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(f"{ENGLISH if i % 2 else GERMAN} number {i} " + " ".join(f"w{i}x{j}" for j in range(30)), "en" if i % 2 else "de") for i in range(40)]
    rows = [(i, text, lang, "s", len(text)) for i, (text, lang) in enumerate(texts)]
    odd = [None, "", "12 34 !!", texts[5][0], texts[5][0] + " end", ENGLISH + " " + ITEM, ENGLISH + ' token = "q8Zk2LmP0aXv93"']
    rows += [(100 + i, text, None, None, None) for i, text in enumerate(odd)]
    rows += [rows[7], (8, ITEM + " in " + GERMAN, "de", "s", 1), (None, texts[9][0], "en", "s", 1), (9, "", "en", "s", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return sorted((r.doc_id is None, r.doc_id) for r in frame.select("doc_id").collect())


def test_each_stage_drops_what_it_should_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = [(False, i) for i in range(40)]
    known = pipeline.with_known_language(spark, docs, folder)
    assert ids(known) == sorted([*everything, (False, 7), (False, 8), *((False, i) for i in (103, 104, 105, 106)), (True, None)])
    assert known.dtypes == docs.dtypes
    # 103 and 104 copy 5; of the repeated row 7 one stays; the row without an id stays.
    unique = pipeline.without_near_duplicates(spark, docs, folder)
    assert ids(unique) == sorted([*everything, (False, 8), (False, 9), *((False, i) for i in (100, 101, 102, 105, 106)), (True, None)])
    assert unique.dtypes == docs.dtypes
    # Of the two texts with id 8 only the one with the item goes.
    clean = pipeline.without_benchmark_leaks(spark, docs, folder)
    assert Counter(ids(docs)) - Counter(ids(clean)) == Counter([(False, 8), (False, 105)])
    assert clean.where("doc_id = 8").count() == 1 and clean.dtypes == docs.dtypes
    redacted = pipeline.without_secrets(spark, docs, folder)
    assert ids(redacted) == ids(docs) and redacted.where("text like '%q8Zk2LmP0aXv93%'").count() == 0


def test_the_whole_pipeline_leaves_only_its_results(spark, folder):
    before = set(os.listdir(checkpoint_root(spark)))
    pieces = pipeline.run(spark, folder)
    assert pieces.where("not restored").count() == 0 and pieces.count() == 42
    new = [name for name in os.listdir(checkpoint_root(spark)) if name not in before]
    left = [files for name in new for _, _, files in os.walk(f"{checkpoint_root(spark)}/{name}") if files]
    assert len(left) == len(pipeline.STAGES)


def test_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
