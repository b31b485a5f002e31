"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns they were given; the last returns pieces of packed token sequences. Null and empty texts have no
language and go in the first stage; an empty table gives an empty result. Only
the last stage changes the names of columns, and extra ones pass through the
others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, language_id, passage_chains, quality_rules, token_packing
from farebox.session import intermediate_files, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, in no language that the labels name, or between two of them."""
    model = language_id.train_language_model(docs)
    found = language_id.predict_language(model, F.col("text"), docs)
    return docs.filter(found["fits"] & (found["score"] >= 0.5))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a rule learned from the quality labels."""
    measured = stored(docs.select(F.struct(*docs.columns).alias("doc"), quality_rules.text_measures(F.col("text")).alias("m")), "measured")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("bad"))
    labelled = measured.select(F.col("doc.doc_id").alias("doc_id"), "m.*").join(labels, "doc_id")
    rules = quality_rules.learn_rules(labelled.filter(~quality_rules.base_failed()))
    return measured.select("doc", "m.*").filter(quality_rules.keeps(rules)).select("doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Of rows that share an id only the first by their values stays. Rows without
    an id are in no class and stay.
    """
    repeated = stored(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    order = Window.partitionBy("row.doc_id").orderBy("row")
    shared = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
    first = shared.withColumn("nth", F.row_number().over(order)).filter("nth = 1").select("row.*")
    single = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(first)

    classes = jaccard_join.join_similar(docs)
    dropped = classes.filter("doc_id <> class_id").select("doc_id")
    return single.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    passages = passage_chains.repeated_passages(docs)
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("start_word", "end_word")).alias("cut_spans"))
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(spans, F.col("doc.doc_id") == F.col("cut_id"), "left")
    text = passage_chains.without_words(F.col("doc.text"), F.col("cut_spans"))
    cut = joined.select("doc", "cut_spans", text.alias("left_over")).filter("cut_spans is null or trim(left_over) <> ''")
    changed = {"text": F.col("left_over"), "n_chars": F.length("left_over").cast("long")}
    return cut.select(*(
        F.when(F.col("cut_spans").isNotNull(), changed[c]).otherwise(F.col("doc")[c]).alias(c) if c in changed else F.col("doc")[c].alias(c)
        for c in docs.columns
    ))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return token_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each written before the next begins.

    The stages' results stay in the shared folder; what else they write there goes.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with intermediate_files(spark):
            docs = stored(stage(spark, docs, sf_dir), "stage", keep=True)
    return docs
