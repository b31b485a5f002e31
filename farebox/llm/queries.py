"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    jaccard_join,
    language_id,
    passage_chains,
    quality_rules,
    threshold_search,
    token_counts,
    token_packing,
    unigram_pieces,
    vector_graph,
)
from farebox.session import stored


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the setting ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in packed sequences of 2048, with a checksum of each piece."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = token_packing.pack_documents(documents, _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and judge it by rules learned from the quality labels."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    measured = stored(documents.select("doc_id", quality_rules.text_measures(F.col("text")).alias("m")).select("doc_id", "m.*"), "measures")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality_rules.learn_rules(measured.join(labels, "doc_id").filter(~quality_rules.base_failed()))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.base_failed().alias("base_failed"),
        quality_rules.keeps(rules).alias("kept"), quality_rules.rejected_by(rules).alias("rule"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best partners by inner product for every 20th vector."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    vectors = embeddings.select("vec_id", threshold_search.quantized(F.col("embedding")).alias("vector"))
    return threshold_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predict_language(model, F.col("text"), documents).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def link_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class and number of near copies of every document: five-word runs, similarity 0.8."""
    return jaccard_join.join_similar(spark.read.parquet(f"{tables}/documents.parquet"))


def find_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of at least 50 words that an earlier document holds too."""
    return passage_chains.repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def encode_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into pieces and decode it again: pieces, their checksum, and whether the text came back."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    codec = unigram_pieces.PieceCodec(spark, _tokenizer("piece_bpe_32k.model"), unigram_pieces.zipf_score)
    encoded = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("ids", codec.encode(F.col("text")))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        (codec.decode(F.col("ids")) == F.col("text")).alias("round_trip"),
    )


def nearest_embeddings_by_graph(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th one, by inner product."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_graph.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
