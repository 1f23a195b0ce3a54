"""The corpus operators applied to the tables of a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (
    collocations,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_words,
    sharding,
    spelling_variants,
)
from roadwatch.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    trees = language_id.train_context_trees(docs.where(~held_out()))
    found = language_id.identify_language(trees, F.col("text")).alias("found")
    return docs.select("doc_id", held_out().alias("held_out"), found).select(
        "doc_id", "held_out", "found.*"
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    verdict = quality_rules.quality_verdict(quality_rules.train_line_model(docs), F.col("text"))
    return docs.select("doc_id", verdict.alias("found")).select("doc_id", "found.*")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), digest=True)


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, with its fingerprint in hex."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences, one row per piece.

    The environment variable TOKENIZER_DIR names the folder of vocabularies.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality probability for every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = quality_classifier.fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        quality_classifier.quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling probability of every document in the target mix of sources,
    languages and topics, and whether the sample holds it."""
    mixed = mixing.mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.withColumn("doc_id", F.col("doc.doc_id")).select(
        "doc_id", *mixing.DIMENSIONS, "tokens", "probability", "sampled"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, numbered in each."""
    found = sharding.kd_tree_shards(read_table(spark, data_dir, "documents"), shards=8)
    return found.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def without_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word windows of earlier ones."""
    return repeated_words.remove_known_words(read_table(spark, data_dir, "documents")).drop("kept")


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings found elsewhere."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents")).drop("kept")


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every common word with its near words, its usual form and its root."""
    return spelling_variants.spelling_variants(read_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-joined phrases of each language, with the counts behind their scores."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
