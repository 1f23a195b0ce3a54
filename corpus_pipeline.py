"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns they were given.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from roadwatch.sources.storage import new_work_dir
from roadwatch.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not listed; those without an id all stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    model = quality_rules.train_line_model(docs)
    return docs.where(quality_rules.quality_verdict(model, F.col("text"))["kept"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    Rows repeated under one id share their group's outcome, so what is left of
    them is reduced to one as well; the exchange by id serves both steps.
    """
    copies = exact_dedup.exact_duplicates(docs).where("NOT kept")
    return _without(docs, copies).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = near_dedup.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the documents to the target mix of sources, languages and topics."""
    return mixing.mix_documents(docs).where("sampled").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        target = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
