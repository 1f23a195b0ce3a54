"""The stages of the corpus pipeline, and models on documents they have not seen."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm import quality_classifier, queries

RNG = random.Random(11)
STAGES = dict(corpus_pipeline.STAGES)
# The columns after source clash with names the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, doc struct<doc_id: int>, tokens map<string, int>"


def prose(words):
    return " ".join("".join(RNG.choices("abcdeo", k=RNG.randint(2, 7))) for _ in range(words)) + "."


def table(spark, texts):
    rows = [(doc_id, text, None, f"s{at % 2}", "k", (1,), {"a": 1}) for at, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_and_empty_tables(spark, scratch, name):
    page = "\n".join(prose(15) for _ in range(8))
    texts = [(1, page), (1, page), (2, page), (3, None), (4, ""), (None, page), (None, None), (5, "x " * 30_000)]
    docs = table(spark, texts)
    for given in (docs, docs.limit(0)):
        found = STAGES[name](spark, given, scratch)
        found.write.parquet(os.path.join(scratch, str(given is docs)))
        if name != "packing":
            assert found.schema.simpleString() == docs.schema.simpleString()
    assert spark.read.parquet(os.path.join(scratch, "False")).isEmpty()


def test_copies_go_and_their_first_document_stays(spark, scratch):
    texts = [prose(2500) for _ in range(40)]
    same = table(spark, [*enumerate(texts), *((100 + at, text.replace(" ", "\n")) for at, text in enumerate(texts))])
    kept = {row.doc_id for row in corpus_pipeline.drop_exact_copies(spark, same, scratch).collect()}
    assert kept == set(range(40))
    near = table(spark, [*enumerate(texts), *((100 + at, f"{text} end") for at, text in enumerate(texts))])
    kept = {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, near, scratch).collect()}
    assert kept >= set(range(40)) and len(kept) <= 44


def test_language_and_quality_of_documents_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = queries.language_identification(spark, folder).where("held_out AND lang_pred <> 'und'")
    right = found.join(docs, "doc_id").where("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97

    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality IS NOT NULL")
    scores = queries.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    scores = scores.select("quality", "score").toPandas()
    good, bad = (scores["score"][scores["quality"] == label].to_numpy() for label in (1, 0))
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert ranked > 0.95


def test_quality_weights_solve_the_ridge_problem(spark):
    texts = [(at, prose(60) if at % 2 else "$$ " * RNG.randint(5, 60) + prose(5)) for at in range(200)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_classifier.fit_quality_model(docs, labels, fourier_features=20)
    # The fit leaves out a quarter of the rows, for calibration.
    spare = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    fitted = [row.doc_id for row in docs.where(~spare).select("doc_id").collect()]
    x = model.features(np.array([quality_classifier.statistics(texts[at][1]) for at in fitted]))
    penalty = np.sqrt(quality_classifier.RIDGE * len(x)) * np.eye(21)[:20]
    label = np.concatenate([np.array(fitted) % 2, np.zeros(20)])
    want = np.linalg.lstsq(np.concatenate([x, penalty]), label, rcond=None)[0]
    assert model.weights == pytest.approx(want, abs=1e-6)
