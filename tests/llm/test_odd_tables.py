"""Map columns in the documents, and mixing targets that cannot all be met."""

import warnings

import pytest

from roadwatch.llm import language_id, mixing, quality_rules

SCHEMA = "doc_id long, text string, lang string, extra map<string, int>, `a``b.c` int"


def test_training_takes_tables_with_map_columns(spark):
    rows = [(i, text * 30, lang, {"x": i}, i) for i in range(20)
            for text, lang in (("the river runs. ", "en"), ("der fluss ist da. ", "de"))]
    docs = spark.createDataFrame(rows, SCHEMA)
    trees = language_id.train_context_trees(docs)
    found = docs.select("lang", language_id.identify_language(trees, docs.text).alias("found"))
    assert found.where("lang <> found.lang_pred").count() == 0
    model = quality_rules.train_line_model(docs)
    verdicts = docs.select(quality_rules.quality_verdict(model, docs.text).alias("v"))
    assert verdicts.where("v.n_words > 0 AND v.kept IS NOT NULL").count() == len(rows)


def test_mixing_says_when_targets_contradict_each_other(spark):
    cells = [("a", "en", "x", 100), ("b", "en", "x", 100), ("c", "de", "x", 100)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    mixing.shared_dir(spark)
    even = {"source": 0.0, "lang": {"en": 2.0, "de": 1.0}, "topic": 1.0}
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message="targets contradict")
        weights = {r.source: r.weight for r in mixing.rake(cells, even).collect()}
    assert weights == pytest.approx({"a": 100, "b": 100, "c": 100})
    with pytest.warns(UserWarning, match="'source': 0.1667, 'lang': 0.0"):
        mixing.rake(cells, even | {"lang": 0.0})
