"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking multiplies the
cells' token weights by turns until their sums over each dimension meet that
dimension's target shares; a cell's documents are then sampled with one
probability, proportional to its weight over its tokens and capped at 1, so that
the sample holds ``keep_tokens`` of all tokens.

Targets that contradict each other cannot all be met, for instance where each
source has one language only.  The last dimension then keeps its targets, the
others give way, and a warning states how far each of them is off.

Everything runs in built-in functions.  Sampling compares the probability with a
hash of the document, so it is repeatable, and repeated rows share their draw.
Nulls form a value of their own in each dimension, with a target like any other.
Tokens are estimated as one per four bytes, at least one.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir

DIMENSIONS = ("source", "lang", "topic")
#: A number tempers a dimension: target shares are proportional to token shares
#: raised to it, so 1 keeps them and 0 makes them equal.
TARGETS = {"source": 0.7, "lang": 0.7, "topic": 1.0}
KEEP_TOKENS = 0.7
TOLERANCE = 1e-3
MAX_SWEEPS = 40
#: Cells that are sent to every executor at most; more are joined by exchange.
BROADCAST_CELLS = 50_000


def text_form(text: Column) -> Column:
    """A stand-in topic for corpora without one: what kind of text it is."""
    text = text.cast("string")
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike("[0-9]{4}"), "records")
        .when(F.length(text) < 1000, "note")
        .otherwise("prose")
    )


def _target(dimension: str, target: float | Mapping[str, float]) -> Column:
    """A cell's target share in one dimension, before scaling."""
    if isinstance(target, Mapping):
        named = [F.when(F.col(dimension) == name, F.lit(float(x))) for name, x in target.items()]
        return F.coalesce(*named, F.lit(0.0))
    tokens = F.sum("tokens").over(Window.partitionBy(dimension))
    return F.pow(tokens, F.lit(float(target)))


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]]) -> DataFrame:
    """Add ``weight`` to cells of ``source, lang, topic, tokens``: tokens scaled
    to the target shares of every dimension at once."""
    shares = cells.select("*", *(_target(d, targets[d]).alias(f"{d}_target") for d in DIMENSIONS))
    scales = {}
    for d in DIMENSIONS:
        value = shares.groupBy(d).agg(F.first(f"{d}_target").alias("t"))
        scales[d] = value.agg(F.sum("t")).first()[0] or 1.0
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = shares.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(MAX_SWEEPS):
        error = F.lit(0.0)
        for d in DIMENSIONS:
            wanted = F.col(f"{d}_target") * F.lit(total / scales[d])
            now = F.sum("weight").over(Window.partitionBy(d))
            factor = F.when(now > 0, wanted / now).otherwise(0.0)
            fitted = fitted.withColumn(f"{d}_factor", factor)
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"{d}_factor"))
            error = F.greatest(error, F.abs(F.col(f"{d}_factor") - 1))
        fitted = fitted.checkpoint()
        if (fitted.where("weight > 0").agg(F.max(error)).first()[0] or 0) < TOLERANCE:
            break
    else:
        off = target_deviations(fitted.select("*", *(_wanted(d, total / scales[d]) for d in DIMENSIONS)))
        warnings.warn(f"targets contradict each other; largest deviation of a share: {off}", stacklevel=2)
    return fitted.select(*DIMENSIONS, "tokens", "weight")


def _wanted(dimension: str, scale: float) -> Column:
    return (F.col(f"{dimension}_target") * F.lit(scale)).alias(f"{dimension}_wanted")


def target_deviations(fitted: DataFrame) -> dict[str, float]:
    """Per dimension, the largest difference between a value's share of all weight
    and its target share, from cells with their ``weight`` and wanted weights."""
    found = {}
    for d in DIMENSIONS:
        values = fitted.groupBy(d).agg(F.sum("weight").alias("now"), F.first(f"{d}_wanted").alias("wanted"))
        sums = values.agg(F.sum("now"), F.sum("wanted")).first()
        shares = F.abs(F.col("now") / F.lit(sums[0]) - F.col("wanted") / F.lit(sums[1]))
        found[d] = round(values.agg(F.max(shares)).first()[0] or 0.0, 4)
    return found


def sampling_rates(cells: DataFrame, keep_tokens: float) -> DataFrame:
    """Add ``probability``: as proportional to the weight per token as a cap of
    1 allows, with ``keep_tokens`` of all tokens expected in the sample."""
    rate = F.col("weight") / F.col("tokens")
    wanted = keep_tokens * (cells.agg(F.sum("tokens")).first()[0] or 0)
    factor = 0.0
    while True:
        # Cells at the cap stay there; the others share out what is left.
        full = rate * F.lit(factor) >= 1
        whole, rest = cells.agg(
            F.sum(F.when(full, F.col("tokens")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        if not rest or (wanted - whole) / rest <= factor * (1 + 1e-9):
            break
        factor = (wanted - whole) / rest
    return cells.withColumn("probability", F.least(F.lit(1.0), rate * F.lit(factor)))


def mix_documents(
    docs: DataFrame,
    topic: Column | None = None,
    targets: Mapping[str, float | Mapping[str, float]] = TARGETS,
    keep_tokens: float = KEEP_TOKENS,
) -> DataFrame:
    """``doc, source, lang, topic, tokens, probability, sampled`` for every
    document; ``doc`` holds all its columns."""
    shared_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    unknown = F.lit("")
    marked = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("source").cast("string"), unknown).alias("source"),
        F.coalesce(F.col("lang").cast("string"), unknown).alias("lang"),
        F.coalesce(text_form(text) if topic is None else topic, unknown).alias("topic"),
        F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).alias("estimate"),
        F.xxhash64("doc_id", text).alias("draw"),
    ).withColumn("tokens", F.greatest("estimate", F.lit(1)))
    cells = marked.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    rates = sampling_rates(rake(cells, targets), keep_tokens).select(*DIMENSIONS, "probability")
    if cells.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    place = F.pmod("draw", F.lit(1 << 40)) / F.lit(float(1 << 40))
    return marked.join(rates, list(DIMENSIONS)).select(
        "doc", *DIMENSIONS, "tokens", "probability", (place < F.col("probability")).alias("sampled")
    )
