"""A quality score from document statistics.

Random Fourier features of about twenty text statistics approximate a Gaussian
kernel; ridge regression on them is fitted from normal equations summed over
partitions, and isotonic regression on rows kept back turns its output into a
probability.  The model is fitted on a bounded sample of labelled documents and
scores every document from its text alone.

Null and empty texts are scored like any other, from all-zero statistics.
Without any labelled row every score is 0.5.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir

SAMPLE_ROWS = 12_000
FOURIER_FEATURES = 256
RIDGE = 1e-2
#: Partitions over which the normal equations are summed.
PARTS = 8

# Rows: which bytes count towards each share.
_GROUPS = np.zeros((256, 9))
for _column, _bytes in enumerate(
    [
        b"abcdefghijklmnopqrstuvwxyz",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b" ",
        b"\n",
        b".,;:'\"?",
        b"!",
        b"|<>{}[]=_\\",
        b"#*$%&@~^",
    ]
):
    _GROUPS[list(_bytes), _column] = 1


def statistics(text: str | None) -> list[float]:
    """The document statistics that the classifier sees."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 17
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts / len(data)
    seen = shares[shares > 0]
    lines = data.split(b"\n")
    distinct = len(set(words)) / len(words)
    again = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return [
        *np.sqrt(shares @ _GROUPS),
        float(-(seen * np.log2(seen)).sum()),
        np.log1p(len(words)),
        np.log1p(len(data) / len(words)),
        distinct,
        distinct * np.log1p(len(words)),
        again,
        np.log1p(len(words) / len(lines)),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random projection, ridge weights and calibration points."""

    mean: np.ndarray
    scale: np.ndarray
    project: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos((x - self.mean) / self.scale @ self.project + self.phase)
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.features(x) @ self.weights, self.raw, self.calibrated)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    fourier_features: int = FOURIER_FEATURES,
) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels(doc_id, label)`` marks 0 or 1.

    A hash of the ids chooses about ``sample_rows`` labels, so the table sent to
    the scan of the texts is small; rows with a null label are left out.
    """
    shared_dir(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("double")).where("label IS NOT NULL")
    share = sample_rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select(
            measure("text").alias("x"),
            "label",
            (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("spare"),
        )
        .repartition(PARTS)
        .checkpoint()
    )
    width = len(statistics(None))
    spread = [
        value
        for at in range(width)
        for value in (F.avg(F.col("x")[at]), F.stddev_pop(F.col("x")[at]))
    ]
    found = np.array([value or 0.0 for value in rows.agg(*spread).first()]).reshape(-1, 2)
    random = np.random.default_rng(7)
    # Divided by the root of the width, distances between documents are about 1.
    model = QualityModel(
        mean=found[:, 0],
        scale=np.maximum(found[:, 1], 1e-3),
        project=random.normal(size=(width, fourier_features)) / np.sqrt(width),
        phase=random.uniform(0, 2 * np.pi, fourier_features),
        weights=np.zeros(fourier_features + 1),
        raw=np.array([0.0]),
        calibrated=np.array([0.5]),
    )

    def sums(batches):
        size = fourier_features + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                f = model.features(np.stack(batch["x"]))
                total += f.T @ np.column_stack([f, batch["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.where("NOT spare").select("x", "label").mapInPandas(sums, "total binary").collect()
    total = sum(np.frombuffer(part.total).reshape(-1, fourier_features + 2) for part in parts)
    if not total[-1, -2]:
        return model
    ridge = RIDGE * total[-1, -2] * np.eye(fourier_features + 1)
    ridge[-1, -1] = 0
    model = QualityModel(**{**vars(model), "weights": np.linalg.solve(total[:, :-1] + ridge, total[:, -1])})
    return calibrate(model, rows)


def calibrate(model: QualityModel, rows: DataFrame) -> QualityModel:
    """Isotonic calibration on the sample rows that the ridge fit left out."""

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(x)) @ model.weights)

    spare = rows.where("spare").select("label", raw("x").alias("features"))
    if spare.isEmpty():
        return model
    fitted = IsotonicRegression().fit(spare)
    return QualityModel(
        **{
            **vars(model),
            "raw": fitted.boundaries.toArray(),
            "calibrated": np.clip(fitted.predictions.toArray(), 0, 1),
        }
    )


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text has label 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(text) for text in texts]).reshape(len(texts), -1)
        return pd.Series(shared.value.score(x) if len(texts) else [], dtype="float64")

    return score(text.cast("string"))
