"""Quality rules: count-based limits, then line labels from a linear-chain CRF.

Each line of a document is labelled content or boilerplate by Viterbi decoding
of a conditional random field over line features; a document is kept when
content lines hold at least ``min_content`` of its word characters.  The field
is trained on a bounded sample of documents whose lines carry weak tags: a line
made of symbols, capitals, separators or one repeated word counts as
boilerplate, and so does a short one without a sentence end, or one that many
different documents have.  The chain then smooths single odd lines inside running prose.

Null and empty texts have no words, fail the word limit and are not kept.
Repeated rows get the same verdict each, as a verdict depends on the text only.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.hot_keys import row_hash

SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT = 0.5
TRAINING_DOCS = 600
#: A line in so many different texts is boilerplate; so is one of fewer words
#: than ``FRAGMENT_WORDS`` that does not end a sentence.
RECURRING_TEXTS = 20
FRAGMENT_WORDS = 6
#: Words in a row whose variety is measured; over more, prose repeats itself too.
VARIETY_WORDS = 100

VERDICT_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, base_failed boolean, kept boolean"
)

# Byte classes counted per line; one row of the table per class.
_CLASSES = np.zeros((4, 256), np.uint8)
_CLASSES[0, [ord(c) for c in SYMBOLS + "{}[]=_\\^~!"]] = 1
_CLASSES[1, ord("A") : ord("Z") + 1] = 1
_CLASSES[2, ord("0") : ord("9") + 1] = 1
_CLASSES[3, ord("a") : ord("z") + 1] = 1


@dataclass(frozen=True)
class LineModel:
    """Log-linear weights: ``emit`` is features x 2 labels, ``move`` is the
    2 x 2 transition table.  Label 1 is content."""

    emit: np.ndarray
    move: np.ndarray


def _distinct_words(words: list[bytes]) -> int:
    return sum(len(set(words[at : at + VARIETY_WORDS])) for at in range(0, len(words), VARIETY_WORDS))


def line_digests(data: bytes) -> list[bytes]:
    """A digest of each line that has a word, whatever its white space."""
    lines = [words for line in data.split(b"\n") if (words := line.split())]
    return [hashlib.blake2b(b" ".join(words), digest_size=8).digest() for words in lines]


def line_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and its number of word bytes."""
    lines = [words for line in data.split(b"\n") if (words := line.split())]
    joined = [b" ".join(words) for words in lines]
    sizes = np.fromiter(map(len, joined), np.int64, len(joined))
    if not len(sizes):
        return np.zeros((0, 8)), sizes
    codes = np.frombuffer(b"".join(joined), np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    symbols, upper, digits, lower = (
        np.add.reduceat(table[codes], starts, dtype=np.int64) / sizes for table in _CLASSES
    )
    n_words = np.fromiter(map(len, lines), np.int64, len(lines))
    # Symbols are counted per word, the other classes per byte.
    symbols *= sizes / n_words
    distinct = np.fromiter(map(_distinct_words, lines), np.int64, len(lines)) / n_words
    features = np.stack(
        [
            np.ones(len(sizes)),
            np.minimum(symbols * 2, 2),
            np.minimum(upper / (upper + lower + 0.01) * 2, 2),
            np.minimum(digits * 4, 2),
            1 - np.minimum(distinct * 1.5, 1),
            n_words < 4,
            np.minimum(np.log1p(n_words) / 4, 2),
            [line[-1:] in b".!?:\"'" for line in joined],
        ],
        axis=1,
    )
    return features, sizes - n_words + 1


def weak_tags(features: np.ndarray, recurring: np.ndarray) -> np.ndarray:
    """1 for lines that look like prose, 0 for symbol, capital or repeat lines,
    fragments and lines that recur in many documents."""
    _, symbols, upper, digits, repeats, _, length, ended = features.T
    fragment = (length < np.log1p(FRAGMENT_WORDS - 0.5) / 4) & (ended == 0)
    plain = (symbols < 0.5) & (upper < 1.2) & (digits < 1.2) & (repeats < 0.5)
    return (plain & ~fragment & ~recurring).astype(np.int64)


def fit_line_model(documents: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, rate: float = 1.0) -> LineModel:
    """Maximum conditional likelihood by gradient ascent over documents, each
    given as its lines' features and tags.

    Forward and backward passes run over all sequences at once, padded to the
    longest one.  Without any sequence the weights follow the tagging rule.
    """
    emit, move = np.zeros((8, 2)), np.zeros((2, 2))
    if not documents:
        emit[:, 0], emit[0, 1] = [0, 2, 1, 1, 2, 0, 0, 0], 1.4
        return LineModel(emit, move)
    longest = max(len(features) for features, _ in documents)
    x = np.zeros((len(documents), longest, 8))
    tags = np.zeros((len(documents), longest), np.int64)
    real = np.zeros((len(documents), longest), bool)
    for row, (features, given) in enumerate(documents):
        x[row, : len(features)], real[row, : len(features)] = features, True
        tags[row, : len(features)] = given
    onehot = np.eye(2)[tags] * real[..., None]
    pairs = real[:, 1:, None, None]
    wanted_move = np.einsum("nti,ntj->ij", onehot[:, :-1], onehot[:, 1:])
    total = real.sum()
    for _ in range(steps):
        score = x @ emit
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(*np.moveaxis(forward[:, t - 1, :, None] + move, 1, 0)) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = (score[:, t + 1] + backward[:, t + 1])[:, None, :] + move
            step = np.logaddexp(ahead[..., 0], ahead[..., 1])
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        norm = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        single = np.exp(forward + backward - norm) * real[..., None]
        double = np.exp(
            forward[:, :-1, :, None] + move + (score + backward)[:, 1:, None, :] - norm[..., None]
        )
        emit += rate * (np.einsum("ntf,ntl->fl", x, onehot - single) / total - 1e-3 * emit)
        move += rate * ((wanted_move - (double * pairs).sum((0, 1))) / total - 1e-3 * move)
    return LineModel(emit, move)


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The most probable label sequence; ties go to content."""
    score = (features @ model.emit).tolist()
    (stay0, to1), (to0, stay1) = model.move.tolist()
    best0, best1 = score[0]
    back = []
    for emit0, emit1 in score[1:]:
        from0, from1 = best0 + stay0 > best1 + to0, best0 + to1 > best1 + stay1
        back.append((0 if from0 else 1, 0 if from1 else 1))
        best0, best1 = (
            (best0 + stay0 if from0 else best1 + to0) + emit0,
            (best0 + to1 if from1 else best1 + stay1) + emit1,
        )
    label = 0 if best0 > best1 else 1
    labels = [label]
    for choice in reversed(back):
        label = choice[label]
        labels.append(label)
    return np.array(labels[::-1])


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words), bool)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            covered[at : at + 3] = covered[before : before + 3] = True
    return int(covered.sum())


def judge(model: LineModel, text: str | None, min_content: float) -> tuple:
    """The values of ``VERDICT_DDL`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    content = 0.0
    if words:
        features, sizes = line_features(data)
        content = float((viterbi(model, features) * sizes).sum() / sizes.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, WHITESPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        content,
        failed,
        not failed and content >= min_content,
    )


def recurring_lines(docs: DataFrame, wanted: set[bytes]) -> set[bytes]:
    """Those of the wanted lines, given as digests, that many texts have; all
    documents are counted, equal texts once."""

    def find(batches):
        for batch in batches:
            found = set()
            for text in batch["text"].dropna():
                data = text.encode()
                lines = wanted.intersection(line_digests(data))
                if lines:
                    digest = hashlib.blake2b(data, digest_size=8).digest()
                    found.update((line, digest) for line in lines)
            yield pd.DataFrame(list(found), columns=["line", "owner"])

    texts = docs.select(F.col("text").cast("string"))
    owners = texts.mapInPandas(find, "line binary, owner binary").distinct()
    many = owners.groupBy("line").count().where(F.col("count") >= RECURRING_TEXTS)
    return {bytes(row.line) for row in many.collect()}


def train_line_model(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> LineModel:
    """Fit the field on about ``max_docs`` documents, chosen by a hash of the
    row, so the same table always gives the same model."""
    share = max_docs / max(docs.count(), 1)
    chosen = docs.where(
        F.pmod(row_hash(docs), F.lit(1_000_003)) < F.lit(share * 1_000_003)
    ).select(F.col("text").cast("string"))

    def features(batches):
        for batch in batches:
            for text in batch["text"].dropna():
                # A sequence longer than this is trained on in several pieces.
                found, lines = line_features(text.encode())[0], line_digests(text.encode())
                if not len(found):
                    continue
                places = range(0, len(found), 64)
                yield pd.DataFrame(
                    {
                        "x": [found[at : at + 64].ravel() for at in places],
                        "lines": [lines[at : at + 64] for at in places],
                    }
                )

    found = chosen.mapInPandas(features, "x array<double>, lines array<binary>")
    rows = sorted(found.orderBy(F.xxhash64("x"), "x", "lines").limit(4 * max_docs).collect())
    recurring = recurring_lines(docs, {bytes(line) for row in rows for line in row.lines})
    documents = []
    for row in rows:
        x = np.array(row.x).reshape(-1, 8)
        documents.append((x, weak_tags(x, np.array([bytes(line) in recurring for line in row.lines]))))
    return fit_line_model(documents)


def quality_verdict(model: LineModel, text: Column, min_content: float = MIN_CONTENT) -> Column:
    """A struct column with the counts and the verdict on each text."""

    @F.pandas_udf(VERDICT_DDL)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in VERDICT_DDL.split(", ")]
        return pd.DataFrame([judge(model, text, min_content) for text in texts], columns=names)

    return verdict(text.cast("string"))
