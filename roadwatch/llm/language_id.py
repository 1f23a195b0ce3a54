"""Language identification by prediction by partial matching.

Each language has a variable-order context tree over bytes: the counts of every
byte after each context of up to three bytes.  A byte unseen in a context is
coded by an escape and then by the next shorter context, without the bytes that
the longer one has, down to a uniform code.  The counts are frozen after training,
so the code length of a byte depends on its context alone.  A text's language is
the one that codes it shortest.

A tree holds every context that its language's training documents have, and
nothing else.  It is built in one task per language and sent to all executors; its
size is bounded by the number of training documents.

Texts are lower-cased first.  A null text, or one without a letter, is ``und``
with score 0.  Equal code lengths go to the alphabetically first language.
Repeated rows get equal answers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.hot_keys import row_hash

ORDER = 3
DOCS_PER_LANGUAGE = 1500
UNKNOWN = "und"
#: Bytes of text that are looked up together; longer texts are read in pieces.
_BLOCK = 1 << 20


@dataclass(frozen=True)
class ContextTree:
    """One language's tree, by length of context from 0 to ``ORDER``.

    ``known[d]`` are the contexts of ``d`` bytes followed by a byte seen there, as
    sorted numbers, and ``bits[d]`` that byte's code lengths; ``contexts[d]`` and
    ``escapes[d]`` are the contexts and the lengths of leaving them."""

    known: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _grams(data: bytes) -> np.ndarray:
    """Every byte but the first three with the three before it, as one number."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    return codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]


def _pieces(text: str) -> Iterator[np.ndarray]:
    """A text's four-grams, a block at a time; it is taken to follow line breaks."""
    data = b"\n" * ORDER + text.lower().encode()
    for start in range(0, len(data) - ORDER, _BLOCK):
        yield _grams(data[start : start + _BLOCK + ORDER])


def _blocks(texts: Iterable[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The four-grams of all texts, about a block at a time, and whose they are."""
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(texts):
        for piece in _pieces(text):
            owners.append(owner)
            pieces.append(piece)
            size += len(piece)
            if size >= _BLOCK:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def compile_tree(gram: np.ndarray, n: np.ndarray) -> ContextTree:
    """Turn a language's four-gram counts into exact code lengths."""
    tree = ContextTree([], [], [], [])
    for depth in range(ORDER + 1):
        known, index = np.unique(gram & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        count = np.bincount(index, n)
        contexts, place = np.unique(known >> 8, return_inverse=True)
        distinct = np.bincount(place)
        total = np.bincount(place, count) + distinct
        # What is known here is known in the next shorter context too.
        if depth:
            lower = chance[np.searchsorted(tree.known[-1], known & ((1 << 8 * depth) - 1))]
        else:
            lower = np.full(len(known), 1 / 256)
        left = np.maximum(1 - np.bincount(place, lower), 1e-12)
        chance = count / total[place]
        tree.known.append(known.astype(np.uint32))
        tree.bits.append(-np.log2(chance).astype(np.float32))
        tree.contexts.append(contexts.astype(np.uint32))
        tree.escapes.append(np.log2(left * total / distinct).astype(np.float32))
    return tree


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted values are, and whether they are there at all."""
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


def code_lengths(tree: ContextTree, grams: np.ndarray) -> np.ndarray:
    """The bits that a language needs for the last byte of each four-gram."""
    total = np.zeros(len(grams))
    left = np.arange(len(grams))
    for depth in range(ORDER, -1, -1):
        wanted = grams[left] & np.uint32((1 << 8 * (depth + 1)) - 1)
        place, found = _find(tree.known[depth], wanted)
        total[left[found]] += tree.bits[depth][place[found]]
        left, wanted = left[~found], wanted[~found]
        place, found = _find(tree.contexts[depth], wanted >> np.uint32(8))
        total[left[found]] += tree.escapes[depth][place[found]]
    total[left] += 8
    return total


def train_context_trees(
    labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> dict[str, ContextTree]:
    """Train on a DataFrame with ``text`` and ``lang``; rows with a null in either
    are left out.  About ``docs_per_language`` documents of each language are drawn,
    and all of their text is counted."""
    known = labelled.select(
        F.col("text").cast("string"),
        F.col("lang").cast("string"),
        # Of the whole row, so that copies of a text are not drawn all together.
        F.pmod(row_hash(labelled), F.lit(1_000_003)).alias("draw"),
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").count()
    drawn = F.col("draw") * F.col("count") < F.lit(docs_per_language * 1_000_003)
    chosen = known.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, pieces in _blocks(texts):
                    gram, n = np.unique(np.concatenate(pieces), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    def build(key, counts):
        tree = compile_tree(counts["gram"].to_numpy(), counts["n"].to_numpy())
        parts = [[part.tobytes() for part in kind] for kind in (tree.known, tree.bits, tree.contexts, tree.escapes)]
        return pd.DataFrame([(key[0], *parts)], columns=["lang", "known", "bits", "contexts", "escapes"])

    counts = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram")
    fields = "lang string, known array<binary>, bits array<binary>, contexts array<binary>, escapes array<binary>"
    built = counts.agg(F.sum("n").alias("n")).groupBy("lang").applyInPandas(build, fields)

    def numbers(parts, kind):
        return [np.frombuffer(part, kind) for part in parts]

    return {
        row.lang: ContextTree(
            numbers(row.known, np.uint32),
            numbers(row.bits, np.float32),
            numbers(row.contexts, np.uint32),
            numbers(row.escapes, np.float32),
        )
        for row in sorted(built.toLocalIterator(), key=lambda row: row.lang)
    }


def text_lengths(trees: dict[str, ContextTree], texts: list[str]) -> np.ndarray:
    """The bits that each language needs for each whole text.

    Texts are taken together, so that each four-gram they share is looked up once
    in each tree."""
    total = np.zeros((len(texts), len(trees)))
    for owners, pieces in _blocks(texts):
        grams, index = np.unique(np.concatenate(pieces), return_inverse=True)
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        for number, tree in enumerate(trees.values()):
            bits = code_lengths(tree, grams)[index]
            np.add.at(total[:, number], owners, np.add.reduceat(bits, starts))
    return total


def identify_language(trees: dict[str, ContextTree], text: Column) -> Column:
    """A struct column ``lang_pred string, score double``; the score is the
    language's share of the probability that all languages give the text."""
    shared = SparkSession.active().sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        trees = shared.value
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        rows = [at for at, text in enumerate(texts) if any(map(str.isalpha, text or ""))]
        if trees and rows:
            bits = text_lengths(trees, [texts.iat[at] for at in rows])
            best = bits.argmin(axis=1)
            beyond = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
            found.loc[rows, "lang_pred"] = np.array(list(trees), object)[best]
            found.loc[rows, "score"] = 1 / np.exp2(-beyond).sum(axis=1)
        return found

    return predict(text.cast("string"))
