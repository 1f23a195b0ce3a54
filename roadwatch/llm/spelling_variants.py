"""Groups of words that differ by a single letter, found in a frequency-vector trie.

A word's frequency vector counts its letters by group.  One inserted, deleted or
replaced letter changes the vector by at most one surplus and one deficit, so a
trie over the successive counts is searched depth first with a budget of one of
each; the words at the leaves that are reached are compared letter by letter.

The trie is spread over the cluster by its upper levels.  Every word belongs to
the subtree of its own first counts, and is looked up in each subtree whose first
counts lie within the budget.  The number of levels that name a subtree grows
until no subtree holds more than ``SUBTREE_WORDS`` words.

Null and empty texts hold no words.  Rows repeated under one id count each time,
and a null id is written as an empty one.  Extra columns play no part.
"""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir

RUN = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: One run in so many is read with a letter missing, as a typist would leave it out.
DROP_ONE_IN = 97
#: Letters that are counted together, the telling ones first; all others make one more group.
LETTER_GROUPS = ["e", "n", "t", "i", "a", "o", "s", "r", "h", "d", "l", "u", "c", "g", "b", "m", "f",
                 "w", "pv", "kjqxyz"]
SUBTREE_WORDS = 10_000
#: Words with more letters than this are compared one pair at a time.
ROW_LETTERS = 16
#: Higher counts of one letter group are taken as equal, which only adds words to compare.
MAX_LETTERS = 13
#: Places for the children of a node: one for each count, and an empty one at either end.
WIDTH = MAX_LETTERS + 3
#: Words looked up, lookups moved and pairs compared at once; these only bound memory.
LOOKUP_WORDS = 1 << 14
MOVING_LOOKUPS = 1 << 18
COMPARED_PAIRS = 1 << 18
#: Distinct words counted in a task before they are handed on.
COUNTED_WORDS = 1 << 18


def count_words(doc_id: object, text: str | None, total: Counter) -> None:
    """Add the words of one text to ``total``.

    Words are runs of Latin letters with A-Z lower-cased.  A run whose checksum,
    taken together with the document's id, is divisible by ``DROP_ONE_IN`` loses
    the letter that the checksum points at.
    """
    runs = Counter(RUN.findall((text or "").encode().lower().decode()))
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in runs.items():
        mark = crc32(run.encode(), start)
        if mark % DROP_ONE_IN == 0:
            at = mark % len(run)
            run = run[:at] + run[at + 1 :]
        total[run] += n


def _strings(values) -> pd.Series:
    # An empty column would otherwise hold floats, which do not convert to strings.
    return pd.Series(list(values), dtype=object)


def _counted(words: Counter) -> pd.DataFrame:
    long = {word: n for word, n in words.items() if len(word) >= MIN_LETTERS}
    return pd.DataFrame({"word": _strings(long), "n": np.fromiter(long.values(), np.int64)})


def word_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for every word found at least ``min_count`` times in all texts."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                count_words(doc_id, text, total)
                if len(total) > COUNTED_WORDS:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    rows = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    counted = rows.mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """The frequency vectors: one row per word, one column per letter group."""
    groups = len(LETTER_GROUPS) + 1
    group_of = np.full(256, groups - 1)
    for group, letters in enumerate(LETTER_GROUPS):
        group_of[[ord(letter) for letter in letters]] = group
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    found = np.bincount(owner * groups + group_of[letters], minlength=len(words) * groups)
    return np.minimum(found, MAX_LETTERS).reshape(-1, groups)


def budget_moves(levels: int) -> np.ndarray:
    """The changes of the first counts that a search can make: none, one letter
    more, or one more and, at a later count, one less."""
    unit = np.eye(levels, dtype=np.int64)
    swaps = [unit[i] - unit[j] for i in range(levels) for j in range(i + 1, levels)]
    return np.stack([np.zeros(levels, np.int64), *unit, *swaps])


class FrequencyTrie:
    """A trie over frequency vectors; nodes of a level are numbered in vector order.

    Searches spend the surplus before the deficit.  Of two words one edit apart,
    exactly one then finds the other, unless their vectors are equal.
    """

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        vectors = vectors[self.order]
        node = np.zeros(len(vectors), np.int64)
        self.children = []
        for counts in vectors.T:
            keys, child = np.unique(node * WIDTH + counts + 1, return_inverse=True)
            # By parent and count; no child is -1.
            table = np.full((node[-1] + 1) * WIDTH, -1)
            table[keys] = np.arange(len(keys))
            self.children.append(table)
            node = child
        self.starts = np.searchsorted(node, np.arange(node[-1] + 2))

    def search(self, vectors: np.ndarray):
        """Yield ``query, word`` index arrays of all words that the budget reaches.

        Lookups that stand at the same level move on together.  A group that has
        grown too large is split, and one part is led down to the leaves before
        the next is taken up.
        """
        queries = np.arange(len(vectors))
        stack = [(0, queries, np.zeros_like(queries), np.zeros(len(queries), np.int8))]
        while stack:
            level, *group = stack.pop()
            if level == len(self.children):
                yield from self._leaves(*group[:2])
            elif len(group[0]) > MOVING_LOOKUPS:
                halves = zip(*(np.array_split(part, 2) for part in group))
                stack.extend((level, *half) for half in halves)
            else:
                stack.append((level + 1, *self._step(level, vectors, *group)))

    def _step(self, level, vectors, query, node, spent):
        """Move lookups to the children whose count is theirs, or one more or less.
        ``spent`` says how much of the budget is gone: nothing, the surplus, or all."""
        at = node * WIDTH + vectors[query, level] + 1
        fresh, half = np.flatnonzero(spent == 0), np.flatnonzero(spent == 1)
        moved = []
        for who, wanted, cost in ((slice(None), at, 0), (fresh, at[fresh] + 1, 1), (half, at[half] - 1, 1)):
            child = self.children[level][wanted]
            there = child >= 0
            moved.append((query[who][there], child[there], spent[who][there] + np.int8(cost)))
        return [np.concatenate(parts) for parts in zip(*moved)]

    def _leaves(self, query: np.ndarray, node: np.ndarray):
        sizes = self.starts[node + 1] - self.starts[node]
        ends = np.cumsum(sizes)
        at = 0
        while at < len(query):
            # At least one leaf is taken, however many words it holds.
            before = ends[at] - sizes[at]
            stop = max(at + 1, int(np.searchsorted(ends, before + COMPARED_PAIRS, "right")))
            part = slice(at, stop)
            within = np.arange(ends[stop - 1] - before) - np.repeat(ends[part] - sizes[part] - before, sizes[part])
            yield (
                np.repeat(query[part], sizes[part]),
                self.order[np.repeat(self.starts[node[part]], sizes[part]) + within],
            )
            at = stop


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    low, high = 0, len(a)
    while low < high:  # the length of the common beginning
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


class _Letters:
    """Words as rows of letters, to compare many pairs at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.array([len(word) for word in words])
        rows = b"".join(word[:ROW_LETTERS].encode("latin-1").ljust(ROW_LETTERS, b"\0") for word in words)
        self.rows = np.frombuffer(rows, np.uint8).reshape(-1, ROW_LETTERS)

    def near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of words, given by their numbers, are one edit apart."""
        sizes, other_sizes = self.sizes[left], self.sizes[right]
        found = np.abs(sizes - other_sizes) <= 1
        long = np.maximum(sizes, other_sizes) > ROW_LETTERS
        for i in np.flatnonzero(found & long):
            found[i] = one_edit_apart(self.words[left[i]], self.words[right[i]])
        todo = np.flatnonzero(found & ~long)
        a, b = self.rows[left[todo]], self.rows[right[todo]]
        differ = a != b
        first = differ.argmax(axis=1)
        behind = np.arange(ROW_LETTERS - 1) >= first[:, None]
        change = sizes[todo] - other_sizes[todo]
        replaced = differ.sum(axis=1) == 1
        longer = ~((a[:, 1:] != b[:, :-1]) & behind).any(axis=1)
        shorter = ~((a[:, :-1] != b[:, 1:]) & behind).any(axis=1)
        found[todo] = np.where(change == 0, replaced, np.where(change > 0, longer, shorter))
        return found


def near_words(words: list[str], counts: np.ndarray, at_home: np.ndarray) -> pd.DataFrame:
    """``word, n_near, near_n, near`` for the words that are one edit away from one
    of those ``at_home``: the number of pairs found here, and the most frequent
    partner with its count."""
    home = np.flatnonzero(at_home)
    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    # Rank 0 is the most frequent word; among equals, the first in letter order.
    by_rank = np.lexsort((np.array(words, dtype=object), -counts))
    rank = np.argsort(by_rank)
    vectors, letters = letter_counts(words), _Letters(words)
    trie = FrequencyTrie(vectors[home]) if len(home) else None
    for at in range(0, len(words) if trie else 0, LOOKUP_WORDS):
        for query, word in trie.search(vectors[at : at + LOOKUP_WORDS]):
            left, right = query + at, home[word]
            # Two words at home with equal vectors find each other; one time is enough.
            once = (left < right) | ~at_home[left] | (vectors[left] != vectors[right]).any(axis=1)
            left, right = left[once], right[once]
            hit = letters.near(left, right)
            for one, other in ((left[hit], right[hit]), (right[hit], left[hit])):
                n_near += np.bincount(one, minlength=len(words))
                np.minimum.at(best, one, rank[other])
    some = np.flatnonzero(n_near)
    near = by_rank[best[some]]
    return pd.DataFrame(
        {
            "word": _strings(words[i] for i in some),
            "n_near": n_near[some],
            "near_n": counts[near],
            "near": _strings(words[i] for i in near),
        }
    )


def _subtree_levels(vocabulary: DataFrame) -> int:
    """How many counts must name a subtree so that none holds too many words."""
    for levels in range(1, len(LETTER_GROUPS) + 1):
        sizes = vocabulary.groupBy(F.slice("vector", 1, levels)).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= SUBTREE_WORDS:
            break
    return levels


def near_word_facts(counted: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near`` for every word of ``counted(word, n)`` that has
    a near word, with the most frequent of them."""

    def add_vectors(batches):
        for batch in batches:
            yield batch.assign(vector=list(letter_counts(list(batch["word"])).astype(np.int32)))

    vocabulary = counted.mapInPandas(add_vectors, "word string, n long, vector array<int>").checkpoint()
    levels = _subtree_levels(vocabulary)
    moves = budget_moves(levels)

    def deal(batches):
        for batch in batches:
            own = np.stack(batch["vector"])[:, :levels].astype(np.int64) if len(batch) else []
            for move in moves if len(batch) else []:
                there = own + move
                real = (there >= 0).all(axis=1)
                yield pd.DataFrame(
                    {
                        "subtree": [row.tobytes() for row in there[real].astype(np.int32)],
                        "word": _strings(batch["word"][real]),
                        "n": batch["n"].to_numpy()[real],
                        "at_home": not move.any(),
                    }
                )

    def look_up(rows):
        return near_words(list(rows["word"]), rows["n"].to_numpy(), rows["at_home"].to_numpy(bool))

    dealt = vocabulary.mapInPandas(deal, "subtree binary, word string, n long, at_home boolean")
    found = dealt.groupBy("subtree").applyInPandas(
        look_up, "word string, n_near long, near_n long, near string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.near_n", "best.near")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the end of each chain of forms.

    Each round doubles the steps taken.  A form is at least twice as frequent as
    its word, so chains are short and a few rounds end them all.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left").checkpoint()
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT, ratio: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the texts.

    ``form`` is the most frequent word one letter away (among equals the first in
    letter order), if it occurs at least ``ratio`` times as often; ``root`` is the
    last word reached from form to form, the word itself without one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or chains need not end")
    shared_dir(docs.sparkSession)
    counted = word_counts(docs, min_count).checkpoint()
    facts = counted.join(near_word_facts(counted), "word", "left")
    common = F.col("near_n") >= ratio * F.col("n")
    words = facts.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
