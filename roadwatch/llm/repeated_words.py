"""Removal of word sequences that an earlier document already has.

Every word covered by a window of ``length`` words whose sequence also starts in
a document with a smaller id is removed; the earliest copy stays.  Windows are
judged on the input, not on what is left of it.

:mod:`roadwatch.llm.passages` sorts the stretches of text that may share a
window into reference shards, one per anchor.  Each shard's stretches are
streamed in order of document through a suffix automaton of the documents
before: a window is removed where the longest match that ends with it is at
least ``length`` words.  Null texts have no words.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadwatch.llm import passages

LENGTH = 13
ANCHOR = 6


class SuffixAutomaton:
    """The smallest automaton of all word sequences that the added texts hold."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the longest sequence of ``state`` followed by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        """Add a text, which joins on to none of the others."""
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, how many words up to it occur in the added texts."""
        state = size = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            found.append(size)
        return found


def known_starts(contents: list[bytes], row_ids: list[int], length: int) -> list[list[int]]:
    """Which windows of each content start in one with a smaller row id."""
    automaton, waiting = SuffixAutomaton(), []
    found, before = [], None
    for content, row_id in zip(contents, row_ids):
        if row_id != before:
            for words in waiting:
                automaton.add(words)
            before, waiting = row_id, []
        words = content.split()
        waiting.append(words)
        sizes = automaton.matches(words)
        found.append([end - length + 1 for end, size in enumerate(sizes) if size >= length])
    return found


def remove_known_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, kept_sha256`` per document; ``kept``
    has the words left, joined by single spaces."""
    anchor = min(ANCHOR, length)

    def fetch(data, places):
        starts, ends = passages.word_bounds(np.frombuffer(data, np.uint8))
        for _, first, last in places.tolist():
            yield data[starts[first] : ends[last + length - 1]]

    def resolve(contents, windows, row_ids):
        return known_starts(contents, row_ids, length)

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["cuts"]):
                words = text.encode().split()
                gone = passages.covered(cuts, len(words), length)
                left = [word for word, cut in zip(words, gone.tolist()) if not cut] if len(cuts) else words
                kept = b" ".join(left)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, len(words), len(words) - len(left), kept.decode(), digest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    found = passages.shared_windows(
        passages.identified(docs), passages.word_units, length, anchor, True, fetch, resolve
    )
    return found.mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    )
