"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same text or another, is removed.  Strings are judged on the input,
so all copies go, overlapping ones included.

:mod:`roadwatch.llm.passages` finds the stretches of text that may share such a
string.  The stretches around one anchor are joined into one text, in which the
anchor itself is a single symbol, and its suffix array puts equal strings side
by side.  Null texts count as empty.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadwatch.llm import passages
from roadwatch.llm.suffix_array import suffix_array

LENGTH = 200
#: The anchor's share of the length: a longer one leaves less text to sort and
#: more rows to exchange.
ANCHOR_SHARE = 0.66
#: A byte that UTF-8 never uses.
_ANCHOR = b"\xff"


def repeated_starts(contents: list[bytes], windows: list[int], length: int) -> list[list[int]]:
    """Which of each content's first ``windows`` strings occur twice or more."""
    owner = np.full(sum(map(len, contents)), -1)
    bases = np.concatenate([[0], np.cumsum(list(map(len, contents)))])
    for number, count in enumerate(windows):
        owner[bases[number] : bases[number] + count] = number
    text = b"".join(contents)
    order = np.array(suffix_array(text), np.int64)
    order = order[owner[order] >= 0].tolist()
    found: list[set[int]] = [set() for _ in contents]
    strings = [text[at : at + length] for at in order]
    for at, other, one, two in zip(order, order[1:], strings, strings[1:]):
        if one == two:
            for start in (at, other):
                found[owner[start]].add(start - int(bases[owner[start]]))
    return [sorted(starts) for starts in found]


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` per document;
    ``kept`` are the bytes left, which may cut a character in two."""
    anchor = max(1, int(length * ANCHOR_SHARE))

    def fetch(data, places):
        for at, first, last in places.tolist():
            yield data[first:at] + _ANCHOR + data[at + anchor : last + length]

    def resolve(contents, windows, row_ids):
        return repeated_starts(contents, windows, length - anchor + 1)

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["cuts"]):
                data = text.encode()
                gone = passages.covered(cuts, len(data), length)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, len(data), int(gone.sum()), spans, kept, digest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = passages.shared_windows(
        passages.identified(docs), passages.byte_units, length, anchor, False, fetch, resolve
    )
    return found.mapInPandas(
        remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string",
    )
