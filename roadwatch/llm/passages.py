"""Finding where documents share passages, without comparing documents in pairs.

A window is ``length`` consecutive units (bytes or words) of one document.  Its
anchor is the run of ``anchor`` units within it that has the smallest hash, so
equal windows have equal anchors at the same place.  Neighbouring windows mostly
share an anchor; together they form a *stretch*, the text they cover, and one
row per stretch is all that is exchanged.  Stretches are sorted by anchor:

* one whose anchor occurs nowhere else shares no window;
* equal stretches share all their windows;
* different stretches around one anchor may share some.  Only these have their
  text fetched and compared, each distinct stretch once.

A *crowded* anchor has many different stretches around it, such as a common
phrase or the edge of a passage that many documents quote.  Each window around
it is exchanged on its own, by a hash of its whole content, so equal windows meet
without their surroundings and no task holds all that is around one anchor.

Hashes have 64 bits, and equality of stretches rests on two of them.  Rows are
told apart by ``doc_id``; a null id is replaced by a negative number made from
the text, and rows repeated under one id must have equal texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18
#: An anchor is crowded when at least so many different stretches around it are
#: among the one in ``2 ** _SAMPLE_BITS`` counted: from about 500 in all.
_SAMPLE_BITS, _CROWD = 5, 16
#: Crowded anchors are marked in a filter of so many bits (as a power of 2), by the
#: low bits of their hash.  An anchor marked by mistake gives the same result.
_FILTER_BITS = 25
#: Rows that a task holds before it passes them on.
_HELD_ROWS = 1 << 20
_LOW = np.uint64((1 << 20) - 1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Hashes of substrings from running sums: a sum's difference between two
    places, divided by the power of the base at the first, depends on the units
    between them alone."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, units: np.ndarray) -> np.ndarray:
        """Running sums over the units, from 0."""
        if len(self.up) <= len(units):
            size = max(2 * len(units), 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        total = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[: len(units)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Well-mixed hashes of the units from ``start`` up to ``end``."""
        value = (sums[end] - sums[start]) * self.down[start]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text's bytes start and end."""
    space = np.ones(len(codes) + 2, bool)
    space[1:-1] = _SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def byte_units(hasher: Hasher, data: bytes) -> np.ndarray:
    """One number per byte."""
    return _BYTES[np.frombuffer(data, np.uint8)]


def word_units(hasher: Hasher, data: bytes) -> np.ndarray:
    """One number per word."""
    starts, ends = word_bounds(np.frombuffer(data, np.uint8))
    return hasher.between(hasher.sums(byte_units(hasher, data)), starts, ends)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def stretches(hasher: Hasher, units: np.ndarray, length: int, anchor: int) -> Iterator[tuple]:
    """``key, content, at, first, last`` arrays: hashes of anchor and stretch,
    the anchor's place, and the first and last window's start.  Long texts are
    read in blocks; a stretch cut there is compared like any other."""
    for base in range(0, max(len(units) - length + 1, 0), _BLOCK):
        part = units[base : base + _BLOCK + length - 1]
        sums = hasher.sums(part)
        places = np.arange(len(part) - anchor + 1)
        hashes = hasher.between(sums, places, places + anchor)
        # The place in the low bits makes the leftmost of equal hashes win.
        best = _smallest(hashes & ~_LOW | places.astype(np.uint64), length - anchor + 1)
        at = (best & _LOW).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        last = np.concatenate([first[1:], [len(at)]]) - 1
        at = at[first]
        yield hashes[at], hasher.between(sums, first, last + length), at + base, first + base, last + base


def _crowded_anchors(
    docs: DataFrame, units: Callable[[Hasher, bytes], np.ndarray], length: int, anchor: int
) -> np.ndarray:
    """The filter of the crowded anchors, in words of 64 bits; empty if there are none.

    Stretches are counted by a sample of their hashes, so one with many copies
    counts once.  The filter's size does not depend on the documents.
    """

    def sample(batches):
        hasher = Hasher()
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for text in batch["text"]:
                for key, content, *_ in stretches(hasher, units(hasher, text.encode()), length, anchor):
                    found.append(np.stack([key, content])[:, content >> np.uint64(64 - _SAMPLE_BITS) == 0])
            key, content = np.unique(np.concatenate(found, axis=1), axis=1).view(np.int64)
            yield pd.DataFrame({"key": key, "content": content})

    counted = docs.select("text").mapInPandas(sample, "key long, content long").distinct()
    crowded = counted.groupBy("key").count().where(F.col("count") >= _CROWD)
    slots = crowded.select(F.col("key").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1)).alias("slot"))
    marks = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")
    )
    marks = marks.toPandas()
    words = np.zeros(1 << _FILTER_BITS - 6 if len(marks) else 0, np.int64)
    words[marks["word"]] = marks["bits"]
    return words.view(np.uint64)


def _spread(hasher: Hasher, units: np.ndarray, length: int, crowded: np.ndarray, found: tuple) -> tuple:
    """Replace the stretches around crowded anchors by their single windows."""
    key, content, at, first, last = found
    if not len(crowded):
        return found
    slot = key & np.uint64((1 << _FILTER_BITS) - 1)
    many = (crowded[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    if not many.any():
        return found
    count = (last - first + 1)[many]
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first[many], count) + step
    # A block's windows lie close together, so only its units are summed.
    base = start[0]
    sums = hasher.sums(units[base : start[-1] + length])
    window = hasher.between(sums, start - base, start - base + length)
    single = (window * np.uint64(_BASE) + np.repeat(key[many], count), window, np.repeat(at[many], count), start, start)
    return tuple(np.concatenate([old[~many], new]) for old, new in zip(found, single))


def _settled(
    key: np.ndarray, content: np.ndarray, row_id: np.ndarray, place: np.ndarray, earlier_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Settle stretches that repeat within a batch before they are exchanged.

    Windows known to be cut get the complement of their place.  Of equal
    stretches, one stays under its anchor and the others are dealt out anywhere,
    so a passage in every document puts a row per batch under its anchor.
    """
    order = np.lexsort((row_id, content))
    new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    run = np.cumsum(new) - 1
    first = row_id[order][new][run]
    settled, cut = np.empty(len(key), bool), np.empty(len(key), bool)
    if earlier_only:
        settled[order] = cut[order] = row_id[order] > first
    else:
        settled[order], cut[order] = ~new, np.bincount(run)[run] > 1
    anywhere = (content ^ place.astype(np.uint64)) * np.uint64(_BASE) + row_id.astype(np.uint64)
    return np.where(settled, anywhere, key), np.where(cut, ~place, place)


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id, row_id, text`` with an id for every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spare = -F.pmod(F.xxhash64(text), F.lit(1 << 62)) - 1
    return docs.select("doc_id", F.coalesce(F.col("doc_id"), spare).alias("row_id"), text.alias("text"))


# A cut is a range of window starts in one number: the first, then how many more.
_MORE = 12


def _pack(first: np.ndarray, more: np.ndarray) -> np.ndarray:
    return first << _MORE | more


def covered(cuts: np.ndarray | None, size: int, length: int) -> np.ndarray:
    """Which of a text's units lie in a window that the cuts name."""
    change = np.zeros(size + 1, np.int64)
    if cuts is not None and len(cuts):
        cuts = np.asarray(cuts, np.int64)
        first = cuts >> _MORE
        np.add.at(change, first, 1)
        np.add.at(change, first + (cuts & (1 << _MORE) - 1) + length, -1)
    return np.cumsum(change[:-1]) > 0


def shared_windows(
    docs: DataFrame,
    units: Callable[[Hasher, bytes], np.ndarray],
    length: int,
    anchor: int,
    earlier_only: bool,
    fetch: Callable[[bytes, np.ndarray], Iterator[bytes]],
    resolve: Callable[[list[bytes], list[int], list[int]], Iterator[np.ndarray]],
) -> DataFrame:
    """``doc_id, text, cuts`` for the rows of :func:`identified`; ``cuts`` name
    the windows found elsewhere too, or only those in a row with a smaller id.

    ``fetch`` returns the texts of stretches, given as rows of anchor place and
    first and last window start.  ``resolve`` gets one anchor's distinct
    stretches in order of row id, with their numbers of windows and row ids, and
    returns for each which of its windows to cut.
    """
    shared_dir(docs.sparkSession)
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded_anchors(docs, units, length, anchor))

    def settle(found):
        key, content, row_id, place = map(np.concatenate, zip(*found))
        key, place = _settled(key, content, row_id, place, earlier_only)
        return pd.DataFrame(
            {"key": key.view(np.int64), "content": content.view(np.int64), "row_id": row_id, "place": place}
        )

    def find(batches):
        hasher = Hasher()
        for batch in batches:
            found, size = [], 0
            for row_id, text in zip(batch["row_id"], batch["text"]):
                numbers = units(hasher, text.encode())
                for part in stretches(hasher, numbers, length, anchor):
                    key, content, at, first, last = _spread(hasher, numbers, length, crowded.value, part)
                    place = at << 2 * _MORE | at - first << _MORE | last - first
                    found.append((key, content, np.full(len(key), row_id), place))
                    size += len(key)
                    if size > _HELD_ROWS:
                        yield settle(found)
                        found, size = [], 0
            if found:
                yield settle(found)

    rows = docs.select("row_id", "text").mapInPandas(
        find, "key long, content long, row_id long, place long"
    )
    by_anchor = Window.partitionBy("key").orderBy("content", "row_id")
    known = F.col("place") < 0
    rows = rows.withColumn("known", known).withColumn(
        "place", F.when(known, F.bitwise_not(F.col("place"))).otherwise(F.col("place"))
    )
    whole = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("key", "content").orderBy("row_id")
    repeated = F.coalesce(F.lag("content").over(by_anchor) == F.col("content"), F.lit(False))
    if earlier_only:
        # The first row keeps every place that has the stretch for comparison.
        cut = repeated = F.first("row_id").over(same) < F.col("row_id")
    else:
        cut = repeated | F.coalesce(F.lead("content").over(by_anchor) == F.col("content"), F.lit(False))
    several = F.first("content").over(whole) != F.last("content").over(whole)
    mask = (1 << _MORE) - 1
    first = F.shiftright("place", 2 * _MORE) - F.shiftright("place", _MORE).bitwiseAND(F.lit(mask))
    packed = F.shiftleft(first, _MORE).bitwiseOR(F.col("place").bitwiseAND(F.lit(mask)))
    judged = (
        rows.select("*", (F.col("known") | cut).alias("cut"), (several & ~repeated).alias("open"))
        .where("cut OR open")
        .groupBy("row_id")
        .agg(
            F.collect_list(F.when(F.col("cut"), packed)).alias("cuts"),
            F.collect_list(F.when(F.col("open"), F.struct("key", "place"))).alias("open"),
        )
        .checkpoint()
    )

    # Both joins read one exchange of the texts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.repartition(parts, "row_id")

    def cut_out(batches):
        for batch in batches:
            for row_id, text, places in zip(batch["row_id"], batch["text"], batch["open"]):
                if places is None or not len(places):
                    continue
                key, place = np.array([(one["key"], one["place"]) for one in places]).T
                at = place >> 2 * _MORE
                first = at - (place >> _MORE & mask)
                last = first + (place & mask)
                yield pd.DataFrame(
                    {
                        "key": key,
                        "row_id": row_id,
                        "first": first,
                        "windows": last - first + 1,
                        "content": list(fetch(text.encode(), np.stack([at, first, last], axis=1))),
                    }
                )

    def compare(batches):
        for _, group in _groups(batches, "key"):
            if len(group) < 2:
                continue
            row_ids, firsts = group["row_id"].to_numpy(), group["first"].to_numpy()
            hits = resolve(group["content"].tolist(), group["windows"].tolist(), row_ids.tolist())
            for row_id, first, hit in zip(row_ids, firsts, hits):
                if len(hit):
                    yield row_id, _pack(first + np.asarray(hit, np.int64), 0)

    def compared(batches):
        found, size = [], 0
        for row_id, cuts in compare(batches):
            found.append((np.full(len(cuts), row_id), cuts))
            size += len(cuts)
            if size > 100_000:
                yield pd.DataFrame(dict(zip(("row_id", "cut"), map(np.concatenate, zip(*found)))))
                found, size = [], 0
        if found:
            yield pd.DataFrame(dict(zip(("row_id", "cut"), map(np.concatenate, zip(*found)))))

    fetched = texts.join(judged.select("row_id", "open"), "row_id", "left").select(*docs.columns, "open")
    more = (
        fetched.mapInPandas(cut_out, "key long, row_id long, first long, windows long, content binary")
        .repartition(parts, "key")
        .sortWithinPartitions("key", "row_id", "first")
        .mapInPandas(compared, "row_id long, cut long")
        .groupBy("row_id")
        .agg(F.collect_set("cut").alias("more"))
    )
    nothing = F.array().cast("array<long>")
    return (
        texts.join(judged.select("row_id", "cuts"), "row_id", "left")
        .join(more, "row_id", "left")
        .select(
            "doc_id",
            "text",
            F.concat(F.coalesce("cuts", nothing), F.coalesce("more", nothing)).alias("cuts"),
        )
    )


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[int, pd.DataFrame]]:
    """The groups of rows sorted by ``key``, whichever batches they fall into."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        for value, group in batch.groupby(key, sort=False):
            if kept and kept[0][key].iat[0] != value:
                yield kept[0][key].iat[0], pd.concat(kept)
                kept = []
            kept.append(group)
    if kept:
        yield kept[0][key].iat[0], pd.concat(kept)
