"""Phrases whose words belong together, scored from the counts of their parts.

Only one kind of row is counted: at every word of a text, the window of the next
``PHRASE_WORDS`` words, padded where its piece of text ends.  The number of times
that any shorter phrase occurs is the sum over the windows that begin with it, which
one ROLLUP over the window's columns gives for all lengths at once.

Most windows occur once or twice, and no rare phrase can matter.  So windows are
first brought together by their two leading words, where all counts of longer
beginnings are complete, and each window is cut behind its last common beginning.
The few distinct windows that are left go through the ROLLUP.  Pairs of words that
hold a noticeable share of all windows are spread further, by their third word.

Null and empty texts hold no words, and a null language is written ``und``.
Repeated rows count each time.  Ids and extra columns play no part.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.sources.storage import shared_dir

PHRASE_WORDS = 4
MIN_COUNT = 30
TOP = 2000
#: A longer phrase replaces its parts if it makes up this share of their occurrences (%).
ABSORBED = 80
SCALE = 2_000_000
BREAKS = r"[.,;:!?\n\x0B\x0C\r]"
UNKNOWN = "und"
#: Pairs of words with at least this share of all windows are spread by their third word.
HOT_SHARE = 1 / 2000
#: Windows that one task brings together at once.
PART_WINDOWS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Parts in which the best phrases of a language are picked before they are ranked.
PICKING_PARTS = 64
#: Texts that a task reads at once; one longer text is read alone.
TEXT_BYTES = 1 << 23
COLUMNS = [f"w{i + 1}" for i in range(PHRASE_WORDS)]


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts as numbers of words, and the words.

    Row i holds the ``PHRASE_WORDS`` words from the i-th word on; -1 stands behind
    the end of a piece.
    """
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    # A line feed as a word of its own marks the end of a piece; none is left inside words.
    marked = pc.replace_substring_regex(texts, BREAKS, " \n ")
    marked = pc.binary_join_element_wise(marked, *(pa.scalar(end, pa.large_string()) for end in ("\n", " ")))
    found = pc.list_flatten(pc.split_pattern(pc.replace_substring(marked, "\t", " "), " "))
    found = found.filter(pc.not_equal(found, "")).dictionary_encode()
    if isinstance(found, pa.ChunkedArray):
        found = found.combine_chunks()
    words = np.array(found.dictionary.to_pylist(), dtype=object)
    numbers = found.indices.to_numpy(zero_copy_only=False).astype(np.int32)
    ends = np.flatnonzero(words == "\n")
    numbers[np.isin(numbers, ends)] = -1
    padded = np.concatenate([numbers, np.full(PHRASE_WORDS - 1, -1, np.int32)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, PHRASE_WORDS)[: len(numbers)].copy()
    for i in range(1, PHRASE_WORDS):
        windows[windows[:, i - 1] < 0, i] = -1
    return windows[windows[:, 0] >= 0], words


def _pair_keys(windows: np.ndarray) -> np.ndarray:
    """The first two columns as one number, in the same order."""
    keys = windows[:, 0].astype(np.int64)
    keys <<= 32
    keys += windows[:, 1] + 1
    return keys


def _runs(different: np.ndarray) -> np.ndarray:
    """Where runs start, given which rows differ from the one before them."""
    return np.flatnonzero(np.concatenate([[True], different]))


def _merge_runs(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = _runs((windows[1:] != windows[:-1]).any(axis=1))
    return windows[starts], np.add.reduceat(counts, starts)


def count_windows(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, with the sum of their counts."""
    if not len(windows):
        return windows, counts
    order = np.lexsort((_pair_keys(windows[:, 2:]), _pair_keys(windows)))
    return _merge_runs(windows[order], counts[order])


def cut_rare(
    windows: np.ndarray, counts: np.ndarray, min_count: int, complete: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cut every window behind its longest beginning that is found ``min_count``
    times, or has fewer than ``complete`` words."""
    windows, counts = count_windows(windows, counts)
    differ = windows[1:] != windows[:-1]
    for length in range(PHRASE_WORDS, complete - 1, -1):
        # Windows that begin alike stand together, cut or not.
        starts = _runs(differ[:, :length].any(axis=1))
        sizes = np.diff(np.append(starts, len(windows)))
        windows[np.repeat(np.add.reduceat(counts, starts) < min_count, sizes), length - 1] = -1
    return count_windows(*_merge_runs(windows, counts))


def _languages(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    return docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))


def _by_language(batch: pa.RecordBatch):
    if batch.num_rows > 1 and batch.column("text").nbytes > TEXT_BYTES:
        half = batch.num_rows // 2
        yield from _by_language(batch.slice(0, half))
        yield from _by_language(batch.slice(half))
        return
    langs = batch.column("lang")
    for lang in pc.unique(langs).to_pylist():
        yield lang, *text_windows(batch.column("text").filter(pc.equal(langs, lang)))


def hot_pairs(rows: DataFrame, min_count: int) -> tuple[int, set]:
    """The number of windows, and the ``(lang, first, second)`` of at most
    ``2 / HOT_SHARE`` pairs, among them all that hold a share of ``HOT_SHARE``.

    Such a pair holds half that share of the windows of some batch, and what those
    batches hold adds up to half its share of the whole.
    """

    def shares(batches):
        for batch in batches:
            parts = list(_by_language(batch))
            least = sum(len(windows) for _, windows, _ in parts) * HOT_SHARE / 2
            for lang, windows, words in parts:
                pairs, n = np.unique(_pair_keys(windows), return_counts=True)
                top = (n >= least) & (pairs & 0xFFFFFFFF > 0)
                first, second = words[pairs[top] >> 32], words[(pairs[top] & 0xFFFFFFFF) - 1]
                yield pa.record_batch(
                    {
                        "lang": pa.array([lang] * (len(first) + 1), pa.string()),
                        "w1": pa.array([*first, None], pa.string()),
                        "w2": pa.array([*second, None], pa.string()),
                        "n": pa.array([*n[top], len(windows)], pa.int64()),
                    }
                )

    found = rows.mapInArrow(shares, "lang string, w1 string, w2 string, n long")
    sums = found.groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n")).checkpoint()
    total = sums.where("w1 IS NULL").agg(F.sum("n")).first()[0] or 0
    hot = sums.where(F.col("w1").isNotNull() & (F.col("n") >= max(total * HOT_SHARE / 2, min_count)))
    return total, {(row.lang, row.w1, row.w2) for row in hot.collect()}


def common_windows(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, w1 .. w4, n``: the windows of all texts, each cut behind its longest
    beginning that occurs ``min_count`` times."""
    rows = _languages(docs)
    total, hot = hot_pairs(rows, min_count)
    parts = total // PART_WINDOWS + 1

    def deal(batches):
        for batch in batches:
            for lang, windows, words in _by_language(batch):
                windows, counts = count_windows(windows, np.ones(len(windows), np.int64))
                if not len(windows):
                    continue
                # Padding gets some place or other; what comes before it is complete anyway.
                mixed = pd.util.hash_array(words, categorize=False)
                place = (mixed[windows[:, 0]] * MIX ^ mixed[windows[:, 1]]) * MIX
                number = {word: i for i, word in enumerate(words)} if hot else {}
                pairs = [number.get(word, -2) for key in hot if key[0] == lang for word in key[1:]]
                pairs = np.array(pairs, np.int64).reshape(-1, 2)
                spread = np.isin(_pair_keys(windows), _pair_keys(pairs))
                place[spread] = (place[spread] ^ mixed[windows[spread, 2]]) * MIX
                # Parts are numbered twice, for windows with two and with three complete words.
                place = ((place >> np.uint64(33)) % np.uint64(parts)).astype(np.int64) * 2 + spread
                order = np.argsort(place, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
                    yield _as_row(int(place[own[0]]), lang, windows[own], counts[own], words)

    def gather(batches):
        # A partition holds one part, unless Spark has joined small ones.
        held = {}
        for batch in batches:
            rows = zip(*(batch.column(name) for name in ("lang", "words", "windows", "counts")))
            for part, row in zip(batch.column("part").to_pylist(), rows):
                held.setdefault(part, []).append(row)
        for part in list(held):
            yield from _cut_part(held.pop(part), min_count, 2 + part % 2)

    packed = "part int, lang string, words string, windows binary, counts binary"
    dealt = rows.mapInArrow(deal, packed).repartitionById(2 * parts, "part")
    columns = ", ".join(f"{column} string" for column in COLUMNS)
    return dealt.mapInArrow(gather, f"lang string, {columns}, n long")


def _number_type(words: int) -> np.dtype:
    # Small numbers take little room in the exchange.
    return np.dtype("<u2" if words < 1 << 16 else "<u4")


def _as_row(part: int, lang: str, windows: np.ndarray, counts: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    # The row has a word list of its own; 0 stands for no word.
    used = np.zeros(len(words) + 1, bool)
    used[windows] = True
    known = np.flatnonzero(used[:-1])
    numbers = np.zeros(len(words) + 1, _number_type(len(known)))
    numbers[known] = np.arange(len(known)) + 1
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "lang": pa.array([lang], pa.string()),
            "words": pa.array(["\n".join(words[known])], pa.string()),
            "windows": pa.array([numbers[windows.T].tobytes()], pa.binary()),
            "counts": pa.array([counts.astype("<u4").tobytes()], pa.binary()),
        }
    )


def _cut_part(rows: list[tuple[pa.Scalar, ...]], min_count: int, complete: int):
    """Bring the rows of one part together by language and cut their windows."""
    for lang in {row[0].as_py() for row in rows}:
        own = [row[1:] for row in rows if row[0].as_py() == lang]
        lists = [pa.array(words.as_py().split("\n")) for words, _, _ in own]
        known = pa.concat_arrays(lists).dictionary_encode()
        numbers = known.indices.to_numpy(zero_copy_only=False).astype(np.int32)
        windows, counts, at = [], [], 0
        for (_, packed, n), words in zip(own, lists):
            renumber = np.append(np.int32(-1), numbers[at : at + len(words)])
            at += len(words)
            found = np.frombuffer(packed.as_buffer(), _number_type(len(words)))
            windows.append(renumber[found.reshape(PHRASE_WORDS, -1)].T)
            counts.append(np.frombuffer(n.as_buffer(), "<u4"))
        found, n = cut_rare(np.concatenate(windows), np.concatenate(counts).astype(np.int64), min_count, complete)
        columns = {c: known.dictionary.take(pa.array(found[:, i], mask=found[:, i] < 0)) for i, c in enumerate(COLUMNS)}
        yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), **columns, "n": pa.array(n, pa.int64())})


def phrase_counts(windows: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, n``: how often each phrase of one to four words occurs, from
    ``min_count`` times on; no words stand for all windows of the language."""
    sums = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # One bit is set for each column summed over; padding is no word.
    length = F.lit(PHRASE_WORDS) - F.bit_count("summed")
    words = F.array_compact(F.array(*COLUMNS))
    found = sums.where("lang IS NOT NULL").select("lang", length.alias("length"), words.alias("words"), "n")
    return found.where((F.size("words") == F.col("length")) & ((F.col("length") == 0) | (F.col("n") >= min_count)))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def scored_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, score`` for every phrase of two words or more, split
    where its score is lowest."""
    longer = phrases.where("length > 1").withColumnRenamed("n", "a")
    cuts = longer.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part(1, F.col("k")), "rest": _part(F.col("k") + 1, F.size("words"))})
    counted = phrases.where(F.col("length").between(1, PHRASE_WORDS - 1))
    left = counted.select("lang", F.col("words").alias("first"), F.col("n").alias("l"))
    right = counted.select("lang", F.col("words").alias("rest"), F.col("n").alias("r"))
    exact = "cast(a AS decimal(20, 0)) * {} div (cast(l AS decimal(20, 0)) + r)".format(SCALE)
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", F.expr(exact))
    return (
        scored.groupBy("lang", "words")
        .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
        .select("lang", "words", "cut.a", "cut.l", "cut.r", "cut.score")
    )


def absorbed_phrases(phrases: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """``lang, words`` of the phrases that mostly occur inside one longer phrase."""
    longer = phrases.where("length > 2").select("lang", "words", "length", F.col("n").alias("whole"))
    size = F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    at = F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at")
    parts = longer.select("*", size).select("*", at)
    parts = parts.select("lang", _part(F.col("at"), F.col("size")).alias("words"), "whole")
    most = parts.groupBy("lang", "words").agg(F.max("whole").alias("whole"))
    share = F.lit(100).cast("decimal(20, 0)") * F.col("whole") >= F.lit(absorbed) * F.col("n").cast("decimal(20, 0)")
    return phrases.join(most, ["lang", "words"]).where(share).select("lang", "words")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, and ``n`` all words of the
    language.  The score is the share that the phrase has in its parts' occurrences.
    """
    if min_count < 1:
        raise ValueError("a phrase that is kept occurs at least once")
    shared_dir(docs.sparkSession)
    phrases = phrase_counts(common_windows(docs, min_count), min_count).checkpoint()
    kept = scored_phrases(phrases).join(absorbed_phrases(phrases), ["lang", "words"], "left_anti")
    named = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PICKING_PARTS))
    picked = named.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = picked.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    )
    totals = phrases.where("length = 0").select("lang", "n")
    found = ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
