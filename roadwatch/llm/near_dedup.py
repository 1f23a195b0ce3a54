"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

A document's fingerprint has a bit set when more than half of its word
shingles' 64-bit hashes have it set.  Two fingerprints are linked when they
differ in at most ``radius`` bits.  Covering locality-sensitive hashing finds
every such pair: bit i carries a non-zero vector of ``radius + 1`` bits, and the
table of each non-zero vector v keeps the bits whose vector has an odd product
with v.  Any ``radius`` differing bits span less than the whole space, so some v
is orthogonal to all of them, and in its table the pair shares a bucket.

Only distinct fingerprints enter the tables, so copies cost nothing.  Within a
bucket, links are returned as stars around one member of each connected part,
never as all pairs; a crowded bucket is hashed again by the same principle over
the bits still free.

Null and empty texts have fingerprint zero and are linked like any other.  A
group's id is its smallest ``doc_id``, null if all are; repeated rows stay.
"""

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.hot_keys import join_group_facts
from roadwatch.sources.storage import shared_dir

WORDS = 4
RADIUS = 4
SEED = 42
CROWDED = 2000
# Shingles counted at once, which bounds memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The text's 64-bit fingerprint, as a signed number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    total = len(found) - size + 1
    shingles = map(b" ".join, zip(*(found[at:] for at in range(size))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(digests), 8 * BLOCK):
        bits = np.unpackbits(np.frombuffer(digests[at : at + 8 * BLOCK], np.uint8))
        counts += bits.reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def covering_masks(radius: int, stride: int = 1) -> list[int]:
    """One mask of kept bits per table; ``stride`` deals the vectors differently."""
    last = (1 << radius + 1) - 1
    vectors = [bit * stride % last + 1 for bit in range(64)]
    return [
        sum(1 << bit for bit, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, last + 1)
    ]


def _stars(members: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links from one member of each connected part to the part's others."""
    links = []
    while len(members) > 1:
        center, members = members[0], members[1:]
        todo = [center]
        while todo and len(members):
            near = np.bitwise_count(members ^ todo.pop()) <= radius
            if near.any():
                found, members = members[near], members[~near]
                todo.extend(found)
                links.append(np.stack([np.full(len(found), center), found], axis=1))
    return links


def bucket_links(members: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links among the distinct fingerprints of one bucket."""
    if len(members) <= CROWDED:
        return _stars(members, radius)
    links = []
    for mask in covering_masks(radius, stride=11):
        key = members & np.uint64(mask)
        order = np.argsort(key, kind="stable")
        edges = np.flatnonzero(np.diff(key[order])) + 1
        for part in np.split(members[order], edges):
            links += _stars(part, radius)
    return links


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, fingerprint`` with the fingerprint as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("string")).alias("fingerprint"))


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that connect all fingerprints within the radius."""
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in covering_masks(radius)]
    tables = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))
    rows = distinct.select("fingerprint", F.posexplode(tables).alias("table", "key"))

    def link(batches):
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            table, key = rows["table"].to_numpy(), rows["key"].to_numpy()
            starts = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
            # The last bucket may go on in the next batch.
            if not len(starts):
                kept = rows
                continue
            kept = rows.iloc[starts[-1] :]
            yield from linked(rows["fingerprint"].to_numpy(), np.concatenate([[0], starts]))
        if kept is not None:
            yield from linked(kept["fingerprint"].to_numpy(), np.array([0, len(kept)]))

    def linked(values, starts):
        values = values.view(np.uint64)
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]
        pairs = np.stack([values[pairs], values[pairs + 1]], axis=1)
        links = [pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= radius]]
        for at in np.flatnonzero(sizes > 2):
            links += bucket_links(values[starts[at] : starts[at + 1]], radius)
        links = np.concatenate(links).view(np.int64)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    dealt = rows.repartition("table", "key").sortWithinPartitions("table", "key")
    return dealt.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    parts = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    groups = placed.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    named = join_group_facts(placed, groups, "component", size="members", row_id="fingerprint")
    named = named.select("fingerprint", "copies", "component_id")
    found = join_group_facts(marked, named.checkpoint(), "fingerprint", size="copies")
    return found.select("doc_id", "fingerprint", "component_id")
