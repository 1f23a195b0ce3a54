"""Sharding by a k-d tree over document metadata.

All documents start in one node.  A node is split at the byte-weighted median
of the dimension in which it is widest, and its halves again, until each leaf is
a shard of the target size; where the number of shards is odd, the cut is moved
accordingly.  Similar documents end up together, in shards of near-equal bytes.

Medians are found for all nodes of a level at once by summing bytes over digits
of the sort key, highest digit first.  Equal coordinates are ordered by a hash
of the id, so a single hot source can be cut anywhere.  Only ids, sizes and
coordinates are exchanged; a level ends in a checkpoint.

Names, such as sources, count by their rank among the distinct names, so that any
two of them can be told apart, however alike they are.

A null text has no bytes; null metadata sorts first.  Repeated rows have equal
keys and stay together.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadwatch.llm.hot_keys import SENT_GROUPS, join_group_facts
from roadwatch.sources.storage import shared_dir

TARGET_BYTES = 512 << 20
#: Bits of the sort key: coordinate, then hash; a digit is read at a time.
COORDINATE_BITS, TIE_BITS, DIGIT_BITS = 20, 32, 13


def rank_names(rows: DataFrame, column: str) -> DataFrame:
    """Replace a column of names by their ranks in byte order, from 1 without gaps."""
    names = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("holders"))
    # The sort deals names out by range; a part's ranks start after those before it.
    names = names.orderBy(column).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    names = names.withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = names.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    ranks = names.join(F.broadcast(parts), "part").select(
        column, "holders", (F.col("start") + place + 1).alias("rank")
    )
    if names.count() <= SENT_GROUPS:
        ranked = rows.join(F.broadcast(ranks), column, "left")
    else:
        ranked = join_group_facts(rows, ranks, column, "holders")
    return ranked.withColumn(column, F.col("rank")).select(rows.columns)


def _split(rows: DataFrame, dimensions: int) -> DataFrame:
    """Cut every node with more than one shard in two."""
    spread = [F.max(F.col("x")[d]) - F.min(F.col("x")[d]) for d in range(dimensions)]
    nodes = (
        rows.where("shards > 1")
        .groupBy("shard", "shards")
        .agg(F.sum("size").alias("total"), F.array(*spread).alias("spread"))
        .select(
            "shard",
            F.array_position("spread", F.array_max("spread")).cast("int").alias("axis"),
            (F.col("total") * F.ceil(F.col("shards") / 2) / F.col("shards")).alias("wanted"),
        )
    )
    coordinate = (F.element_at("x", F.col("axis")) * ((1 << COORDINATE_BITS) - 1)).cast("long")
    keyed = rows.join(F.broadcast(nodes), "shard", "left").withColumn(
        "key", coordinate * (1 << TIE_BITS) + F.col("tie")
    )
    cuts = nodes.select("shard", "wanted", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("below"))
    keys = keyed.select("shard", "key", "size").where("key IS NOT NULL")
    for shift in range(COORDINATE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        running = F.sum("bytes").over(Window.partitionBy("shard").orderBy("digit"))
        cuts = (
            keys.join(F.broadcast(cuts), "shard")
            .where(F.shiftright("key", shift + DIGIT_BITS) == F.col("cut"))
            .groupBy("shard", "wanted", "below", F.shiftright("key", shift).alias("digit"))
            .agg(F.sum("size").alias("bytes"))
            .withColumn("upto", F.col("below") + running)
            # The digit in which the wanted size is reached, or else the last.
            .groupBy("shard", "wanted")
            .agg(
                F.coalesce(
                    F.min(F.when(F.col("upto") >= F.col("wanted"), F.struct("digit", F.col("upto") - F.col("bytes")))),
                    F.max(F.struct("digit", F.col("upto") - F.col("bytes"))),
                ).alias("found")
            )
            .select("shard", "wanted", F.col("found.digit").alias("cut"), F.col("found.col2").alias("below"))
        )
    left = F.ceil(F.col("shards") / 2).cast("int")
    stays = F.col("key") <= F.col("cut")
    moved = keyed.join(F.broadcast(cuts.select("shard", "cut")), "shard", "left")
    return moved.select(
        "doc_id", "size", "text_crc32", "tie", "x",
        F.when(stays | F.col("cut").isNull(), F.col("shard")).otherwise(F.col("shard") + left).alias("shard"),
        F.when(F.col("cut").isNull(), F.col("shards")).when(stays, left).otherwise(F.col("shards") - left).alias("shards"),
    )


def number_rows(rows: DataFrame, group: str, tie: str) -> DataFrame:
    """Add ``slot``, counting the rows of each group from 0 without gaps.

    Groups are counted in many parts at once; each part starts where the ones
    before it end."""
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(tie, F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").agg(F.count("*").alias("n"))
    starts = starts.select(group, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(tie)) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, [group, "part"])
        .withColumn("slot", (F.col("start") + F.col("place")).cast("long"))
        .drop("part", "place", "start")
    )


def kd_tree_shards(
    docs: DataFrame,
    dimensions: dict[str, Column] | None = None,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``dimensions`` are columns of numbers or names, by default the text's length,
    source and language.  Unless ``shards`` is given, their number follows from
    ``target_bytes``.  ``size`` is the text's UTF-8 bytes and one.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    dimensions = dimensions or {
        "length": F.log2(F.octet_length(text) + 1.0),
        "source": F.col("source").cast("string"),
        "lang": F.col("lang").cast("string"),
    }
    axes = [f"x{d}" for d in range(len(dimensions))]
    raw = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)).alias("tie"),
        # Stored, as joins by a constant would not be joins by key.
        F.lit(0).alias("shard"),
        *(x.alias(axis) for axis, x in zip(axes, dimensions.values())),
    ).checkpoint()
    for axis in axes:
        if isinstance(raw.schema[axis].dataType, StringType):
            raw = rank_names(raw, axis)
    place = F.array(*(F.coalesce(F.col(axis).cast("double"), F.lit(0.0)) for axis in axes))
    raw = raw.withColumn("x", place).drop(*axes).checkpoint()
    count = range(len(dimensions))
    total, *ends = raw.agg(
        F.sum("size"), *(f(F.col("x")[d]) for d in count for f in (F.min, F.max))
    ).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    low, high = ends[::2], ends[1::2]
    scaled = [
        (F.col("x")[d] - F.lit(low[d])) / F.lit((high[d] - low[d]) or 1.0) if total else F.lit(0.0)
        for d in count
    ]
    rows = raw.withColumns({"x": F.array(*scaled), "shards": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards))):
        rows = _split(rows, len(dimensions)).checkpoint()
    return number_rows(rows, "shard", "tie").select("doc_id", "size", "text_crc32", "shard", "slot")
