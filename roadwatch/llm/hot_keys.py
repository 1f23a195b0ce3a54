"""Hashes of rows, and joins that stay balanced when one group holds many of them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups whose facts are sent to every executor; no larger number is ever sent.
SENT_GROUPS = 1000


def row_hash(rows: DataFrame) -> Column:
    """A hash of the whole row, but for maps, which have no order to hash in."""
    fields = [field.name for field in rows.schema if "map<" not in field.dataType.simpleString()]
    return F.xxhash64(*(F.col(f"`{name.replace('`', '``')}`") for name in fields))


def join_group_facts(
    rows: DataFrame, groups: DataFrame, key: str, size: str, row_id: str = "doc_id"
) -> DataFrame:
    """Add to ``rows``, told apart by ``row_id``, what ``groups`` knows of their
    key: one row per key, with ``size`` counting its members; null if unknown.

    The largest groups reach the rows by broadcast.  Their members then leave
    the exchange by key alone: they are dealt out by a hash of their id, and so
    are the rows without a key.
    """
    facts = [name for name in groups.columns if name != key]
    largest = groups.orderBy(F.desc(size), key).limit(SENT_GROUPS)
    sent = largest.select(key, F.struct(*facts).alias("sent_facts"))
    kind = rows.schema[key].dataType
    by_key = F.col(key).isNotNull() & F.col("sent_facts").isNull()
    dealt = F.when(by_key, F.col(key)).otherwise(F.xxhash64(row_id).cast(kind))
    marked = rows.join(F.broadcast(sent), key, "left").withColumn("dealt_key", dealt)
    rest = groups.select(F.col(key).alias("dealt_key"), F.struct(*facts).alias("own_facts"))
    found = marked.join(rest, "dealt_key", "left").withColumn(
        "sent_facts", F.coalesce("sent_facts", F.when(F.col(key).isNotNull(), F.col("own_facts")))
    )
    return found.select(*rows.columns, *(F.col(f"sent_facts.{name}").alias(name) for name in facts))
