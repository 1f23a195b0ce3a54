"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are equal when they are identical after deleting ASCII white space; a
null text counts as empty.  Candidates are narrowed in three steps: groups of
equal normalised length, then of equal prefix hash, then of equal full hash.
Only documents left in a group after the second step have their whole content
hashed.

Texts never cross the network.  The groups left after the second step reach
the scan as a table of at most ``2 ** FILTER_BITS`` hash buckets, a size that
does not depend on the data; a document in a bucket by chance is merely hashed
without need.  Rows are exchanged as ids and hashes: groups are counted by
partial aggregation, and the largest ones' results are sent to their members.

Of each group the row with the most code points stays, then the one with the
smallest ``doc_id``; a null id comes last.  Rows repeated under one id count
each time and share the outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.hot_keys import join_group_facts
from roadwatch.sources.storage import shared_dir

WHITESPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 256
FILTER_BITS = 17


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for space in WHITESPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept``.

    With ``digest`` the SHA-256 of every normalised text is added, which means
    hashing documents without copies too.
    """
    shared_dir(docs.sparkSession)
    text = docs.select(
        "doc_id",
        normalised(F.col("text")).alias("content"),
        F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).alias("n_chars"),
    )
    length = F.length("content")
    prefix = F.xxhash64(length, F.substring("content", 1, PREFIX_CHARS))

    # Step 1 and 2: lengths, then prefixes, that occur more than once.
    sketch = text.select(length.alias("length"), prefix.alias("prefix"))
    prefixes = sketch.groupBy("length", "prefix").agg(F.count("*").alias("n"))
    lengths = prefixes.groupBy("length").agg(F.sum("n").alias("same_length"))
    shared = (
        prefixes.join(lengths.where("same_length > 1"), "length")
        .where("n > 1")
        .select(F.pmod("prefix", F.lit(1 << FILTER_BITS)).alias("bucket"))
        .distinct()
    )

    # Step 3: full hashes of the documents left.
    full = F.sha2("content", 256)
    left = text.withColumn("bucket", F.pmod(prefix, F.lit(1 << FILTER_BITS))).join(
        F.broadcast(shared.withColumn("left", F.lit(True))), "bucket", "left"
    )
    hashed = left.select(
        "doc_id",
        "n_chars",
        F.when(F.col("left"), full).alias("full_hash"),
        *([full.alias("text_sha256")] if digest else []),
    ).checkpoint()
    best = F.struct(F.col("n_chars"), -F.col("doc_id"))
    groups = (
        hashed.where("full_hash IS NOT NULL")
        .groupBy("full_hash")
        .agg(F.max_by("doc_id", best).alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    found = join_group_facts(hashed, groups, "full_hash", size="n")
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        *(["text_sha256"] if digest else []),
    )
