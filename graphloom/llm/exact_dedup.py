"""Exact deduplication of texts by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage

#: Characters of a text that the second refinement step looks at.
PREFIX_CHARS = 200

#: Bits of the map of repeated (length, prefix) keys: 16 MB at most, at any input size.
MAP_BITS = 1 << 27


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", " ")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False
) -> DataFrame:
    """Group texts that are equal but for the amount of white space.

    Returns one row per row of ``docs``: ``(doc_id, keep_id, group_size, kept,
    text_sha256)``.  ``keep_id`` is the smallest id among the equal texts and
    ``kept`` tells whether this row has it.  NULL texts count as empty ones.
    A row without an id always stays, and so do repeats of the row that stays.

    Texts are grouped by length, then by the hash of a short prefix, then by
    the hash of all of it.  The first two steps are one aggregate over two
    numbers per row.  Its repeated keys go into a bit map of fixed size that is
    broadcast, so a text is hashed whole only if another one may equal it, and
    no text is ever shuffled.  A wrong hit in the map costs a hash and changes
    nothing.  ``text_sha256`` is therefore NULL for texts known to be unique;
    ``hash_all`` fills it for them too.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), normal_text(F.col(text_col)).alias("text")).withColumn(
        "key", F.pmod(F.xxhash64(F.length("text"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS))), F.lit(MAP_BITS))
    )
    repeated = keyed.groupBy("key").count().where("count > 1")
    bit_map = cut_lineage(
        repeated.groupBy(F.bitmap_bucket_number("key").alias("slot")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("bits")
        ),
        "repeated-prefixes",
    )
    marked = keyed.join(F.broadcast(bit_map), F.bitmap_bucket_number("key") == F.col("slot"), "left")
    again = F.coalesce(_bit(F.col("bits"), F.bitmap_bit_position("key")), F.lit(False))
    digest = F.sha2("text", 256)
    hashed = cut_lineage(
        marked.select("doc_id", again.alias("again"), (digest if hash_all else F.when(again, digest)).alias("text_sha256")),
        "text-hashes",
    )
    groups = cut_lineage(
        hashed.where("again")
        .groupBy(F.col("text_sha256").alias("digest"))
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "text-groups",
    )
    grouped = hashed.where("again").join(groups, F.col("text_sha256") == F.col("digest"), "left")
    alone = hashed.where("not again").select("*", F.lit(None).alias("keep_id"), F.lit(1).alias("group_size"))
    return grouped.drop("digest").unionByName(alone).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _bit(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` of a binary bit map is set."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, without later copies of a text.

    Rows that share an id go only if all of them are copies, so no text is lost.
    """
    copies = exact_groups(docs, id_col, text_col).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return docs.join(copies.where("not kept").select(F.col("doc_id").alias(id_col)), id_col, "left_anti")
