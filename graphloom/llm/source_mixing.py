"""Mixing of sources to target weights by nested hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, cut_lineage_counting

#: No source, and so no document, is repeated more often than this.
MOST_COPIES = 3

#: A document's place is a 63-bit hash of its id.  Each step of the search
#: looks at the digit that starts at this bit.
_DIGITS = (47, 31, 15, 0)
_LAST_PLACE = 2**63 - 1

#: Searches for the document at which a source's budget runs out.
_SEARCHES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A join key that keeps the NULL source apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def place(doc_id: Column) -> Column:
    """Where a document lies between 0 and 2**63, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sizes`` has one row ``(key, source_size, weight)`` per source.  The
    sources share the sum of all sizes by weight, but no target passes
    ``MOST_COPIES`` times its source's size; what is above is shared again
    among the others.  In order of size per weight the sources at their limit
    come first, so one running sum finds the common rate of the rest.

    The windows here see one row per source, never documents.
    """
    place_in_order = F.struct(F.col("source_size") / F.col("weight"), "key")
    order = Window.orderBy(place_in_order)
    limit = F.col("source_size") * MOST_COPIES
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rated = sizes.withColumn("rate", left / F.sum("weight").over(after))
    free = F.when(F.col("rate") * F.col("weight") <= limit, F.col("rate"))
    first_free = F.min_by(free, F.when(free.isNotNull(), place_in_order)).over(everyone)
    return rated.select(
        *sizes.columns, F.least(limit.cast("double"), F.coalesce(first_free, F.lit(0.0)) * F.col("weight")).alias("target")
    )


def mixing_plan(sized: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Decide, with a few numbers per source, which documents the mix takes.

    ``sized`` has one row ``(key, size, place)`` per document.  ``weights`` has
    ``(key, weight)``; without it the sources, in order of name and NULL last,
    weigh 1, 2, 3 and so on again.  Returns one row per source: ``(key,
    source_size, target, copies, cut, skipped)``.  Every document is taken
    ``copies`` times, and once more if its place is ``cut`` at most and not
    among the few ``skipped`` ones.

    Places are hashes, so a threshold on them selects at random without
    sorting.  The threshold is where the source's budget runs out.  The
    document there seldom fits exactly, so the search goes on behind it with
    what is left, ``_SEARCHES`` times, and the nearest sum found wins.
    """
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    if weights is None:
        by_name = Window.orderBy(F.col("key") == "-", "key")
        totals = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    else:
        totals = totals.join(weights, "key")
    none = F.array().cast("array<bigint>")
    plan = (
        source_targets(totals)
        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("skipped", none)
        .withColumn("skipped_size", F.lit(0).cast("long"))
        .withColumn("best", _choice(F.col("budget"), F.lit(-1), none))
        .withColumn("left", F.col("budget"))
    )
    for _ in range(_SEARCHES):
        plan = cut_lineage(plan, "mixing-plan")
        behind = F.coalesce(F.try_element_at("skipped", F.lit(-1)), F.lit(-1))
        ahead = sized.join(plan.select("key", behind.alias("behind")), "key").where("place > behind").drop("behind")
        end = _budget_end(ahead, plan.select("key", "left"))
        found, skipped = F.col("at").isNotNull(), F.col("skipped")
        with_next = F.array_append("skipped", F.col("at"))
        options = F.when(
            found,
            F.array(
                F.col("best"),
                _choice(F.col("end_size") - F.col("end_left"), F.col("at"), skipped),
                _choice(F.col("end_left"), F.col("at"), with_next),
            ),
        ).otherwise(
            # The budget outlasts the source: everything that was not skipped fits.
            F.array(
                F.col("best"),
                _choice(F.col("budget") - F.col("source_size") + F.col("skipped_size"), F.lit(_LAST_PLACE), skipped),
            )
        )
        plan = plan.join(end, "key", "left").select(
            "key",
            "source_size",
            "target",
            "copies",
            "budget",
            F.when(found, with_next).otherwise(skipped).alias("skipped"),
            (F.col("skipped_size") + F.coalesce("end_size", F.lit(0))).alias("skipped_size"),
            F.array_min(options).alias("best"),
            F.coalesce("end_left", "left").alias("left"),
        )
    chosen = plan.select("key", "source_size", "target", "copies", "best.cut", "best.skipped")
    return cut_lineage(chosen, "mixing-plan")


def _choice(error: Column, cut: Column, skipped: Column) -> Column:
    """A selection and how many words it misses the budget by; the least is best."""
    return F.struct(
        F.abs(error).cast("double").alias("error"), cut.cast("long").alias("cut"), skipped.alias("skipped")
    )


def _budget_end(ahead: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the document at which each source's budget runs out, in order of place.

    Sizes are summed by source and digit of the place.  A running sum over that
    histogram finds the digit in which the budget ends, and only documents with
    that digit are summed again by their next one.  Returns ``(key, at,
    end_size, end_left)``: its place, its size and the budget left before it.
    """
    for shift in _DIGITS:
        digit = F.shiftright("place", shift)
        histogram = (
            ahead.groupBy("key", digit.alias("digit"))
            .agg(F.sum("size").alias("size"), F.min("place").alias("at"), F.max("place").alias("last"))
            .where("size > 0")
        )
        below = F.sum("size").over(Window.partitionBy("key").orderBy("digit")) - F.col("size")
        ends = (
            histogram.withColumn("below", below)
            .join(budgets, "key")
            .where("below <= left and left < below + size")
            .withColumn("left", F.col("left") - F.col("below"))
        )
        ends, unsettled = cut_lineage_counting(ends, F.col("at") != F.col("last"), "mixing-budget-end")
        if not unsettled:
            break
        budgets = ends.select("key", "left")
        ahead = ahead.join(ends.select("key", F.col("digit").alias("end")), "key").where(digit == F.col("end")).drop("end")
    return ends.select("key", "at", F.col("size").alias("end_size"), F.col("left").alias("end_left"))


def times_taken(where: Column) -> Column:
    """How often the mix takes a document, from its source's row of the plan."""
    more = (where <= F.col("cut")) & ~F.array_contains("skipped", where)
    return F.col("copies") + more.cast("int")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: DataFrame | None = None,
) -> DataFrame:
    """One row per document: ``(doc_id, size, source_size, target, taken)``.

    ``size`` counts words, ``target`` is the words wanted from the document's
    source and ``taken`` the words that the mix takes of it: its size times the
    number of its copies, 0 to ``MOST_COPIES``.  The copies of a source sum to
    its target but for a part of one document.  A NULL text has size 0
    and a NULL source is a source.  Documents are chosen by the hash of their
    id, so reruns agree, and rows that share an id (or have none) are taken or
    left together.
    """
    sized = cut_lineage(sized_documents(docs, id_col, text_col, source_col), "document-sizes")
    taken = F.col("size") * times_taken(F.col("place"))
    return sized.join(mixing_plan(sized, weights), "key").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def sized_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``(doc_id, key, size, place)`` per document: its source's key, word count and place."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        source_key(F.col(source_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"),
        place(F.col(id_col)).alias("place"),
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: DataFrame | None = None,
) -> DataFrame:
    """The mix itself: each row of ``docs``, columns unchanged, as often as it is taken."""
    sized = cut_lineage(sized_documents(docs, id_col, text_col, source_col).drop("doc_id"), "document-sizes")
    plan = mixing_plan(sized, weights)
    whole = docs.select(
        F.struct("*").alias("document"), source_key(F.col(source_col)).alias("key"), place(F.col(id_col)).alias("place")
    )
    copies = whole.join(plan, "key").withColumn("times", times_taken(F.col("place")).cast("int"))
    return copies.select("document", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("document.*")
