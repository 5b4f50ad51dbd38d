"""How text filters act together: what each removes, in every order in which they could run.

A document is described by the set of filters that it fails. From the number of documents for each
such set follow the removals of every coalition of filters, and from those everything else: a step
removes what its filters so far remove together, less what the earlier ones removed. A filter's
fair share (its Shapley value) is the least-squares fit of the coalitions' removals by one number
per filter, weighted by coalition size and bound to add up to the removals of all filters.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migrakit.llm.common import read_documents

_SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
COALITIONS = range(1 << len(FILTERS))


def share_weights(filters: int = len(FILTERS)) -> list[list[Fraction]]:
    """Per filter, the factor of each coalition's removals in its fair share.

    Solves the normal equations of the weighted least squares, with one more row and column for
    the bound, for all coalitions at once and in fractions.
    """
    everyone = (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 1 + everyone + 1) for _ in range(filters + 1)]
    for coalition in range(1, everyone):
        members = [i for i in range(filters) if coalition >> i & 1]
        weight = Fraction(filters - 1, comb(filters, len(members)) * len(members) * (filters - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][filters + 1 + coalition] += weight
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][filters + 1 + everyone] = Fraction(1)
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[filters + 1 :] for row in rows[:filters]]


def failed_filters(text: Column) -> Column:
    """Filters A to D that a text fails, as bits.

    A: under 50 words. B: under 65 % of the words distinct. C: over 5 % of the characters in A-Z.
    D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    fails = [
        count < 50,
        100 * distinct < 65 * count,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step, with what that step removes.

    Filters A to D are those of ``failed_filters``; E removes documents whose text a smaller doc_id
    has anywhere in the table. NULL texts and sources count as empty, a NULL doc_id as the largest.
    Rows that repeat both doc_id and text count as copies of each other. Documents without a
    label are neither good nor toxic; of several labels for one doc_id, any 1 counts. No documents
    give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        F.col("doc_id").alias("doc"),
        F.coalesce("source", F.lit("")).alias("part"),
        failed_filters(text).alias("fails"),
        F.sha2(text, 256).alias("digest"),
    )
    marked = rows.join(marks, F.col("doc") == F.col("labelled_id"), "left").fillna(0, ["good", "toxic"])
    # Copies fall together before they are compared, so a text on many rows stays small.
    alike = marked.groupBy("digest", "part", "fails", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc").isNull(), "doc")).alias("first")
    )
    is_first = (F.row_number().over(Window.partitionBy("digest").orderBy("first")) == 1).cast("int")
    split = alike.withColumn("originals", is_first).select(
        "part", "good", "toxic",
        F.inline(
            F.array(
                F.struct(F.col("fails"), F.col("originals").cast("long").alias("n")),
                F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
            )
        ),
    )

    def removed(count: Column) -> Column:
        """The removals of every coalition."""
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(c) != 0, count).otherwise(0)) for c in COALITIONS])

    alone = [F.sum(F.when(F.col("fails") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(FILTERS))]
    parts = split.groupBy("part").agg(
        F.sum("n").alias("documents"),
        removed(F.col("n")).alias("all"),
        removed(F.col("n") * F.col("good")).alias("good"),
        removed(F.col("n") * F.col("toxic")).alias("toxic"),
        F.array(*alone).alias("alone"),
    )
    orders = factorial(len(FILTERS))
    shares = [
        sum((int(orders * weight) * F.col("all")[c] for c, weight in enumerate(row) if weight), F.lit(0))
        for row in share_weights()
    ]
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            after = before | 1 << number
            steps.append(f"('{''.join(FILTERS[i] for i in order)}', {step}, {number}, {before}, {after})")
            before = after
    places = F.expr(f"array({', '.join(steps)})").cast(
        "array<struct<filter_order: string, step: int, number: int, before: int, after: int>>"
    )
    here = F.col("all")[F.col("after")] - F.col("all")[F.col("before")]
    return parts.withColumn("shares", F.array(*shares)).select("*", F.inline(places)).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.col("all")[F.col("after")]).alias("kept"),
        here.alias("removed"),
        (F.col("all")[F.col("after") - F.col("before")] - here).alias("redundant"),
        F.col("alone")[F.col("number")].alias("unique_fails"),
        (F.col("good")[F.col("after")] - F.col("good")[F.col("before")]).alias("good_lost"),
        (F.col("toxic")[F.col("after")] - F.col("toxic")[F.col("before")]).alias("toxic_lost"),
        F.col("shares")[F.col("number")].cast("long").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
