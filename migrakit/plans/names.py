"""Names that are equal but for a typing error or two.

Two names within two edits of each other become equal when up to two letters are taken out of each.
So every name is listed under all its shortened forms, and only names that share one are compared.
Long names have too many of those: they are listed under their first and last letters instead, one
letter taken out, since one of these ends has at most one of the two edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migrakit.functions.text import clean_text
from migrakit.plans.common import sql_lookup, sql_trim, union_all

_LONG = 32  # from this length on, names are listed by their ends
_END = 15
MOST_EDITS = 2
LETTERS_PER_EDIT = 5


def _shortened(text: Column) -> Column:
    """The text without one letter, for every letter."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _shared_forms(text: Column) -> Column:
    """Forms of which two names within the allowed edits share at least one."""
    length = F.char_length(text)
    once = _shortened(text)
    short = F.when(length < MOST_EDITS * LETTERS_PER_EDIT, once).otherwise(
        F.concat(once, F.flatten(F.transform(once, _shortened)))
    )
    front, back = F.substring(text, F.lit(1), F.lit(_END)), F.substring(text, length - _END + 1, F.lit(_END))
    ends = F.concat(
        F.transform(_shortened(front), lambda f: F.concat(F.lit("<"), f)), F.transform(_shortened(back), lambda b: F.concat(F.lit(">"), b))
    )
    nothing = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(
            F.when(length < _LONG + MOST_EDITS, F.concat(F.array(text), short)).otherwise(nothing),
            F.when(length >= _LONG, ends).otherwise(nothing),
        )
    )


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of an entity within 2 edits, and 1 edit per 5 letters, ignoring case.

    ``names`` holds (entity, name, in_target), repeats allowed; NULL names take no part. Each pair
    comes once, ``name_a`` first in code point order, with whether the target has each name.
    """
    known = names.where(F.col("name").isNotNull()).groupBy("entity", "name").agg(F.max("in_target").alias("in_target"))
    known = known.withColumn("folded", F.lower("name"))
    folded = known.select("entity", "folded").distinct().where(F.char_length("folded") >= LETTERS_PER_EDIT)
    folded = folded.withColumn("hash", F.xxhash64("entity", "folded"))
    # A name has hundreds of forms, so only hashes of both are listed. Names that share a hash by chance
    # are told apart by their distance. The planner takes this list for as small as the names: no broadcast.
    listed = folded.select(F.explode(_shared_forms(F.col("folded"))).alias("form"), "entity", "hash")
    listed = listed.select(F.xxhash64("entity", "form").alias("form"), "hash")
    pairs = (
        listed.withColumnRenamed("hash", "hash_a")
        .join(listed.withColumnRenamed("hash", "hash_b").hint("merge"), "form")
        .where("hash_a < hash_b")
        .select("hash_a", "hash_b")
        .distinct()
    )
    one, other = (folded.select(F.col("hash").alias(f"hash_{x}"), F.struct("entity", "folded").alias(x)) for x in "ab")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    shorter = F.least(F.char_length("folded_a"), F.char_length("folded_b"))
    near = (
        pairs.join(one, "hash_a")
        .join(other, "hash_b")
        .where("a.entity = b.entity")
        .select("a.entity", low["folded"].alias("folded_a"), high["folded"].alias("folded_b"))
        .withColumn("distance", F.levenshtein("folded_a", "folded_b", MOST_EDITS))
        .where((F.col("distance") >= 0) & (F.col("distance") * LETTERS_PER_EDIT <= shorter))
    )
    same = known.select("entity", F.col("folded").alias("folded_a"), F.col("folded").alias("folded_b"), F.lit(0).alias("distance")).distinct()
    first, second = (known.select("entity", F.col("folded").alias(f"folded_{x}"), F.struct("name", "in_target").alias(x)) for x in "ab")
    pairs = near.unionByName(same).join(first, ["entity", "folded_a"]).join(second, ["entity", "folded_b"])
    pairs = pairs.where((F.col("distance") > 0) | (F.col("a.name") < F.col("b.name")))
    return pairs.select(
        "entity", low["name"].alias("name_a"), high["name"].alias("name_b"), "distance",
        low["in_target"].alias("a_in_target"), high["in_target"].alias("b_in_target"),
    )


def party_names(legacy: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Trimmed names of producers and clients on both sides: (entity, name, in_target)."""
    sides = [
        ("producer", legacy["producer"], "producer_name", False),
        ("producer", target["producer"], "name", True),
        ("client", legacy["client"], "client_name", False),
        ("client", target["client"], "name", True),
    ]
    return union_all(
        [df.select(F.lit(e).alias("entity"), clean_text(c).alias("name"), F.lit(t).alias("in_target")) for e, df, c, t in sides]
    )


# Reference SQL (DuckDB): every pair compared.
SIMILAR_NAMES_SQL = f"""
WITH parties AS (
       SELECT 'producer' AS entity, {sql_trim('producer_name')} AS name, false AS t FROM legacy_producer
       UNION ALL SELECT 'client', {sql_trim('client_name')}, false FROM legacy_client
       UNION ALL SELECT 'producer', {sql_trim('name')}, true FROM {sql_lookup('target', 'producer')}
       UNION ALL SELECT 'client', {sql_trim('name')}, true FROM {sql_lookup('target', 'client')}),
     known AS (SELECT entity, name, bool_or(t) AS t, lower(name) AS f FROM parties WHERE name IS NOT NULL GROUP BY entity, name)
SELECT a.entity, a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.f, b.f) AS INTEGER) AS distance, a.t AS a_in_target, b.t AS b_in_target
FROM known a JOIN known b ON a.entity = b.entity AND a.name < b.name AND abs(length(a.f) - length(b.f)) <= 2
WHERE levenshtein(a.f, b.f) <= 2 AND 5 * levenshtein(a.f, b.f) <= least(length(a.f), length(b.f))
"""
