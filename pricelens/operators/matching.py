"""The same product at different retailers, recognised by the words of its title.

Two titles match when the words they share are a large part of all their words.
No two titles are compared for that. Every title is listed under each group of
its words that is large enough to be all that it shares with a match. Under one
such group only the best offer of each retailer and title length is kept, so a
title finds its best match by looking up its own groups, however many titles
are alike.

Words that stand in exactly the same titles, as those of a phrase pasted into
many of them, are taken as one unit with their number as its weight. That keeps
the number of groups small for long titles too. Titles for which it would still
be large are compared with those that share one of their rarest words.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import fold_accents
from pricelens.operators.common import stored

MOST_GROUPS = 4096


def title_words(title: Column) -> Column:
    """The distinct runs of ASCII letters and digits of a title, without case and accents."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(fold_accents(F.lower(title)), F.lit("[a-z0-9]+"), F.lit(0))))


def _room(size: Column, similarity: float) -> Column:
    """How many words of a title of ``size`` words a match can lack."""
    return F.floor(size * (1 - similarity) + 1e-9).cast("int")


def _most_units() -> list[int]:
    """For each number of units that may be left out, the most units with at most ``MOST_GROUPS`` groups."""
    limits = [1 << 20]
    while limits[-1] > len(limits):
        limits.append(max(n for n in range(MOST_GROUPS) if sum(comb(n, i) for i in range(len(limits) + 1)) <= MOST_GROUPS))
    return limits


def _units(titles: DataFrame) -> DataFrame:
    """``titles`` (id, words) with ``units``: two hashes and the weight of each set of words with the same titles."""
    words = titles.select("id", F.explode("words").alias("word"))
    # Equal sums of two hashes over the titles of a word mean the same titles.
    of_title = [F.xxhash64("id", F.lit(i)).cast("decimal(38,0)") for i in (1, 2)]
    places = words.groupBy("word").agg(F.count("*").alias("n"), F.sum(of_title[0]).alias("s1"), F.sum(of_title[1]).alias("s2"))
    unit = F.struct(F.xxhash64("n", "s1", "s2").alias("h1"), F.xxhash64("s2", "s1", "n").alias("h2"))
    return (words.join(places.select("word", unit.alias("unit")), "word").groupBy("id", "unit").agg(F.count("*").cast("int").alias("weight"))
            .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("unit.h1", "unit.h2", "weight"))).alias("units")))


def _groups(units: Column, room: Column) -> Column:
    """All groups of units that leave out words up to ``room``, each as two hashes and the number of words left out."""
    none = F.array(F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"), F.lit(0).alias("lost")))

    def with_unit(groups: Column, unit: Column) -> Column:
        kept = F.transform(groups, lambda g: F.struct(
            g["h1"].bitwiseXOR(unit["h1"]).alias("h1"), g["h2"].bitwiseXOR(unit["h2"]).alias("h2"), g["lost"].alias("lost")))
        lost = F.transform(groups, lambda g: F.struct(g["h1"].alias("h1"), g["h2"].alias("h2"), (g["lost"] + unit["weight"]).alias("lost")))
        return F.concat(kept, F.filter(lost, lambda g: g["lost"] <= room))

    return F.aggregate(units, none, with_unit)


def _by_groups(titles: DataFrame, similarity: float) -> DataFrame:
    """Matches (id, other_retailer, match) among titles with few groups."""
    groups = titles.select("id", "retailer", "size", "offer", F.explode(_groups(F.col("units"), _room(F.col("size"), similarity))).alias("group"))
    groups = groups.select("id", "retailer", "size", "offer", "group.h1", "group.h2", (F.col("size") - F.col("group.lost")).alias("common"))
    best = groups.groupBy("h1", "h2", F.col("retailer").alias("other_retailer"), F.col("size").alias("other_size")).agg(F.min("offer").alias("offer"))
    share = F.col("common") / (F.col("size") + F.col("other_size") - F.col("common"))
    return groups.drop("offer").join(best, ["h1", "h2"]).filter(
        (F.col("retailer") != F.col("other_retailer")) & (share >= similarity)).select(
        "id", "other_retailer", F.struct((-share).alias("share"), "offer").alias("match"))


def _by_rare_words(wide: DataFrame, titles: DataFrame, similarity: float) -> DataFrame:
    """Matches of ``wide`` titles with all titles, in both directions, by comparing those that share a rare word."""
    words = titles.select("id", F.explode("words").alias("word"))
    usual = words.groupBy("word").agg(F.count("*").alias("n"))
    ordered = words.join(usual, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by_rarity"))
    rare = titles.join(ordered, "id").withColumn("rare", F.explode(F.slice(
        F.col("by_rarity.word"), F.lit(1), _room(F.col("size"), similarity) + 1))).drop("by_rarity", "units")
    left = rare.join(wide.select("id"), "id", "left_semi")
    right = rare.select(*[F.col(c).alias(f"other_{c}") for c in ("id", "retailer", "size", "words", "offer")], "rare")
    common = F.size(F.array_intersect("words", "other_words"))
    share = common / (F.col("size") + F.col("other_size") - common)
    pairs = left.join(right, "rare").filter((F.col("retailer") != F.col("other_retailer")) & (share >= similarity))

    def one_way(id_col: str, retailer: str, offer: str) -> Column:
        return F.struct(F.col(id_col).alias("id"), F.col(retailer).alias("other_retailer"),
                        F.struct((-share).alias("share"), F.col(offer).alias("offer")).alias("match"))

    return pairs.select(F.inline(F.array(one_way("id", "other_retailer", "other_offer"), one_way("other_id", "retailer", "offer"))))


def price_gap(cleaned: DataFrame, similarity: float = 0.7) -> DataFrame:
    """For every product and other retailer, the product there whose title is most alike, and the price gap.

    Alikeness is the share of common words among the words of either title, at
    least ``similarity``; ties go to the lowest price, then the smallest
    product_id. Short and long labels of a retailer ('souk', 'souk.example')
    are one. Products without a source or without words in their title match
    nothing.
    """
    words = title_words(F.col("name"))
    rows = cleaned.filter(F.col("source").isNotNull()).select(
        "product_id", "price", F.substring_index("source", ".", 1).alias("retailer"), words.alias("words")).filter(F.size("words") > 0)
    rows = rows.withColumn("id", F.sha2(F.concat_ws(" ", "retailer", F.array_join("words", " ")), 256))
    titles = rows.groupBy("id").agg(F.first("retailer").alias("retailer"), F.first("words").alias("words"),
                                    F.min(F.struct("price", "product_id")).alias("offer")).withColumn("size", F.size("words"))
    titles = stored(titles.join(_units(titles), "id"), "title-words")
    limits = F.array(*map(F.lit, _most_units()))
    narrow = F.size("units") <= F.get(limits, F.least(_room(F.col("size"), similarity), F.size(limits) - 1))
    matches = _by_groups(titles.filter(narrow), similarity)
    wide = titles.filter(~narrow)
    if not wide.isEmpty():
        matches = matches.union(_by_rare_words(wide, titles, similarity))
    best = matches.groupBy("id", "other_retailer").agg(F.min("match").alias("match"))
    gap = F.col("match.offer.price") - F.col("price")
    return rows.join(best, "id").select(
        "product_id", "other_retailer", F.col("match.offer.product_id").alias("other_product_id"), (-F.col("match.share")).alias("share"),
        "price", F.col("match.offer.price").alias("other_price"), gap.alias("gap"), (100 * gap / F.col("price")).alias("gap_pct"))
