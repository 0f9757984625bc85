"""The browsable catalogue: display categories plus the junk and price filters.

The filter has four parts over cleaned rows:

* A, the global price band (both bounds exclusive);
* B, the stored category is one of the whitelisted values;
* C, the lower-cased name mentions a TV or tablet word (rescue);
* D, junk rules: accessory start terms, blocked keywords, name length,
  the classified-ad price band and address-like substrings.

``as_served`` keeps the API's operator precedence, ``(A and B) or (C and D)``,
under which whitelisted rows skip the junk rules. ``strict`` applies every
rule to every row, ``A and (B or C) and D``. ``whole_words`` is strict with
every blocklist term matched literally as a whole word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.categories import OTHER, virtual_category
from pricelens.functions.text import contains_any, matches_any
from pricelens.rules import CatalogRules

MODES = ("as_served", "strict", "whole_words")


def with_virtual_category(df: DataFrame) -> DataFrame:
    return df.withColumn("virtual_category", virtual_category(F.col("name"), F.col("category")))


def rule_parts(rules: CatalogRules, whole_words: bool = False) -> dict[str, Column]:
    """Named predicates of the catalogue filter, in funnel order."""
    name = F.col("name")
    lname = F.lower(name)
    price = F.col("price")
    parts = {
        "price_band": (price > rules.price_low) & (price < rules.price_high),
        "whitelist": F.col("category").isin(*rules.whitelist),
        "rescue": contains_any(lname, rules.rescue_words),
        "start_terms": ~matches_any(lname, rules.terms("start_terms"), at_start=True),
    }
    if whole_words:
        blocked = (matches_any(lname, rules.terms("bounded_terms"), bounded=True, literal=True)
                   | matches_any(lname, rules.terms("unbounded_terms"), bounded=True, literal=True))
        substrings = matches_any(lname, rules.terms("api_substrings"), bounded=True, literal=True)
    else:
        blocked = (matches_any(lname, rules.terms("bounded_terms"), bounded=True)
                   | matches_any(lname, rules.terms("unbounded_terms")))
        substrings = matches_any(lname, rules.terms("api_substrings"))
    parts["keywords"] = ~blocked
    parts["length"] = F.length(name) < rules.max_name_length
    parts["source_band"] = ((F.col("source") != rules.band_source)
                            | price.between(rules.band_low, rules.band_high))
    parts["substrings"] = ~substrings
    return parts


def junk_rules(parts: dict[str, Column]) -> Column:
    return (parts["start_terms"] & parts["keywords"] & parts["length"]
            & parts["source_band"] & parts["substrings"])


def catalog_condition(rules: CatalogRules, mode: str = "as_served") -> Column:
    """The row condition of the catalogue (without the display-category test)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    parts = rule_parts(rules, whole_words=(mode == "whole_words"))
    d = junk_rules(parts)
    if mode == "as_served":
        return (parts["price_band"] & parts["whitelist"]) | (parts["rescue"] & d)
    return parts["price_band"] & (parts["whitelist"] | parts["rescue"]) & d


def build_catalog(cleaned: DataFrame, rules: CatalogRules, mode: str = "as_served") -> DataFrame:
    """Cleaned rows that pass the filter, with their display category; Other dropped.

    Pure filters and projections over the cleaned table: no shuffle.
    """
    cond = catalog_condition(rules, mode)
    return (with_virtual_category(cleaned)
            .filter(F.coalesce(cond, F.lit(False)) & (F.col("virtual_category") != OTHER)))


FUNNEL_STAGES = ("all", "price_band", "category", "start_terms", "keywords", "length",
                 "source_band", "substrings", "virtual_category")


def filter_funnel(cleaned: DataFrame, rules: CatalogRules) -> DataFrame:
    """Rows and distinct (name, source) products left after each cumulative stage.

    One pass: each row gets the number of the first stage it fails, then one
    aggregate counts survivors per stage; distinct products are counted once
    per (stage reached, product).
    """
    parts = rule_parts(rules)
    tests = [F.lit(True), parts["price_band"], parts["whitelist"] | parts["rescue"],
             parts["start_terms"], parts["keywords"], parts["length"], parts["source_band"],
             parts["substrings"], F.col("virtual_category") != OTHER]
    # reached: the highest stage k whose tests 1..k all hold
    cum = F.lit(True)
    level = F.lit(1)
    for k in range(2, len(tests) + 1):
        cum = cum & F.coalesce(tests[k - 1], F.lit(False))
        level = F.when(cum, F.lit(k)).otherwise(level)
    staged = with_virtual_category(cleaned).select(
        level.alias("reached"), F.col("name"), F.col("source"))
    # Rows per stage: rows with reached >= stage. Products: distinct pairs with reached >= stage.
    per_product = (staged.groupBy("name", "source")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("reached").alias("best")))
    per_level = (staged.groupBy("reached").agg(F.count(F.lit(1)).alias("rows"))
                 .join(per_product.groupBy(F.col("best").alias("reached"))
                       .agg(F.count(F.lit(1)).alias("products")), "reached", "full_outer"))
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"))
                       for i, s in enumerate(FUNNEL_STAGES)])
    # per_level has at most nine rows; expanding it to stages is tiny.
    expanded = (per_level
                .select(F.inline(stages), F.col("reached"),
                        F.coalesce("rows", F.lit(0)).alias("rows"),
                        F.coalesce("products", F.lit(0)).alias("products"))
                .filter(F.col("reached") >= F.col("stage_no"))
                .groupBy("stage_no", "stage")
                .agg(F.sum("rows").alias("rows"), F.sum("products").alias("products")))
    full = (F.broadcast(cleaned.sparkSession.createDataFrame(
        [(i + 1, s) for i, s in enumerate(FUNNEL_STAGES)], "stage_no int, stage string"))
        .join(expanded, ["stage_no", "stage"], "left")
        .select("stage_no", "stage", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("products", F.lit(0)).cast("long").alias("products")))
    # Nine aggregated rows: a global window here is trivially small.
    w = Window.orderBy("stage_no")
    return full.select(
        "stage_no", "stage", "rows", "products",
        F.coalesce(F.lag("rows").over(w) - F.col("rows"), F.lit(0)).cast("long").alias("excluded"))


def rule_diff(cleaned: DataFrame, rules: CatalogRules) -> DataFrame:
    """Distinct names a substring-only keyword blocklist rejects but the
    word-boundary version keeps: the false positives the boundary recovers."""
    lname = F.lower(F.col("name"))
    bounded, unbounded = rules.terms("bounded_terms"), rules.terms("unbounded_terms")
    strict = matches_any(lname, bounded) | matches_any(lname, unbounded)
    relaxed = matches_any(lname, bounded, bounded=True) | matches_any(lname, unbounded)
    return (cleaned.filter(F.col("name").isNotNull() & strict & ~relaxed)
            .select("name").distinct())


def exclude_substrings(df: DataFrame, terms: list[str], case_sensitive: bool = False,
                       column: str = "name") -> DataFrame:
    """Drop rows whose text contains any of ``terms`` (plain substrings)."""
    from pricelens.functions.text import contains_any
    text = F.col(column) if case_sensitive else F.lower(F.col(column))
    chosen = list(terms) if case_sensitive else [t.lower() for t in terms]
    return df.filter(~F.coalesce(contains_any(text, chosen), F.lit(False)))


def name_length_filter(df: DataFrame, limit: int = 300, inverse: bool = False) -> DataFrame:
    """Names shorter than ``limit`` characters, or with ``inverse`` the rows
    such a limit would remove."""
    short = F.length("name") < limit
    return df.filter(~short if inverse else short)
