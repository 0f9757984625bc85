"""Listing extraction from stored pages.

Each page is parsed once inside a ``mapInPandas`` task (pages are
independent, so the work spreads over all partitions without a shuffle).
The tasks emit raw text fields; prices, ratings and JSON are parsed by
Spark column expressions, and the cross-page first-appearance rule of the
product grid is a combinable aggregate.
"""

from __future__ import annotations

import json
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.categories import category_from_name
from pricelens.functions.parsing import parse_price, parse_rating
from pricelens.functions.text import blank_to_null
from pricelens.operators.ingest import Retailers
from pricelens.rules import CatalogRules

PROFILES = ("product_cards", "search_results", "product_grid", "jsonld_offers")

ITEM_SCHEMA = ("page_id long, position int, name string, price_text string, old_price_text string, "
               "discount string, rating_text string, image_url string, url string, json_text string")
PAGE_SCHEMA = "page_id long, items int, blocked boolean, next_href string"


def _absolute(href: str | None, origin: str | None, page_url: str | None) -> str | None:
    if href is None:
        return None
    if href.startswith("/") and not href.startswith("//") and origin:
        return origin.rstrip("/") + href
    try:
        return urljoin(page_url or "", href)
    except ValueError:
        return href


def _text_or_none(node) -> str | None:
    return node.own_text() if node is not None else None


def _items(root, profile: str):
    from pricelens.functions.markup import tag_is
    if profile == "product_cards":
        return root.find_all(tag_is("article", "prd"))
    if profile == "search_results":
        return root.find_all(lambda n: n.attrs.get("data-component-type") == "s-search-result")
    if profile == "product_grid":
        return root.find_all(lambda n: n.has("product-item"))
    if profile == "jsonld_offers":
        return root.find_all(lambda n: n.tag == "script" and (n.attrs.get("id") or "").startswith("search-ad-schema"))
    return []


def _card(item, origin, page_url):
    from pricelens.functions.markup import has_class, tag_is
    name = _text_or_none(item.find(tag_is("h3", "name")))
    price = item.find(tag_is("div", "prc")) or item.find(tag_is("span", "prc"))
    imgs = item.find_all(lambda n: n.tag == "img")
    lazy = [i for i in imgs if i.has("img-n-lazy") and "data-src" in i.attrs]
    with_data = [i for i in imgs if "data-src" in i.attrs]
    with_src = [i for i in imgs if "src" in i.attrs]
    image = (lazy[0].attrs["data-src"] if lazy else with_data[0].attrs["data-src"] if with_data
             else with_src[0].attrs["src"] if with_src else None)
    link = item.find(tag_is("a", "core"))
    return dict(name=name, price_text=_text_or_none(price),
                old_price_text=_text_or_none(item.find(tag_is("div", "old"))),
                discount=_text_or_none(item.find(has_class("bdg", "_dsct"))),
                rating_text=_text_or_none(item.find(tag_is("div", "stars", "_s"))),
                image_url=image,
                url=_absolute(link.attrs.get("href") if link else None, origin, page_url))


def _search_result(item, origin, page_url):
    from pricelens.functions.markup import has_class
    span = None
    for h2 in item.find_all(lambda n: n.tag == "h2"):
        span = h2.find(lambda n: n.tag == "span")
        if span is not None:
            break
    price = None
    for box in item.find_all(has_class("a-price")):
        off = box.find(has_class("a-offscreen"))
        if off is not None:
            price = off.all_text()
            break
    rating = None
    for star in item.find_all(has_class("a-icon-star-small")):
        alt = star.find(has_class("a-icon-alt"))
        if alt is not None:
            rating = alt.own_text()
            break
    img = item.find(lambda n: n.tag == "img" and n.has("s-image"))
    link = item.find(lambda n: n.tag == "a" and n.has("a-link-normal", "s-no-outline"))
    return dict(name=_text_or_none(span), price_text=price, rating_text=rating,
                image_url=img.attrs.get("src") if img else None,
                url=_absolute(link.attrs.get("href") if link else None, origin, page_url))


def _grid_item(item, origin, page_url):
    from pricelens.functions.markup import has_class
    link = item.find(has_class("product-item-link")) or item.find(lambda n: n.tag == "a")
    price = item.find(has_class("price"))
    old_box = item.find(has_class("old-price"))
    old = old_box.find(has_class("price")) if old_box is not None else None
    img = item.find(lambda n: n.tag == "img")
    return dict(name=link.all_text() if link else None, price_text=_text_or_none(price),
                old_price_text=_text_or_none(old), image_url=img.attrs.get("src") if img else None,
                url=_absolute(link.attrs.get("href") if link else None, origin, page_url))


def _no_constant(name: str) -> None:
    """JSON has no NaN or infinity, which Python's parser would take."""
    raise ValueError(name)


def _offer_text(text: str) -> str | None:
    """``text`` if it is a JSON object with a non-empty string as its name."""
    try:
        offer = json.loads(text, parse_constant=_no_constant)
    except ValueError:
        return None
    return text if isinstance(offer, dict) and isinstance(offer.get("name"), str) and offer["name"] else None


_ROW_FIELDS = ("name", "price_text", "old_price_text", "discount", "rating_text", "image_url", "url", "json_text")


def _page_items(pages):
    """mapInPandas body: one output row per closed listing element."""
    import pandas as pd

    from pricelens.functions.markup import parse
    for pdf in pages:
        out = []
        for rec in pdf.itertuples(index=False):
            if rec.html is None:
                continue
            root = parse(rec.html)
            for pos, item in enumerate(_items(root, rec.profile)):
                if not item.closed:
                    continue
                if rec.profile == "product_cards":
                    fields = _card(item, rec.origin, rec.url)
                elif rec.profile == "search_results":
                    fields = _search_result(item, rec.origin, rec.url)
                elif rec.profile == "product_grid":
                    fields = _grid_item(item, rec.origin, rec.url)
                else:
                    fields = {"json_text": _offer_text("".join(item.texts))}
                row = {"page_id": rec.page_id, "position": pos}
                row.update({k: fields.get(k) for k in _ROW_FIELDS})
                out.append(row)
        yield pd.DataFrame(out, columns=["page_id", "position", *_ROW_FIELDS])


def _page_facts(pages):
    """mapInPandas body: listing count, blocked flag and next link per page."""
    import pandas as pd

    from pricelens.functions.markup import parse
    for pdf in pages:
        out = []
        for rec in pdf.itertuples(index=False):
            if rec.html is None:
                out.append((rec.page_id, 0, False, None))
                continue
            root = parse(rec.html)
            title = root.find(lambda n: n.tag == "title")
            text = title.all_text() if title is not None else ""
            blocked = ("Toutes nos excuses" in text) or ("Sorry" in text)
            nxt = root.find(lambda n: n.tag == "a" and n.attrs.get("aria-label") in ("Next Page", "Page suivante"))
            out.append((rec.page_id, len(_items(root, rec.profile)) if rec.profile else 0, blocked,
                        nxt.attrs.get("href") if nxt is not None else None))
        yield pd.DataFrame(out, columns=["page_id", "items", "blocked", "next_href"])


def _with_profile(pages: DataFrame, retailers: Retailers) -> DataFrame:
    prof = Retailers._lookup(retailers.profile, F.col("retailer"))
    return pages.select("page_id", "retailer", "url", "html", prof.alias("profile"),
                        retailers.origin_of(F.col("retailer")).alias("origin"))


def page_items(pages: DataFrame, retailers: Retailers, profile: str) -> DataFrame:
    """Raw listing fields of every closed item on pages of one profile."""
    sources = retailers.sources_with_profile(profile)
    chosen = pages.filter(F.col("retailer").isin(*sources) & F.col("html").isNotNull()) if sources \
        else pages.filter(F.lit(False))
    raw = _with_profile(chosen, retailers).mapInPandas(_page_items, ITEM_SCHEMA)
    meta = pages.select("page_id", "retailer", "category", "fetched_at")
    return raw.join(meta, "page_id")


def page_facts(pages: DataFrame, retailers: Retailers) -> DataFrame:
    return _with_profile(pages, retailers).mapInPandas(_page_facts, PAGE_SCHEMA)


def _common(df: DataFrame) -> list:
    return [F.lit("MAD").alias("currency"), F.col("category"), F.col("retailer").alias("source"),
            F.col("fetched_at").alias("scraped_at")]


def extract_product_cards(pages: DataFrame, retailers: Retailers) -> DataFrame:
    items = page_items(pages, retailers, "product_cards").filter(F.coalesce(F.col("name"), F.lit("")) != "")
    return items.select(
        "page_id", "position", "name",
        parse_price(F.col("price_text"), "comma_thousands_dhs").alias("price"),
        parse_price(F.col("old_price_text"), "comma_thousands_dhs").alias("old_price"),
        blank_to_null(F.col("discount")).alias("discount"), blank_to_null(F.col("rating_text")).alias("rating"),
        *_common(items)[:2], "image_url", "url", *_common(items)[2:])


def extract_search_results(pages: DataFrame, retailers: Retailers) -> DataFrame:
    items = page_items(pages, retailers, "search_results").filter(F.coalesce(F.col("name"), F.lit("")) != "")
    return items.select(
        "page_id", "position", "name", parse_price(F.col("price_text"), "mad_comma_decimal").alias("price"),
        F.lit(None).cast("double").alias("old_price"), F.lit(None).cast("string").alias("discount"),
        parse_rating(F.col("rating_text"), decimal_comma=True).alias("rating"),
        *_common(items)[:2], "image_url", "url", *_common(items)[2:])


def extract_product_grid(pages: DataFrame, retailers: Retailers, rules: CatalogRules) -> DataFrame:
    items = page_items(pages, retailers, "product_grid").filter(F.coalesce(F.col("name"), F.lit("")) != "")
    # First appearance of each name over all pages: a combinable minimum.
    first = (items.groupBy("name")
             .agg(F.min(F.struct("fetched_at", "page_id", "position", "price_text", "old_price_text",
                                 "image_url", "url", "category", "retailer")).alias("f"))
             .select("name", "f.*"))
    return first.select(
        "page_id", "position", "name",
        parse_price(F.col("price_text"), "nbsp_comma_decimal_dh").alias("price"),
        parse_price(F.col("old_price_text"), "nbsp_comma_decimal_dh").alias("old_price"),
        "image_url", "url", category_from_name(F.col("name"), F.col("category"), rules).alias("category"),
        F.lit("MAD").alias("currency"), F.col("retailer").alias("source"), F.col("fetched_at").alias("scraped_at"))


OFFER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("offers", T.StructType([T.StructField("price", T.StringType()),
                                          T.StructField("url", T.StringType())])),
    T.StructField("image", T.ArrayType(T.StringType())),
])


def extract_jsonld_offers(pages: DataFrame, retailers: Retailers) -> DataFrame:
    items = page_items(pages, retailers, "jsonld_offers")
    parsed = items.withColumn("j", F.from_json(F.col("json_text"), OFFER_SCHEMA, {"mode": "PERMISSIVE"}))
    ok = parsed.filter(F.coalesce(F.col("j.name"), F.lit("")) != "")
    return ok.select(
        "page_id", "position", F.col("j.name").alias("name"),
        parse_price(F.col("j.offers.price"), "comma_decimal").alias("price"),
        F.col("j.offers.url").alias("url"), F.try_element_at(F.col("j.image"), F.lit(1)).alias("image_url"),
        F.lit(None).cast("double").alias("old_price"), F.lit(None).cast("string").alias("discount"),
        F.lit(None).cast("string").alias("rating"), *_common(ok))


def _resolve(page_url: str | None, href: str | None) -> str | None:
    if href is None:
        return None
    try:
        return urljoin(page_url or "", href)
    except ValueError:
        return href


def extract_next_links(pages: DataFrame, retailers: Retailers) -> DataFrame:
    facts = page_facts(pages.filter(F.col("html").isNotNull()), retailers).filter(F.col("next_href").isNotNull())
    joined = facts.join(pages.select("page_id", "url", "category"), "page_id")

    def resolve(batches):
        import pandas as pd
        for pdf in batches:
            yield pd.DataFrame({"page_id": pdf["page_id"],
                                "next_url": [_resolve(u, h) for u, h in zip(pdf["url"], pdf["next_href"])],
                                "category": pdf["category"]})

    return joined.select("page_id", "url", "next_href", "category").mapInPandas(
        resolve, "page_id long, next_url string, category string")


def classify_pages(pages: DataFrame, retailers: Retailers) -> DataFrame:
    facts = page_facts(pages, retailers)
    status = F.when(F.col("blocked"), "blocked").when(F.col("items") == 0, "empty").otherwise("ok")
    return facts.join(pages.select("page_id", "retailer"), "page_id").select(
        "page_id", "retailer", status.alias("status"), F.col("items").cast("int").alias("items"))


FEED_COLUMNS = ["page_id", "position", "name", "price", "old_price", "discount", "rating", "currency",
                "category", "image_url", "url", "source", "scraped_at"]


def scrape_pages(pages: DataFrame, retailers: Retailers, rules: CatalogRules) -> DataFrame:
    """All extracted listings as feed records; blocked and failed pages give none."""
    ok_pages = (classify_pages(pages.filter(F.col("html").isNotNull()), retailers)
                .filter(F.col("status") != "blocked").select("page_id"))
    usable = pages.join(ok_pages, "page_id", "left_semi")

    types = {"price": "double", "old_price": "double", "discount": "string", "rating": "string"}

    def align(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c).cast(types.get(c, "string")) if c in types and c in df.columns
                            else F.col(c) if c in df.columns
                            else F.lit(None).cast(types.get(c, "string"))).alias(c) for c in FEED_COLUMNS])

    parts = [extract_product_cards(usable, retailers), extract_search_results(usable, retailers),
             extract_product_grid(usable, retailers, rules), extract_jsonld_offers(usable, retailers)]
    out = align(parts[0])
    for p in parts[1:]:
        out = out.unionByName(align(p))
    meta = pages.select(F.col("page_id").alias("__pid"), F.col("retailer").alias("__r"),
                        F.col("fetched_at").alias("__f"))
    filled = out.join(meta, out["page_id"] == meta["__pid"])
    return filled.select(*[
        F.coalesce(blank_to_null(F.col("source")), F.col("__r")).alias("source") if c == "source"
        else F.coalesce(F.col("scraped_at"), F.col("__f")).alias("scraped_at") if c == "scraped_at"
        else F.col(c) for c in FEED_COLUMNS])
