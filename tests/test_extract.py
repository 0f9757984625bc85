"""Listing extraction: pages rendered from known rows parse back to those rows."""

import datetime as dt

from pricelens.operators import extract
from pricelens.operators.ingest import Retailers
from pricelens.rules import CatalogRules
from pricelens.schemas import LISTING_PAGES, RETAILERS

NBSP = "\u00a0"
RETAILER_ROWS = [
    ("souk.example", "souk_ma.json", "https://www.souk.example", "product_cards", "comma_thousands_dhs", "MAD"),
    ("globalmart.example", "globalmart_ma.json", "https://www.globalmart.example", "search_results",
     "mad_comma_decimal", "MAD"),
    ("bazar.example", "bazar_ma.json", "https://www.bazar.example", "jsonld_offers", "spaces_comma_decimal", "MAD"),
    ("voltia.example", "voltia_ma.json", "https://www.voltia.example", "product_grid", "nbsp_comma_decimal_dh", "MAD"),
]
RULES = CatalogRules(lists={"name_phone": ("galaxy",), "name_computing": ("laptop",)})
WHEN = dt.datetime(2026, 1, 5, 8, 0)


def card(name, price, old=None, disc=None, href="/p.html"):
    old_html = f'<div class="old">{old}</div><div class="bdg _dsct _sm">{disc}</div>' if old else ""
    return (f'<article class="prd _fb"><a class="core" href="{href}"><img class="img" data-src="https://i/{name}.jpg" '
            f'src="data:x"><div class="info"><h3 class="name">{name}</h3><div class="prc">{price}</div>{old_html}'
            f'<div class="stars _s">4.1 out of 5</div></div></a></article>')


def page(body, title="listing", nxt=None):
    link = f'<a class="pg" href="{nxt}" aria-label="Page suivante">&gt;</a>' if nxt else ""
    return f"<html><head><title>{title}</title></head><body><main>{body}</main>{link}</body></html>"


def pages_df(spark, rows):
    return spark.createDataFrame([(pid, r, url, "informatique", WHEN, 200, html) for pid, r, url, html in rows],
                                 LISTING_PAGES)


def test_product_cards_round_trip(spark):
    body = (card("Galaxy A15", "1,299.00 Dhs", "1,599.00 Dhs", "19%") + card("Laptop &amp; Sac", "999.00 Dhs",
                                                                              href="rel/x.html")
            + card("", "5.00 Dhs") + card("Cut off", "1.00 Dhs")[:-len("</article>")])
    df = pages_df(spark, [(1, "souk.example", "https://www.souk.example/informatique/?page=2", page(body)),
                          (2, "souk.example", "https://www.souk.example/x/", None)])
    out = extract.extract_product_cards(df, Retailers.load(spark.createDataFrame(RETAILER_ROWS, RETAILERS)))
    got = [(r.position, r.name, r.price, r.old_price, r.discount, r.rating, r.url, r.image_url)
           for r in out.orderBy("position").collect()]
    assert got == [
        (0, "Galaxy A15", 1299.0, 1599.0, "19%", "4.1 out of 5", "https://www.souk.example/p.html",
         "https://i/Galaxy A15.jpg"),
        (1, "Laptop & Sac", 999.0, None, None, "4.1 out of 5",
         "https://www.souk.example/informatique/rel/x.html", "https://i/Laptop & Sac.jpg"),
    ]


def test_search_results_jsonld_and_grid(spark):
    sr = ('<div data-component-type="s-search-result"><a class="a-link-normal s-no-outline" href="/n.html">'
          '<img class="s-image" src="https://i/n.jpg"></a><h2><a><span>Nexon X12</span></a></h2>'
          f'<span class="a-price"><span class="a-offscreen">MAD{NBSP}4354,50</span></span>'
          '<i class="a-icon-star-small"><span class="a-icon-alt">4,5 sur 5 étoiles</span></i></div>')
    js = ('<script id="search-ad-schema-1" type="application/ld+json">{"name": "PC Nordik", "offers": '
          '{"price": "3 530,50", "url": "/pc.html"}, "image": ["https://i/pc.jpg"]}</script>'
          '<script id="search-ad-schema-2">{"name": "Broken", </script>'
          '<script id="search-ad-schema-3">{"name": "", "offers": {}}</script>'
          '<script id="search-ad-schema-4">{"name": "Villa"}</script>')
    grid = ('<li class="product-item"><img src="https://i/g.jpg"><a class="product-item-link" href="/g.html">'
            f' Galaxy S24 </a><span class="price">7{NBSP}351,00 DH</span><span class="old-price">'
            f'<span class="price">8 000,00 DH</span></span></li>'
            '<li class="product-item"><a href="/l.html">Laptop Ombra</a><span class="price">abc</span></li>')
    grid2 = '<li class="product-item"><a class="product-item-link" href="/g2.html">Galaxy S24</a></li>'
    df = pages_df(spark, [(1, "globalmart.example", "https://www.globalmart.example/tv/", page(sr)),
                          (2, "bazar.example", "https://www.bazar.example/tv/", page(js)),
                          (3, "voltia.example", "https://www.voltia.example/tv/", page(grid)),
                          (4, "voltia.example", "https://www.voltia.example/tv/?page=2", page(grid2))])
    r = Retailers.load(spark.createDataFrame(RETAILER_ROWS, RETAILERS))
    s = extract.extract_search_results(df, r).first()
    assert (s.name, s.price, s.rating, s.url, s.image_url) == ("Nexon X12", 4354.5, 4.5,
                                                               "https://www.globalmart.example/n.html", "https://i/n.jpg")
    j = sorted((x.position, x.name, x.price, x.url, x.image_url) for x in extract.extract_jsonld_offers(df, r).collect())
    assert j == [(0, "PC Nordik", 3530.5, "/pc.html", "https://i/pc.jpg"), (3, "Villa", None, None, None)]
    g = sorted((x.page_id, x.name, x.price, x.old_price, x.category)
               for x in extract.extract_product_grid(df, r, RULES).collect())
    assert g == [(3, "Galaxy S24", 7351.0, 8000.0, "Téléphones & Smartphones"),
                 (3, "Laptop Ombra", None, None, "Informatique")]


def test_classify_and_next_links(spark):
    df = pages_df(spark, [
        (1, "souk.example", "https://www.souk.example/tv/?page=1", page(card("A", "1.00 Dhs"), nxt="?page=2#c")),
        (2, "souk.example", "https://www.souk.example/tv/?page=2", page("", title="Toutes nos excuses")),
        (3, "souk.example", "https://www.souk.example/tv/?page=3", page("<p>rien</p>")),
        (4, "souk.example", "https://www.souk.example/tv/?page=4", None)])
    r = Retailers.load(spark.createDataFrame(RETAILER_ROWS, RETAILERS))
    got = {x.page_id: (x.status, x.items) for x in extract.classify_pages(df, r).collect()}
    assert got == {1: ("ok", 1), 2: ("blocked", 0), 3: ("empty", 0), 4: ("empty", 0)}
    links = extract.extract_next_links(df, r).collect()
    assert [(x.page_id, x.next_url) for x in links] == [(1, "https://www.souk.example/tv/?page=2#c")]
