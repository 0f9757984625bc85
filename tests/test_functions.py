"""Scalar parsers, identities and rule categories on small built rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pricelens.functions.categories import category_from_name, category_from_url, virtual_category
from pricelens.functions.identity import history_key, product_id, sequence_id
from pricelens.functions.parsing import parse_percent, parse_price, parse_rating, parse_timestamp
from pricelens.functions.text import unicode_trim
from pricelens.rules import CatalogRules

NBSP = "\u00a0"


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,dialect,expected", [
    ("1,299.00 Dhs", "comma_thousands_dhs", 1299.0),
    ("", "comma_thousands_dhs", None),
    (None, "comma_thousands_dhs", None),
    (f"1{NBSP}299,50{NBSP}DH", "nbsp_comma_decimal_dh", 1299.5),
    ("1 299,50 DH", "nbsp_comma_decimal_dh", 1299.5),
    ("1.299,50 DH", "nbsp_comma_decimal_dh", None),
    (f"MAD{NBSP}899,50", "mad_comma_decimal", 899.5),
    (f"MAD{NBSP}1,299.00", "mad_comma_decimal", None),
    ("899,50", "spaces_comma_decimal", 899.5),
    ("26 995,50 DH", "spaces_comma_decimal", 26995.5),
    ("26 995,50 DH", "comma_decimal", None),
    ("26 995,50", "comma_decimal", 26995.5),
    ("Prix à discuter", "spaces_comma_decimal", None),
    ("12d", "spaces_comma_decimal", None),
    ("NaN", "spaces_comma_decimal", None),
    ("26 995 DH", "spaces_dh", 26995.0),
])
def test_parse_price(spark, text, dialect, expected):
    assert one(spark, lambda c: parse_price(c, dialect), text) == expected


@pytest.mark.parametrize("text,expected", [("25%", 25.0), ("-25%", -25.0), ("promo", None), (None, None),
                                           (" 12 % ", 12.0), ("1e2%", 100.0)])
def test_parse_percent(spark, text, expected):
    assert one(spark, parse_percent, text) == expected


@pytest.mark.parametrize("text,comma,expected", [("4.3 out of 5", False, 4.3), ("4.3 out of 5 stars", False, 4.3),
                                                 ("4,3 sur 5 étoiles", False, None),
                                                 ("4,3 sur 5 étoiles", True, 4.3), (None, False, None)])
def test_parse_rating(spark, text, comma, expected):
    assert one(spark, lambda c: parse_rating(c, comma), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-01-15T21:07:07", "2026-01-15 21:07:07"),
    ("2026-01-30T01:15:33+00:00", "2026-01-30 01:15:33"),
    ("2026-02-05T02:36:26Z", "2026-02-05 02:36:26"),
    ("1767225600", "2026-01-01 00:00:00"),
    ("hier soir", None),
    ("2026-02-05T02:36:26+02:00", None),
    (None, None),
])
def test_parse_timestamp(spark, text, expected):
    got = one(spark, lambda c: F.date_format(parse_timestamp(c), "yyyy-MM-dd HH:mm:ss"), text)
    assert got == expected


def test_identities(spark):
    df = spark.createDataFrame([(" Galaxy A15 ", "souk.example", 7)], "n string, s string, p int")
    r = df.select(product_id(F.col("n"), F.col("s")).alias("id"),
                  history_key(F.col("n"), F.lit("2026-01-05 08:30:00").cast("timestamp")).alias("k"),
                  sequence_id("globalmart", F.col("p")).alias("seq"),
                  sequence_id("bazar", F.lit(123456)).alias("long_seq")).first()
    assert r.id == hashlib.md5(" Galaxy A15 souk.example".encode()).hexdigest()
    assert r.k == hashlib.md5(b"Galaxy A15").hexdigest()[:12] + "#20260105083000"
    import base64
    assert base64.b64decode(r.seq).decode() == "globalmart_0007"
    assert base64.b64decode(r.long_seq).decode() == "bazar_123456"


def test_product_id_null_parts(spark):
    df = spark.createDataFrame([(None, "souk.example"), ("TV", None)], "n string, s string")
    ids = [r[0] for r in df.select(product_id(F.col("n"), F.col("s"))).collect()]
    assert ids == [hashlib.md5(b"souk.example").hexdigest(), hashlib.md5(b"TV").hexdigest()]


def test_unicode_trim(spark):
    df = spark.createDataFrame([(f"\t{NBSP} Écran  TV 　\n",), (None,), ("   ",)], "v string")
    assert [r[0] for r in df.select(unicode_trim("v")).collect()] == ["Écran  TV", None, ""]


@pytest.mark.parametrize("name,category,expected", [
    ("Smart TV 32", "Divers", "TVs"),
    ("Tva incluse", "Divers", "TVs"),
    ("Téléviseur Astrel", "Divers", "TVs"),
    ("iPad Air", "Divers", "Tablets"),
    ("Galaxy Tab S9", "Divers", "Tablets"),
    ("Galaxy A15", "Telephones & Smartphones", "Smartphones"),
    ("Galaxy A15", "Téléphones & Smartphones", "Other"),
    ("Laptop HP", "INFORMATIQUE", "Informatique"),
    ("Frigo", "Electromenager", "Electromenager"),
    ("Frigo", "Électroménager", "Other"),
])
def test_virtual_category(spark, name, category, expected):
    df = spark.createDataFrame([(name, category)], "n string, c string")
    assert df.select(virtual_category(F.col("n"), F.col("c"))).first()[0] == expected


RULES = CatalogRules(lists={
    "name_phone": ("smartphone", "telephone", "téléphone", "galaxy", "nexon", "iphone"),
    "name_computing": ("pc", "laptop", "ordinateur", "portable", "ultrabook", "ssd"),
    "url_computing": ("informatique", "ordinateurs", "telephones_et_tablettes"),
    "url_phone": ("telephones", "smartphones"),
    "url_appliance": ("electromenager", "accessoires_informatique"),
})


def test_category_from_name_and_url(spark):
    df = spark.createDataFrame([
        ("Samsung Galaxy refrigerateur", None, "https://x/telephones_et_tablettes/a"),
        ("Laptop HP", "Divers", "https://x/accessoires_informatique/b"),
        ("Lave-linge", "", "https://x/electromenager/c"),
        ("Lave-linge", "Maison", None),
    ], "t string, c string, u string")
    got = df.select(category_from_name(F.col("t"), F.col("c"), RULES).alias("n"),
                    category_from_url(F.col("u"), RULES).alias("u")).collect()
    assert [(r.n, r.u) for r in got] == [
        ("Téléphones & Smartphones", "Informatique"), ("Informatique", "Informatique"),
        ("Électroménager", "Electromenager"), ("Maison", None)]
