"""Catalogue filter edge cases (both precedence modes) and rule-derived views."""

import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators.catalog import build_catalog, filter_funnel, rule_diff
from pricelens.rules import load_rules
from pricelens.sources.tables import read_table

CLEANED = ("product_id string, name string, price double, old_price double, discount_pct double, "
           "rating double, currency string, category string, source string, scraped_at timestamp, "
           "image_url string, url string")

# name, stored category, source, price, as_served result, strict result
CASES = [
    ("Galaxy A15", "Telephones & Smartphones", "souk.example", 1800, "Smartphones", "Smartphones"),
    ("Galaxy A15", "Téléphones & Smartphones", "souk.example", 1800, None, None),
    ("Coque Galaxy", "Telephones & Smartphones", "souk.example", 150, "Smartphones", None),
    ("Villa avec jardin", "Informatique", "bazar.example", 90000, "Informatique", None),
    ("Smart TV 32", "Divers", "souk.example", 50, "TVs", None),
    ("Tablette Lenovo", "Informatique", "souk.example", 1500, "Tablets", None),
    ("Tablette Lenovo", "Divers", "souk.example", 1500, None, None),
    ("iPad Air", "Divers", "souk.example", 6000, "Tablets", "Tablets"),
    ("Motorola Edge", "Telephones & Smartphones", "souk.example", 3000, "Smartphones", "Smartphones"),
    ("Moto G84", "Telephones & Smartphones", "souk.example", 3000, "Smartphones", None),
    ("Laptop HP", "Informatique", "souk.example", 100, None, None),
    ("Laptop HP", "Informatique", "bazar.example", 249, "Informatique", None),
    ("Laptop HP", "Informatique", "bazar.example", 250, "Informatique", "Informatique"),
    ("Maison un étage TV", "Divers", "souk.example", 900, "TVs", "TVs"),
    ("Maison 2 etage TV", "Divers", "souk.example", 900, None, None),
    ("Galaxy Book TV", "Divers", "souk.example", 900, None, None),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return load_rules(read_table(spark, sf001, "catalog_rules"))


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(f"p{i}", n, float(p), None, None, None, "MAD", c, s, None, None, f"u{i}")
            for i, (n, c, s, p, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, CLEANED)


@pytest.mark.parametrize("mode,col", [("as_served", 4), ("strict", 5)])
def test_catalog_modes(cleaned, rules, mode, col):
    got = {r.product_id: r.virtual_category for r in build_catalog(cleaned, rules, mode).collect()}
    want = {f"p{i}": case[col] for i, case in enumerate(CASES) if case[col] is not None}
    assert got == want


def test_strict_rows_are_served_rows(spark, sf001, rules):
    from pricelens.plans.inputs import Inputs
    inputs = Inputs(spark, sf001)
    strict, served = inputs.catalog("strict"), inputs.catalog("as_served")
    assert strict.exceptAll(served).count() == 0


def test_whole_words_keeps_substring_hits(spark, rules):
    rows = [("p1", "Samsung Galaxy Tablet S9 TV", 2000.0, None, None, None, "MAD", "Divers", "souk.example",
             None, None, "u1"),
            ("p2", "MacBook Air TV", 9000.0, None, None, None, "MAD", "Divers", "souk.example", None, None, "u2")]
    df = spark.createDataFrame(rows, CLEANED)
    assert build_catalog(df, rules, "strict").count() == 0
    assert {r.product_id for r in build_catalog(df, rules, "whole_words").collect()} == {"p1", "p2"}


def test_funnel_last_stage_equals_strict(spark, sf001, rules):
    from pricelens.plans.inputs import Inputs
    inputs = Inputs(spark, sf001)
    funnel = {r.stage_no: r for r in filter_funnel(inputs.cleaned, rules).collect()}
    assert funnel[1].rows == inputs.cleaned.count()
    assert funnel[9].rows == inputs.catalog("strict").count()
    for k in range(2, 10):
        assert funnel[k].excluded == funnel[k - 1].rows - funnel[k].rows


def test_rule_diff_recovers_word_boundary_names(spark, rules):
    rows = [("p1", "Motorola Edge 40", 3000.0), ("p2", "Moto G84", 3000.0), ("p3", "Galaxy A15", 1800.0)]
    df = spark.createDataFrame([(i, n, p, None, None, None, "MAD", "", "souk.example", None, None, None)
                                for i, n, p in rows], CLEANED)
    assert [r.name for r in rule_diff(df, rules).collect()] == ["Motorola Edge 40"]
