"""Rule-based categories: display categories, name and URL categories, junk flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import contains_any
from pricelens.rules import CatalogRules

OTHER = "Other"


def virtual_category(name: Column, category: Column) -> Column:
    """Display category: the first rule that holds on the lower-cased texts.

    TVs by name, then Tablets by name, then three exact stored categories;
    accented stored categories do not equal their plain forms.
    """
    n = F.lower(name)
    c = F.lower(category)
    return (F.when(contains_any(n, ("tv", "téléviseur", "televiseur")), F.lit("TVs"))
            .when(contains_any(n, ("tablet", "ipad", "tab ")), F.lit("Tablets"))
            .when(c == "telephones & smartphones", F.lit("Smartphones"))
            .when(c == "informatique", F.lit("Informatique"))
            .when(c == "electromenager", F.lit("Electromenager"))
            .otherwise(F.lit(OTHER)))


def category_from_name(title: Column, fallback: Column, rules: CatalogRules) -> Column:
    """Product-grid category from name keywords: phones, then computing, else
    the fallback category (appliances when the fallback is empty)."""
    t = F.lower(title)
    fb = F.when(F.coalesce(fallback, F.lit("")) == "", F.lit("Électroménager")).otherwise(fallback)
    return (F.when(contains_any(t, rules.terms("name_phone")), F.lit("Téléphones & Smartphones"))
            .when(contains_any(t, rules.terms("name_computing")), F.lit("Informatique"))
            .otherwise(fb))


def category_from_url(url: Column, rules: CatalogRules) -> Column:
    """Classified-ad category from URL section words, in list order; else NULL."""
    u = F.lower(F.coalesce(url, F.lit("")))
    return (F.when(contains_any(u, rules.terms("url_computing")), F.lit("Informatique"))
            .when(contains_any(u, rules.terms("url_phone")), F.lit("Telephones & Smartphones"))
            .when(contains_any(u, rules.terms("url_appliance")), F.lit("Electromenager")))


def is_junk_listing(title: Column, url: Column, rules: CatalogRules) -> Column:
    """Property, vehicle or business listing by URL section or title words."""
    u = F.lower(F.coalesce(url, F.lit("")))
    t = F.lower(F.coalesce(title, F.lit("")))
    return contains_any(u, rules.terms("url_sections")) | contains_any(t, rules.terms("listing_junk"))

