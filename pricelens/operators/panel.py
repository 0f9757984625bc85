"""Regression within products: what moves a product's price, apart from what sets products apart."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import distributions as dist
from pricelens.operators.common import stored

TERMS = ["discount_pct", "rating", "days"]
SCHEMA = "term string, coef double, std_err double, t double, p_value double, n bigint, products bigint"


def _product(a: str, b: str) -> str:
    return "__".join(sorted((a, b)))


def panel_regression(history: DataFrame) -> DataFrame:
    """Least squares of price on discount, rating and days, with a constant for each product and errors clustered by product.

    Uses rows with all of these, of products with at least two. Each product is
    reduced to its cross-products around its own means, in one pass; both the
    coefficients and the clustered errors follow from these. No rows when the
    terms don't vary independently within products, or with fewer than two
    products.
    """
    spark = history.sparkSession
    rows = history.select("product_id", "price", "discount_pct", "rating", (F.unix_micros("scraped_at") / 86_400_000_000).alias("days")).dropna()
    columns = ["price", *TERMS]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    products = stored(rows.groupBy("product_id").agg(
        F.count("*").alias("n"), *[(F.covar_pop(a, b) * F.count("*")).alias(_product(a, b)) for a, b in pairs]).filter("n > 1"), "panel-products")

    total = products.agg(F.count("*").alias("products"), F.sum("n").alias("n"), *[F.sum(_product(a, b)).alias(_product(a, b)) for a, b in pairs]).first()
    if total.products < 2:
        return spark.createDataFrame([], SCHEMA)
    inside = np.array([[total[_product(a, b)] for b in TERMS] for a in TERMS])
    size = np.sqrt(np.diag(inside))
    if not size.all() or np.linalg.eigvalsh(inside / np.outer(size, size))[0] < 1e-10:
        return spark.createDataFrame([], SCHEMA)
    inverse = np.linalg.inv(inside / np.outer(size, size)) / np.outer(size, size)
    coef = inverse @ np.array([total[_product("price", a)] for a in TERMS])

    def score(a: str) -> Column:
        """The sum over a product's rows of a term times the residual."""
        return F.col(_product("price", a)) - sum(F.col(_product(a, b)) * float(c) for b, c in zip(TERMS, coef))

    scores = products.agg(*[F.sum(score(a) * score(b)).alias(_product(a, b)) for i, a in enumerate(TERMS) for b in TERMS[i:]]).first()
    middle = np.array([[scores[_product(a, b)] for b in TERMS] for a in TERMS])
    n, clusters = total.n, total.products
    errors = np.sqrt(np.diag(clusters / (clusters - 1) * (n - 1) / (n - 3) * inverse @ middle @ inverse))
    found = []
    for term, b, error in zip(TERMS, coef.tolist(), errors.tolist()):
        t = b / error if error > 0 else None
        p = None if t is None or math.isnan(t) else dist.t_two_sided(t, clusters - 1)
        found.append((term, b, error, t, p, n, clusters))
    return spark.createDataFrame(found, SCHEMA)
