"""pricelens: retail price monitoring analytics on Spark.

Turns scraped retailer pages and listing feeds into a clean, deduplicated and
categorised product catalogue with price history, and computes browse results,
trends, volatility, retailer comparisons, alerts, statistical tests,
regressions and data-quality reports from it. Every operator is a function
from DataFrames to a DataFrame; the ``plans`` package composes them into jobs
over a folder of Parquet tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
