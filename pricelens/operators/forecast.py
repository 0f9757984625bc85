"""Price forecasts a week ahead, tested on past weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.quantiles import group_quantiles

RECENT_DATES = 5


def daily_prices(history: DataFrame) -> DataFrame:
    """Each product's median price on every UTC date on which it was seen."""
    days = history.filter(F.col("scraped_at").isNotNull()).select("product_id", F.to_date("scraped_at").alias("date"), "price")
    return group_quantiles(days, "price", ["product_id", "date"], [0.5]).select("product_id", "date", F.col("q")[0].alias("price"))


def expected_price(recent: Column, jump: float) -> Column:
    """The last of a product's recent daily prices, or their median if the last is off it by more than ``jump``.

    Prices mostly stay as they are, but a day far off the others is a short
    promotion or a wrong price.
    """
    ordered, n = F.array_sort(recent), F.size(recent)
    median = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    last = F.element_at(recent, -1)
    return F.when(F.abs(last / median - 1) > jump, median).otherwise(last)


def price_forecast(daily: DataFrame, folds: int = 4, horizon: int = 7, jump: float = 0.15) -> DataFrame:
    """Forecasts beside actual prices for the last ``folds`` times ``horizon`` dates of ``daily`` (product_id, date, price).

    Fold 1 ends on the latest date, fold 2 ``horizon`` days earlier, and so on.
    A forecast uses only dates before its fold; products without any have none.
    """
    latest = daily.agg(F.max("date")).first()[0]
    if latest is None:
        return daily.select(F.lit(0).alias("fold"), "product_id", "date", F.col("price").alias("actual"), F.col("price").alias("forecast"))
    starts = [F.date_sub(F.lit(latest), horizon * fold - 1) for fold in range(1, folds + 1)]
    # A product has one row a date, however often it is seen.
    until_now = Window.partitionBy("product_id").orderBy("date").rowsBetween(1 - RECENT_DATES, 0)
    recent = daily.withColumn("recent", F.collect_list("price").over(until_now))
    known = recent.groupBy("product_id").agg(F.array(*[
        F.max_by(F.when(F.col("date") < start, F.col("recent")), F.when(F.col("date") < start, F.col("date"))) for start in starts]).alias("known"))
    fold = (F.floor(F.date_diff(F.lit(latest), "date") / horizon) + 1).cast("int")
    tested = daily.filter(F.col("date") >= starts[-1]).withColumn("fold", fold).join(known, "product_id")
    before = F.get("known", F.col("fold") - 1)
    return tested.filter(before.isNotNull()).select(
        "fold", "product_id", "date", F.col("price").alias("actual"), expected_price(before, jump).alias("forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute, root mean squared and mean absolute percentage error of each fold."""
    error = F.col("forecast") - F.col("actual")
    return forecasts.groupBy("fold").agg(F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                                         (100 * F.avg(F.abs(error) / F.col("actual"))).alias("mape"))
