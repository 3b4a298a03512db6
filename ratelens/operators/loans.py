"""What past borrowers have paid so far, in the prices of the month they signed in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import is_real
from ratelens.operators.rates import period_lag, valid_months

AMOUNT, PAYMENTS = 100.0, 360


def mortgage_real_cost(panel: DataFrame) -> DataFrame:
    """A 30-year fixed mortgage of 100 signed in each month with metrics, as it stands in the panel's last month.

    ``panel`` is the dense monthly panel, so the rows after a month are its
    payments. Each is worth ``cpi at signing / cpi then``; where the index is not
    above 0, its latest earlier value above 0 counts. The debt follows from the
    usual formula, so a loan needs one sum over later months and no join.
    """
    months = Window.partitionBy("entity").orderBy("date")
    usable = F.when(is_real("cpiaucsl") & (F.col("cpiaucsl") > 0), F.col("cpiaucsl"))
    priced = period_lag(panel).withColumn("price", F.last(usable, ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, 0)))
    paid = months.rowsBetween(1, PAYMENTS)
    sums = priced.select(
        "*", F.count("*").over(paid).cast("int").alias("payments"), F.sum(1 / F.col("price")).over(paid).alias("worth"),
        F.last("price").over(paid).alias("last_price"),
    )
    signed = valid_months(sums).where(is_real("mortgage30us") & is_real("cpiaucsl") & (F.col("cpiaucsl") > 0) & (F.col("payments") > 0))
    rate, made = F.col("mortgage30us") / 1200, F.col("payments")
    payment = F.when(rate == 0, AMOUNT / PAYMENTS).otherwise(AMOUNT * rate / (1 - F.pow(1 + rate, F.lit(-PAYMENTS))))
    grown = F.pow(1 + rate, made)
    debt = F.when(rate == 0, AMOUNT - made * F.col("payment")).otherwise(AMOUNT * grown - F.col("payment") * (grown - 1) / rate)
    real = signed.withColumn("payment", payment).withColumn("real_paid", F.col("payment") * F.col("cpiaucsl") * F.col("worth"))
    real = real.withColumn("real_debt", debt * F.col("cpiaucsl") / F.col("last_price"))
    return real.select(
        "entity", F.col("date").alias("signed"), "mortgage30us", "payment", "payments", "real_paid", "real_debt",
        (F.col("real_paid") + F.col("real_debt") - AMOUNT).alias("real_cost"),
    )
