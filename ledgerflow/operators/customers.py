"""How many new customers come back: monthly cohorts of the channels that know their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import present, strip_outer_space

# What the web store writes for buyers without an account.
GUEST = "GUEST"


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers of each channel by the month of their first purchase, and how many buy in each later month.

    ``lines`` are canonical lines with a ``customer`` text; those without one and of guests are
    left out, and equal texts of two channels are two customers. One row per source, first month
    (``cohort_month``) and number of ``months_later`` in which any of them bought, from 0.

    Lines are combined to one row per customer and month before anything else, so a customer
    with very many lines costs no more than others.
    """
    known = lines.withColumn("customer", present(strip_outer_space(F.col("customer")))).where(F.col("customer") != GUEST)
    active = known.select("source", "customer", F.trunc("event_time", "month").alias("month")).distinct()
    customers = active.groupBy("source", "customer").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (customers.select("source", "cohort_month", F.explode("months").alias("month"))
              .groupBy("source", "cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.first("active_customers").over(Window.partitionBy("source", "cohort_month").orderBy("months_later"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .select("source", "cohort_month", "months_later", "active_customers", "cohort_size", "retention"))
