"""Sale amounts of any range of dates from one stored summary per date and currency.

A summary holds mergeable sketches: of the merchants seen and of the amounts
in cents.  Their size doesn't depend on the number of sales, and those of
several dates merge into what the sales of all of them would have given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.ledger import SETTLED
from tidemark.operators.summary import business_date
from tidemark.operators.upsert import live_rows

AMOUNT_ACCURACY = 2000  # shares of a quantile are off by about 0.2% at most
MERCHANT_ACCURACY = 14  # counts are off by about 1%
SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_sales(ledger: DataFrame) -> DataFrame:
    """One summary per date and currency of the settled live transactions with a creation time."""
    sales = business_date(live_rows(ledger)).filter((F.col("status") == SETTLED) & F.col("transaction_date").isNotNull())
    merchant = F.when(F.col("merchant_id").isNotNull(), F.xxhash64("merchant_id"))
    return sales.groupBy("transaction_date", "currency").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg(merchant, MERCHANT_ACCURACY).alias("merchants"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("long"), AMOUNT_ACCURACY).alias("amounts"))


def sales_figures(summaries: DataFrame, *group: str) -> DataFrame:
    """Sales, distinct merchants and percentiles of the amounts per ``group``, from summaries alone."""
    merged = summaries.groupBy(*group).agg(
        F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants"),
        F.kll_merge_agg_bigint("amounts", AMOUNT_ACCURACY).alias("amounts"))
    cents = {name: F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)) for name, share in SHARES.items()}
    return merged.select(*group, "transactions", "merchants", *[
        (c.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias(name) for name, c in cents.items()])


def rolling_sales(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Figures of the ``days`` dates up to each date on which a currency has a sale."""
    ends = F.sequence("transaction_date", F.date_add("transaction_date", days - 1))
    spread = summaries.withColumn("window_end", F.explode(ends))
    sold = summaries.select(F.col("transaction_date").alias("_date"), F.col("currency").alias("_currency"))
    same = (F.col("window_end") == F.col("_date")) & F.col("currency").eqNullSafe(F.col("_currency"))
    return sales_figures(spread.join(sold, same, "left_semi"), "window_end", "currency")
