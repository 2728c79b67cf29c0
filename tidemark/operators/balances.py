"""What was still pending at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.conversions import MILLIS_PER_DAY
from tidemark.functions.ordering import TS
from tidemark.operators.upsert import latest_per_key

FIRST_DAY = -719_162  # 1 January of the year 1, in days since 1970
LAST_DAY = 2_932_896  # 31 December 9999
LEVELS = 22  # 2**22 days reach from the first day beyond the last


def _blocks(start: Column, end: Column) -> Column:
    """``(level, block)`` of the fewest blocks that make up the days from ``start`` to before ``end``.

    Block ``b`` of level ``k`` holds the ``2**k`` days from ``b * 2**k``.  At
    most two blocks of a level are needed: one at either end of what larger
    blocks fill.
    """

    def ends(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), level)
        first, behind = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        return F.array(
            F.when((first < behind) & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block"))),
            F.when((first < behind) & (behind % 2 == 1), F.struct(level.alias("level"), (behind - 1).alias("block"))))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), ends)))


def pending_balances(valid: DataFrame, key: str) -> DataFrame:
    """Count, amount and oldest creation of pending transactions per date, merchant and currency.

    A transaction stands at the end of a date as its newest change up to then;
    one without a capture time is older than all dates.  Dates are those on
    which any valid change was captured.

    A transaction may be pending for years, so it isn't repeated for each date.
    Its days are cut into a few blocks whose sizes are powers of two, the
    figures are summed up per block, and a date adds up the blocks it lies in.
    Unlike a running total, this also works for the oldest creation time.
    """
    changes = valid.withColumn("_day", F.floor(F.col(TS) / MILLIS_PER_DAY) - FIRST_DAY)
    end = 1 << LEVELS
    following = F.lead("_day", 1, end).over(Window.partitionBy(key).orderBy(F.col("_day").asc_nulls_first()))
    group = ["merchant_id", "currency"]

    def day(c: Column) -> Column:
        return F.least(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)), F.lit(end)).cast("int")

    spans = (
        latest_per_key(changes, key, within=("_day",))
        .select(*group, "status", "is_deleted", "amount", "created_at", day(F.col("_day")).alias("start"), day(following).alias("end"))
        .filter("status = 'PENDING' AND NOT is_deleted AND start < end")
        .groupBy(*group, "start", "end")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"), F.min("created_at").alias("oldest"))
    )
    totals = [F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("oldest").alias("oldest")]
    blocks = spans.select("*", F.inline(_blocks(F.col("start"), F.col("end")))).groupBy(*group, "level", "block").agg(*totals)

    dates = changes.select("_day").filter(F.col("_day").between(0, LAST_DAY - FIRST_DAY)).distinct()
    levels = dates.select("_day", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
    covering = levels.withColumn("block", F.floor(F.col("_day") / F.call_function("shiftleft", F.lit(1), F.col("level"))).cast("int"))
    return blocks.join(covering, ["level", "block"]).groupBy("_day", *group).agg(*totals).select(
        F.date_from_unix_date((F.col("_day") + FIRST_DAY).cast("int")).alias("balance_date"), *group,
        F.col("n").alias("pending_count"), F.col("amount").cast("decimal(28,2)").alias("pending_amount"), F.col("oldest").alias("oldest_created_at"))
