"""From when to when each value of an observation was the authoritative one.

A cell's authoritative delivery is the highest-ranked one received so far, so its history
is a running maximum over the moments of delivery.  Cells such as those of "World" are
delivered again and again; their moments are dealt out by month, and each month starts
from the winner of the months before it, so no task holds a cell's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.observations import CELL

#: Numbers that differ by no more than this share of their size are the same value.
SAME = 1e-9


def same_value(a: Column, b: Column) -> Column:
    """Whether two values are both missing, or numbers at most a billionth apart."""
    near = F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | F.coalesce(near, F.lit(False))


def observation_history(accepted: DataFrame) -> DataFrame:
    """One row per cell and period in which its value and unit stayed the same.

    ``valid_from`` is when the period's first delivery was received, ``valid_to`` when the
    next period's was (null if the value still holds).  A cell's periods leave no gap and
    never overlap.  A missing value is a value of its own.  Deliveries that repeat a value
    start no period, and neither do those that an earlier received one outranks.
    """
    ranked = F.struct("release", "received_at", "report_id", "value", "unit")
    # dealt out once: all that is done within a month finds its rows together
    dealt = (accepted.select(*CELL, F.date_trunc("month", "received_at").alias("month"), "received_at", ranked.alias("delivery"))
             .where(" and ".join(f"{c} is not null" for c in [*CELL, "month"])).repartition(*CELL, "month"))
    moments = dealt.groupBy(*CELL, "month", "received_at").agg(F.max("delivery").alias("best"))
    months = Window.partitionBy(*CELL).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy(*CELL, "month").agg(F.max("best").alias("best"))
              .select(*CELL, "month", F.max("best").over(months).alias("before")))

    within = Window.partitionBy(*CELL, "month").orderBy("received_at")
    winner = F.greatest("before", F.max("best").over(within))  # skips a null, as in a cell's first month
    states = (moments.join(before, [*CELL, "month"]).withColumn("winner", winner)
              .withColumn("last", F.coalesce(F.lag("winner").over(within), "before")))
    goes_on = F.col("last").isNotNull() & (F.col("winner.unit") == F.col("last.unit")) & same_value(
        F.col("winner.value"), F.col("last.value"))
    changes = states.where(~goes_on).select(*CELL, F.col("received_at").alias("valid_from"), "winner.value", "winner.unit")
    following = F.lead("valid_from").over(Window.partitionBy(*CELL).orderBy("valid_from"))
    return changes.select(*CELL, "valid_from", following.alias("valid_to"), "value", "unit")


def values_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Every cell's value at each of many moments, from one pass over the history.

    ``moments`` has a column ``moment``.  Periods and moments meet by year: a period is
    repeated for each year that it touches and some moment falls in, so the join compares
    a moment with the periods of its own year only.  Returns ``moment`` with each cell's
    value and unit; a cell without a delivery by then has no row.
    """
    asked = moments.select("moment", F.year("moment").alias("bucket")).distinct()
    last = asked.agg(F.max("bucket").alias("last"))  # one row
    buckets = F.sequence(F.year("valid_from"), F.least(F.coalesce(F.year("valid_to"), "last"), "last"))
    periods = (history.join(F.broadcast(last), F.year("valid_from") <= F.col("last"))
               .withColumn("bucket", F.explode(buckets)))
    holds = (F.col("valid_from") <= F.col("moment")) & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    return periods.join(asked, "bucket").where(holds).select("moment", *CELL, "value", "unit")
