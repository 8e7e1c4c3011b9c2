"""Money and rate measures.

Money is summed exactly as decimal and only the finished sum is turned into a
double, so results do not depend on the order in which partitions are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"


def exact_money_sum(col: str = "total_amount") -> Column:
    """Exact decimal sum of a money column (NULL when every value is NULL)."""
    return F.sum(F.col(col).cast("decimal(18,2)"))


def money_sum(col: str = "total_amount") -> Column:
    """Exact sum of a money column, returned as double."""
    return exact_money_sum(col).cast("double")


def aov(col: str = "total_amount") -> Column:
    """Average order value: exact revenue over the number of non-NULL amounts."""
    return F.try_divide(money_sum(col), F.count(col))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator)


def conditional_count(predicate: Column) -> Column:
    """Rows where predicate holds; NULL over empty input, like a SQL conditional sum."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def order_value_measures(amount: str = "total_amount") -> list[Column]:
    """orders, revenue and aov as used by the daily, weekly and channel reports."""
    return [F.count(F.lit(1)).alias("orders"),
            money_sum(amount).alias("revenue"),
            aov(amount).alias("aov")]


def is_delivered(status: str = "status") -> Column:
    """Status equals 'delivered' exactly; variants and NULL do not count."""
    return F.col(status) == F.lit(DELIVERED)
