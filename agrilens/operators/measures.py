"""Shared measures and ranking helpers.

Every mean is an unweighted row mean that skips nulls. Rounded figures use
``round_half_away``. Rankings order groups by a measure descending and then
by name ascending (code point order), nulls last; they run on aggregated
rows only, whose count is bounded by a dimension's cardinality, never by
the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import round_half_away


def avg_r(column: str, digits: int, alias: str) -> Column:
    return round_half_away(F.avg(column), digits).alias(alias)


def avg_yield(alias: str = "avg_yield") -> Column:
    return avg_r("yield_kg_per_ha", 1, alias)


def total_area(alias: str = "total_area") -> Column:
    return round_half_away(F.sum("area_ha"), 0).alias(alias)


def ranking_order(measure: str, name: str) -> list[Column]:
    """Measure descending (nulls last), then name ascending, nulls last."""
    return [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()]


def rank_all(df: DataFrame, measure: str, name: str, rank: str = "rank") -> DataFrame:
    """Number every aggregated row by the ranking order, from 1."""
    w = Window.orderBy(*ranking_order(measure, name))
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, measure: str, name: str, k: int, rank: str = "rank") -> DataFrame:
    """The first k aggregated rows by the ranking order, numbered from 1.

    ``orderBy + limit`` plans as a take-ordered operator: each partition
    keeps its own k best rows and only those reach the final sort.
    """
    best = df.orderBy(*ranking_order(measure, name)).limit(k)
    return rank_all(best, measure, name, rank)


def top_k_per_group(df: DataFrame, group: str, measure: str, name: str, k: int,
                    rank: str = "rank") -> DataFrame:
    """The k best rows within each group; Spark plans a per-group limit."""
    w = Window.partitionBy(group).orderBy(*ranking_order(measure, name))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))
