"""Relational building blocks: spec-driven aggregation and child-table rollups.

``aggregate`` turns a ``{column: [function, ...]}`` spec into one ``agg``
call, naming outputs ``{prefix}{column}_{FUNC}``.  Spark plans it as a
partial aggregate before the shuffle and a final one after, so a hot key
(one applicant owning a large share of the child rows) is combined on the
map side and never lands whole in one task.

``rollup`` aggregates a child table and left-joins it onto its parent, the
pattern used for every level of an entity hierarchy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _agg_expr(c: Column, func: str) -> Column:
    func = func.lower()
    if func == "min":
        return F.min(c)
    if func == "max":
        return F.max(c)
    if func == "mean":
        return F.avg(c)
    if func == "sum":
        # pandas sums of only missing values are 0 inside an existing group
        return F.coalesce(F.sum(c), F.lit(0))
    if func == "var":
        return F.var_samp(c)
    if func == "std":
        return F.stddev_samp(c)
    if func == "count":
        return F.count(c)
    if func == "size":
        return F.count(F.lit(1))
    if func == "nunique":
        return F.count_distinct(c)
    if func == "median":
        return F.median(c)
    raise ValueError(f"unknown aggregate {func!r}")


def aggregate(df: DataFrame, keys: str | list[str], spec: Mapping[str, Iterable[str]],
              prefix: str = "", extra: list[Column] | None = None) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    exprs = []
    for column, funcs in spec.items():
        for func in funcs:
            exprs.append(_agg_expr(F.col(column), func)
                         .alias(f"{prefix}{column}_{func.upper()}"))
    exprs.extend(extra or [])
    return df.groupBy(*keys).agg(*exprs)


def rollup(parent: DataFrame, child: DataFrame, key: str, spec: Mapping[str, Iterable[str]],
           prefix: str = "") -> DataFrame:
    """Aggregate ``child`` by ``key`` and left-join the result onto ``parent``."""
    return parent.join(aggregate(child, key, spec, prefix), key, "left")


def drop_small_groups(df: DataFrame, group_col: str, n: int = 5) -> DataFrame:
    """Rows of groups with more than ``n`` rows; NULL keys form one group.

    The group sizes are one partial/final aggregate; the filter is a join on
    a null-safe key, so no group is collected anywhere.
    """
    sizes = (df.groupBy(group_col).agg(F.count(F.lit(1)).alias("__n"))
             .filter(F.col("__n") > n).select(F.col(group_col).alias("__g")))
    return (df.join(sizes, df[group_col].eqNullSafe(sizes["__g"]), "left_semi"))
