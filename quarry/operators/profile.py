"""Profiling and descriptive statistics.

Each operator emits a handful of aggregates in one ``agg`` per pass and
reshapes the single result row into long form inside Spark (``explode`` of
an array of structs), so no row data reaches the driver.  Group-level
results (one row per level) are small by construction; windows without a
partition are only ever applied to such level tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import FLOAT_TYPES, INTEGER_TYPES, clean_float, is_missing
from quarry.operators.ranking import prefix_sums


def _missing(df: DataFrame, c: str) -> Column:
    return is_missing(F.col(c), df.schema[c].dataType)


def _value(df: DataFrame, c: str) -> Column:
    """Column value with NaN read as NULL."""
    return clean_float(F.col(c), df.schema[c].dataType)


# --------------------------------------------------------------------------- missing values

def missing_value_profile(tables: dict[str, DataFrame], threshold: float = 0) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(F.count(F.lit(1)).alias("__n"),
                       *[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)])
        n_cols = len(cols)
        cells = sum((F.col(f"__m{i}") for i in range(n_cols)), F.lit(0))
        long = stats.select(
            F.lit(name).alias("table_name"), F.col("__n").alias("n_rows"),
            F.lit(n_cols).cast("int").alias("n_columns"), cells.cast("bigint").alias("cells_missing"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"__m{i}").alias("n_missing"))
                                for i, c in enumerate(cols)])).alias("e"))
        parts.append(long)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.col("n_rows")
    pct = F.when(n > 0, F.col("e.n_missing") * 100.0 / n)
    out = out.select(
        "table_name", F.col("e.column_name").alias("column_name"),
        F.col("e.n_missing").cast("bigint").alias("n_missing"),
        pct.alias("__pct"), "n_rows", "n_columns", "cells_missing")
    keep = (F.col("n_missing") > 0) if threshold == -1 else (F.col("__pct") >= threshold)
    cells_pct = F.when(F.col("n_rows") * F.col("n_columns") > 0,
                       F.col("cells_missing") * 100.0 / (F.col("n_rows") * F.col("n_columns")))
    return out.filter(keep if threshold == -1 else (keep | F.col("__pct").isNull())).select(
        "table_name", "column_name", "n_missing",
        F.bround("__pct", 2).alias("pct_missing"),
        (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
        F.bround(100 - F.col("__pct"), 2).alias("pct_present"),
        "n_rows", "n_columns", "cells_missing", cells_pct.alias("cells_missing_pct"))


def rows_with_missing(df: DataFrame, columns: list[str] | None = None,
                      mode: str = "keep") -> DataFrame:
    columns = columns or df.columns
    any_missing = F.lit(False)
    for c in columns:
        any_missing = any_missing | _missing(df, c)
    return df.filter(any_missing if mode == "keep" else ~any_missing)


# --------------------------------------------------------------------------- describe

def _quantiles(c: Column, probs: list[float]) -> list[Column]:
    return [F.percentile(c, p) for p in probs]


def column_summary(df: DataFrame) -> DataFrame:
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    schema = ("column_name string, kind string, count bigint, mean double, std double, "
              "min double, p25 double, p50 double, p75 double, max double, distinct bigint, "
              "top string, freq bigint")
    parts = []
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            v = _value(df, c).cast("double")
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                     F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                     *[q.alias(f"q{j}_{i}") for j, q in enumerate(_quantiles(v, [.25, .5, .75]))],
                     F.max(v).alias(f"max{i}")]
        row = df.agg(*aggs)
        parts.append(row.select(F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit("numeric").alias("kind"),
            F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            F.col(f"q0_{i}").alias("p25"), F.col(f"q1_{i}").alias("p50"),
            F.col(f"q2_{i}").alias("p75"), F.col(f"max{i}").alias("max"),
            F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")) for i, c in enumerate(numeric)])).alias("e"))
            .select("e.*"))
    for c in text:
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(
            F.count(F.lit(1)).alias("f"))
        summary = counts.agg(
            F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("count"),
            F.count(F.lit(1)).alias("distinct"),
            F.min_by(F.col("v"), F.struct(-F.col("f"), F.col("v"))).alias("top"),
            F.max("f").alias("freq"))
        parts.append(summary.select(
            F.lit(c).alias("column_name"), F.lit("text").alias("kind"), "count",
            *[F.lit(None).cast("double").alias(k) for k in
              ("mean", "std", "min", "p25", "p50", "p75", "max")],
            F.col("distinct").cast("bigint"), "top", F.col("freq").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- groups

def _mode_per_group(values: DataFrame, group: str, value: str) -> DataFrame:
    """Smallest of the most frequent values per group, by two partial aggregates."""
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__f"))
    return counts.groupBy(group).agg(
        F.min_by(F.col(value), F.struct(-F.col("__f"), F.col(value))).alias("mode"))


def group_statistics(df: DataFrame, value: str, group: str) -> DataFrame:
    v = _value(df, value).cast("double")
    rows = df.select(F.col(group).cast("string").alias("grp"), v.alias("x")).filter(
        F.col("grp").isNotNull() & F.col("x").isNotNull())
    n = F.count("x")
    nd = n.cast("double")
    var_pop = F.var_pop("x")
    skew_adj = F.skewness("x") * F.sqrt(nd * (nd - 1)) / (nd - 2)
    kurt_adj = ((nd + 1) * F.kurtosis("x") + 6) * (nd - 1) / ((nd - 2) * (nd - 3))
    stats = rows.groupBy("grp").agg(
        n.alias("count"), F.min("x").alias("min"), F.avg("x").alias("mean"),
        F.median("x").alias("median"), F.max("x").alias("max"), F.sum("x").alias("sum"),
        var_pop.alias("var"), F.stddev_pop("x").alias("std"),
        F.when(n < 3, F.lit(None)).when(var_pop == 0, F.lit(0.0)).otherwise(skew_adj).alias("skew"),
        F.when(n < 4, F.lit(None)).when(var_pop == 0, F.lit(0.0)).otherwise(kurt_adj)
        .alias("kurtosis"))
    stats = stats.join(_mode_per_group(rows, "grp", "x"), "grp", "left")
    cv = F.when(F.col("mean") != 0, F.abs(100 * F.col("std") / F.col("mean")))
    stats = stats.withColumn("cv", cv).withColumn("__x", F.col("count") * F.col("std") * F.col("cv"))
    # group-level table: the window spans one row per group
    mx = F.max("__x").over(Window.partitionBy())
    return stats.select(
        "grp", "count", "min", "mean", "median", "mode", "max", "sum", "var", "std", "cv",
        "skew", "kurtosis",
        F.when(mx > 0, 100 * F.col("__x") / mx).alias("score"))


def value_counts(df: DataFrame, column: str, k: int | None = None,
                 reverse: bool = False) -> DataFrame:
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    order = F.asc("n") if reverse else F.desc("n")
    # level-scale window: one row per distinct value
    ranked = counts.select(
        "value", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
        F.row_number().over(Window.orderBy(order, F.asc("value"))).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= k) if k is not None else ranked


def class_balance(df: DataFrame, a: str, b: str, condition: Column | None = None) -> DataFrame:
    rows = df.filter(condition) if condition is not None else df
    rows = rows.select(F.col(a).cast("string").alias("a_value"),
                       F.col(b).cast("string").alias("b_value")).filter(
        F.col("a_value").isNotNull() & F.col("b_value").isNotNull())
    counts = rows.groupBy("a_value", "b_value").agg(F.count(F.lit(1)).alias("n"))
    a_levels = counts.select("a_value").distinct()
    b_levels = counts.groupBy("b_value").agg(F.sum("n").alias("__b_total"))
    # the result is the full product of the (small) level tables by definition
    grid = a_levels.crossJoin(b_levels)
    out = grid.join(counts, ["a_value", "b_value"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("a_value", "b_value", n.alias("n"),
                      (n * 100.0 / F.col("__b_total")).alias("pct"))


def target_rate_by_category(df: DataFrame, column: str, target: str = "TARGET") -> DataFrame:
    rows = df.filter(F.col(target).isNotNull() & F.col(column).isNotNull())
    return rows.groupBy(F.col(column).cast("string").alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(target) == 1).alias("n_target")).select(
        "level", "n", "n_target", (F.col("n_target") * 100.0 / F.col("n")).alias("rate_pct"))


def _grouped_values(df: DataFrame, value: str, group: str | None) -> DataFrame:
    v = _value(df, value).cast("double")
    g = F.col(group).cast("string") if group else F.lit(None).cast("string")
    rows = df.select(g.alias("grp"), v.alias("x")).filter(F.col("x").isNotNull())
    if group:
        rows = rows.filter(F.col("grp").isNotNull())
    return rows


def histogram_bins(df: DataFrame, value: str, bins: int = 10, group: str | None = None) -> DataFrame:
    rows = _grouped_values(df, value, group)
    bounds = rows.groupBy("grp").agg(F.min("x").alias("__mn"), F.max("x").alias("__mx"))
    lo = F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn"))
    hi = F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx"))
    bounds = bounds.select("grp", lo.alias("lo"), hi.alias("hi"),
                           ((hi - lo) / bins).alias("w"))
    b = bounds.withColumnRenamed("grp", "__g")
    joined = rows.join(b, F.col("grp").eqNullSafe(F.col("__g")), "inner")
    raw = (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")
    raw = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower_of = F.col("lo") + (raw - 1) * F.col("w")
    upper_of = F.col("lo") + raw * F.col("w")
    fixed = (F.when((F.col("x") < lower_of) & (raw > 1), raw - 1)
             .when((F.col("x") >= upper_of) & (raw < bins), raw + 1).otherwise(raw))
    counts = joined.groupBy(F.col("grp").alias("__cg"), fixed.alias("__cb")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = bounds.select("grp", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, F.col("grp").eqNullSafe(F.col("__cg")) & (F.col("bin") == F.col("__cb")),
                    "left")
    return out.select("grp", F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def boxplot_stats(df: DataFrame, value: str, group: str | None = None) -> DataFrame:
    rows = _grouped_values(df, value, group)
    q = rows.groupBy("grp").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        F.percentile("x", 0.25).alias("q1"), F.median("x").alias("median"),
        F.percentile("x", 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - 1.5 * F.col("iqr")
    fence_hi = F.col("q3") + 1.5 * F.col("iqr")
    fences = q.select("grp", fence_lo.alias("__lo"), fence_hi.alias("__hi"))
    if group:
        joined = rows.join(fences, "grp", "inner")
    else:
        # a single group: its one-row fence table is broadcast to every task
        joined = rows.crossJoin(F.broadcast(fences.drop("grp")))
    w = joined.groupBy("grp").agg(
        F.min(F.when(F.col("x") >= F.col("__lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("__hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("__lo")) | (F.col("x") > F.col("__hi"))).alias("n_outliers"))
    w = w.withColumnRenamed("grp", "__g")
    out = q.join(w, F.col("grp").eqNullSafe(F.col("__g")), "left")
    return out.select("grp", "n", "mean", "q1", "median", "q3", "iqr", "lower_whisker",
                      "upper_whisker", "n_outliers")


def density_estimate(df: DataFrame, value: str, group: str | None = None,
                     grid_points: int = 200) -> DataFrame:
    """Gaussian KDE on a per-group grid; each row adds its kernel at all grid points.

    The per-row contributions are an array expression summed by a partial
    aggregate, so the shuffle carries one array per group and map task.
    """
    v = _value(df, value).cast("double")
    g = F.col(group).cast("string") if group else F.lit(None).cast("string")
    rows = df.select(g.alias("grp"), v.alias("x")).filter(F.col("x").isNotNull())
    params = rows.groupBy("grp").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("mn"), F.max("x").alias("mx"))
    params = params.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    params = params.withColumn("start", F.col("mn") - 3 * F.col("h")).withColumn(
        "step", (F.col("mx") - F.col("mn") + 6 * F.col("h")) / (grid_points - 1))
    joined = rows.join(params.select(F.col("grp").alias("__g"), "h", "start", "step"),
                       F.col("grp").eqNullSafe(F.col("__g")), "inner")
    idx = F.sequence(F.lit(0), F.lit(grid_points - 1))
    inv_sqrt_2pi = 1.0 / math.sqrt(2 * math.pi)
    contrib = F.transform(idx, lambda i: F.exp(-0.5 * F.pow(
        (F.col("start") + i * F.col("step") - F.col("x")) / F.col("h"), 2)) * inv_sqrt_2pi)
    exploded = joined.select("grp", F.posexplode(contrib).alias("grid_index", "k"))
    sums = exploded.groupBy(F.col("grp").alias("__g"), "grid_index").agg(F.sum("k").alias("ksum"))
    out = sums.join(params, F.col("grp").eqNullSafe(F.col("__g")), "inner")
    return out.select("grp", F.col("grid_index").cast("int"),
                      (F.col("start") + F.col("grid_index") * F.col("step")).alias("x"),
                      (F.col("ksum") / (F.col("n") * F.col("h"))).alias("density"))


# --------------------------------------------------------------------------- concentration

def _distinct_value_table(values: DataFrame) -> DataFrame:
    return values.groupBy("x").agg(F.count(F.lit(1)).alias("c"),
                                   F.sum("x").alias("s"))


def lorenz_curve(df: DataFrame, value: str, chunk: int = 100_000) -> DataFrame:
    """(k, pop_share, value_share) for k = 0..n over the ascending values.

    Values are grouped to one row per distinct value, running counts and
    sums come from ``prefix_sums``, and each distinct value then expands to
    its copies in chunks so a heavily repeated value is spread over tasks.
    """
    rows = df.select(_value(df, value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    dv = prefix_sums(_distinct_value_table(rows), "x", ["c", "s"])
    totals = dv.agg(F.sum("c").alias("__N"), F.sum("s").alias("__S"))
    dv = dv.crossJoin(F.broadcast(totals))
    dv = dv.select("x", "c", "__N", "__S", (F.col("cum_c") - F.col("c")).alias("before_c"),
                   (F.col("cum_s") - F.col("s")).alias("before_s"))
    chunks = dv.select("*", F.explode(F.sequence(F.lit(0), ((F.col("c") - 1) / chunk)
                                                 .cast("bigint"))).alias("chunk"))
    chunks = chunks.repartition("x", "chunk")
    j = F.explode(F.sequence(F.col("chunk") * chunk + 1,
                             F.least(F.col("c"), (F.col("chunk") + 1) * chunk)))
    expanded = chunks.select("__N", "__S", "x", "before_c", "before_s", j.alias("j"))
    k = F.col("before_c") + F.col("j")
    body = expanded.select(k.cast("bigint").alias("k"), (k / F.col("__N")).alias("pop_share"),
                           F.when(F.col("__S") != 0, (F.col("before_s") + F.col("j") * F.col("x"))
                                  / F.col("__S")).alias("value_share"))
    zero = totals.select(F.lit(0).cast("bigint").alias("k"), F.lit(0.0).alias("pop_share"),
                         F.when(F.col("__S") != 0, F.lit(0.0)).alias("value_share"))
    return zero.unionByName(body)


def gini_coefficient(df: DataFrame, value: str, group: str | None = None) -> DataFrame:
    v = _value(df, value).cast("double")
    rows = df.select(v.alias("x"), *( [F.col(group).alias("g")] if group else [])).filter(
        F.col("x").isNotNull())
    if group:
        rows = rows.filter(F.col("g").isNotNull()).groupBy("g").agg(F.sum("x").alias("x"))
    dv = prefix_sums(_distinct_value_table(rows), "x", ["c"])
    # ranks of a value's copies are before+1 .. before+c
    before = F.col("cum_c") - F.col("c")
    rank_sum = F.col("c") * before + F.col("c") * (F.col("c") + 1) / 2
    agg = dv.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"),
                 F.sum("s").alias("total"), F.sum(F.col("x") * rank_sum).alias("__ix"))
    n = F.col("n").cast("double")
    gini = F.when((F.col("n") > 0) & (F.col("total") != 0),
                  2 * F.col("__ix") / (n * F.col("total")) - (n + 1) / n)
    return agg.select("n", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"), gini.alias("gini"))
