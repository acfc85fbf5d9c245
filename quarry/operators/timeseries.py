"""Time-series operators over long tables ``(key, ts, values...)``.

Everything here is a window partitioned by the series key (a series is
bounded by its time span), or an aggregate by key.  No window runs without
a partition.  Recursive or matrix computations live in
``quarry.operators.series_kernels`` and run per series through
``applyInPandas``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["v1", "v2", "v3"]
#: Parts per core into which the series are dealt.
TASKS_PER_CORE = 3


def _clean(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def hourly_grid(points: DataFrame, key: str = "series_key", ts: str = "ts",
                values: list[str] | None = None) -> DataFrame:
    """Regular hourly grid per series: repeats dropped, same-hour rows averaged,
    gaps filled by linear interpolation in time between the nearest non-null
    neighbours of the same series and column."""
    values = values or VALUE_COLUMNS
    rows = points.select(key, ts, *values).dropDuplicates()
    hours = rows.groupBy(key, F.date_trunc("hour", F.col(ts)).alias(ts)).agg(
        *[F.avg(_clean(v)).alias(v) for v in values], F.lit(True).alias("__seen"))
    # readings pack into few bytes but need memory to sort, so their partitions must not be merged
    hours = hours.repartition(TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism, key)
    span = hours.groupBy(key).agg(F.min(ts).alias("__lo"), F.max(ts).alias("__hi"))
    grid = span.select(key, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 HOUR"))).alias(ts))
    joined = grid.join(hours, [key, ts], "left")
    epoch = F.unix_micros(F.col(ts)).cast("double")
    # both neighbours use running frames (linear per series): "next" is the
    # running last value in descending time order
    before = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(F.desc(ts)).rowsBetween(Window.unboundedPreceding, 0)
    out = [F.col(key), F.col(ts)]
    for v in values:
        pt = F.when(F.col(v).isNotNull(), epoch)
        prev_v = F.last(F.col(v), ignorenulls=True).over(before)
        prev_t = F.last(pt, ignorenulls=True).over(before)
        next_v = F.last(F.col(v), ignorenulls=True).over(after)
        next_t = F.last(pt, ignorenulls=True).over(after)
        interp = F.when(next_t == prev_t, prev_v).otherwise(
            prev_v + (next_v - prev_v) * (epoch - prev_t) / (next_t - prev_t))
        out.append(F.coalesce(F.col(v), interp).alias(v))
    out.append(F.col("__seen").isNull().alias("filled"))
    return joined.select(*out)


def with_position(grid: DataFrame, key: str = "series_key", ts: str = "ts") -> DataFrame:
    """0-based position of each row within its series, in time order."""
    return grid.withColumn("pos", F.row_number().over(Window.partitionBy(key).orderBy(ts)) - 1)


def time_delay_embedding(grid: DataFrame, value: str = "v1", n_lags: int = 2, horizon: int = 2,
                         key: str = "series_key", ts: str = "ts") -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts)
    lags = {f"t_m{i}": F.lag(value, i + 1).over(w) for i in range(n_lags)}
    leads = {f"t_p{j + 1}": (F.col(value) if j == 0 else F.lead(value, j).over(w))
             for j in range(horizon)}
    ordered = [f"t_m{i}" for i in reversed(range(n_lags))] + [f"t_p{j + 1}" for j in range(horizon)]
    wide = grid.select(key, ts, *[e.alias(n) for n, e in {**lags, **leads}.items()])
    complete = F.lit(True)
    for c in ordered:
        complete = complete & F.col(c).isNotNull()
    return wide.filter(complete).select(key, ts, *ordered)


def running_stats(grid: DataFrame, value: str = "v1", key: str = "series_key",
                  ts: str = "ts") -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(key, ts,
                       F.coalesce(F.sum(value).over(w), F.lit(0.0)).alias("cum_sum"),
                       F.avg(value).over(w).alias("cum_mean"),
                       F.stddev_samp(value).over(w).alias("cum_std"))


def moving_average_bands(grid: DataFrame, value: str = "v1", window: int = 24, scale: float = 1.96,
                         key: str = "series_key", ts: str = "ts") -> DataFrame:
    order = Window.partitionBy(key).orderBy(ts)
    frame = order.rowsBetween(1 - window, 0)
    pos = F.row_number().over(order) - 1
    full = (F.count(value).over(frame) == window) & (F.count(F.lit(1)).over(frame) == window)
    ma = F.when(full, F.avg(value).over(frame))
    rows = grid.select(key, ts, F.col(value).alias("value"), ma.alias("moving_avg"), pos.alias("pos"))
    resid = F.when(F.col("pos") >= window, F.col("value") - F.col("moving_avg"))
    errs = rows.groupBy(key).agg(F.avg(F.abs(resid)).alias("__mae"),
                                 F.stddev_pop(resid).alias("__dev"))
    out = rows.join(errs, key, "left")
    half = F.col("__mae") + scale * F.col("__dev")
    lower = F.col("moving_avg") - half
    upper = F.col("moving_avg") + half
    outside = F.when(lower.isNotNull() & upper.isNotNull() & F.col("value").isNotNull(),
                     (F.col("value") < lower) | (F.col("value") > upper))
    return out.select(key, ts, "value", "moving_avg", lower.alias("lower"), upper.alias("upper"),
                      outside.alias("outside"))


def seasonal_decomposition(grid: DataFrame, value: str = "v1", period: int = 24,
                           model: str = "additive", key: str = "series_key",
                           ts: str = "ts") -> DataFrame:
    order = Window.partitionBy(key).orderBy(ts)
    half = period // 2
    if period % 2 == 0:
        frame = order.rowsBetween(-half, half)
        total = F.sum(value).over(frame) - 0.5 * (F.lag(value, half).over(order)
                                                  + F.lead(value, half).over(order))
        n_needed = period + 1
    else:
        frame = order.rowsBetween(-half, half)
        total = F.sum(value).over(frame)
        n_needed = period
    complete = F.count(value).over(frame) == n_needed
    trend = F.when(complete, total / period)
    pos = F.row_number().over(order) - 1
    rows = grid.select(key, ts, F.col(value).alias("observed"), trend.alias("trend"),
                       pos.alias("pos"))
    mult = model.startswith("mult")
    detr = (F.col("observed") / F.col("trend")) if mult else (F.col("observed") - F.col("trend"))
    rows = rows.withColumn("phase", F.pmod(F.col("pos"), F.lit(period)))
    phase = rows.groupBy(key, "phase").agg(F.avg(detr).alias("__prof"))
    level = phase.groupBy(key).agg(F.avg("__prof").alias("__pm"))
    prof = phase.join(level, key).select(
        key, "phase", ((F.col("__prof") / F.col("__pm")) if mult
                       else (F.col("__prof") - F.col("__pm"))).alias("seasonal"))
    out = rows.join(prof, [key, "phase"], "left")
    resid = (F.col("observed") / (F.col("trend") * F.col("seasonal"))) if mult else (
        F.col("observed") - F.col("trend") - F.col("seasonal"))
    return out.select(key, ts, "observed", "trend", "seasonal",
                      F.when(F.col("trend").isNotNull(), resid).alias("resid"))


def holdout_tail(grid: DataFrame, hours: int = 24, key: str = "series_key", ts: str = "ts"):
    """Split each series into training rows and its last ``hours`` rows."""
    desc = Window.partitionBy(key).orderBy(F.desc(ts))
    ranked = grid.withColumn("__back", F.row_number().over(desc))
    return ranked.filter(F.col("__back") > hours), ranked.filter(F.col("__back") <= hours)


def invert_differencing(grid: DataFrame, value: str = "v1", horizon: int = 24,
                        second_diff: bool = False, key: str = "series_key",
                        ts: str = "ts") -> DataFrame:
    """Rebuild levels from stand-in differenced forecasts (the true differences
    of the held-out hours) and the last training levels."""
    order = Window.partitionBy(key).orderBy(ts)
    d1 = F.col(value) - F.lag(value, 1).over(order)
    rows = grid.select(key, ts, F.col(value).alias("y"), d1.alias("d1"))
    rows = rows.withColumn("d2", F.col("d1") - F.lag("d1", 1).over(order))
    desc = Window.partitionBy(key).orderBy(F.desc(ts))
    rows = rows.withColumn("__back", F.row_number().over(desc))
    train_tail = rows.filter((F.col("__back") > horizon) & (F.col("__back") <= horizon + 2))
    anchors = train_tail.groupBy(key).agg(
        F.max(F.when(F.col("__back") == horizon + 1, F.col("y"))).alias("L"),
        F.max(F.when(F.col("__back") == horizon + 2, F.col("y"))).alias("__prev"))
    anchors = anchors.withColumn("S", F.col("L") - F.col("__prev"))
    fc = rows.filter(F.col("__back") <= horizon).select(
        key, ts, (horizon + 1 - F.col("__back")).alias("step"),
        F.col("d2" if second_diff else "d1").alias("d"))
    fc = fc.join(anchors, key, "inner")
    cum = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    if second_diff:
        slope = F.col("S") + F.sum("d").over(cum)
        fc = fc.withColumn("slope", slope)
        level = F.col("L") + F.sum("slope").over(cum)
    else:
        level = F.col("L") + F.sum("d").over(cum)
    return fc.select(key, F.col("step").cast("int").alias("step"), level.alias("level"))


def forecast_error_metrics(grid: DataFrame, value: str = "v1", horizon: int = 24,
                           season: int = 24, key: str = "series_key", ts: str = "ts") -> DataFrame:
    """Score naive and seasonal-naive stand-in forecasts on the last ``horizon`` hours."""
    order = Window.partitionBy(key).orderBy(ts)
    desc = Window.partitionBy(key).orderBy(F.desc(ts))
    rows = grid.select(key, ts, F.col(value).alias("a"),
                       F.lag(value, season).over(order).alias("__seasonal"),
                       F.row_number().over(desc).alias("__back"))
    last_train = rows.filter(F.col("__back") == horizon + 1).select(key, F.col("a").alias("__last"))
    test = rows.filter(F.col("__back") <= horizon).join(last_train, key, "left")
    both = test.select(key, "a", F.explode(F.array(
        F.struct(F.lit("naive").alias("model"), F.col("__last").alias("p")),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("__seasonal").alias("p")))).alias("m"))
    both = both.select(key, "a", "m.model", "m.p").filter(F.col("a").isNotNull() & F.col("p").isNotNull())
    err = F.col("p") - F.col("a")
    denom = (F.abs(F.col("p")) + F.abs(F.col("a"))) / 2
    sm_term = F.when(denom == 0, F.lit(0.0)).otherwise(F.abs(err) / denom)
    scores = both.groupBy(key, "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.avg(F.when(F.col("a") != 0, F.abs(err) / F.abs(F.col("a")))).alias("mape"),
        F.bround(100 * F.avg(sm_term), 2).alias("smape"))
    scores = scores.withColumn("rmse", F.sqrt("mse"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("rmse", "model")).cast("int")
    return scores.select(key, "model", "n", "mae", "mse", "rmse", "mape", "smape", rank.alias("rank"))


# --------------------------------------------------------------------------- splits

#: Splits that keep the order of time.
TEMPORAL_METHODS = ("holdout", "blocked", "hv_blocked", "sliding")


def fold_role(method: str, p: Column, n: Column, fold: Column, k: int = 5, gap: int | None = None,
              test_size: float = 0.3) -> Column:
    """'test', 'train' or null: what position ``p`` of a series of ``n`` rows is in a fold.

    The gap defaults to 2 rows around the test block for hv_blocked and to none for sliding.
    """
    if method == "holdout":
        return F.when(p >= n - F.ceil(n * F.lit(test_size)), "test").otherwise("train")
    if method in ("blocked", "hv_blocked"):
        extra = F.pmod(n, F.lit(k))
        base = (n / k).cast("long")
        start = fold * base + F.least(fold, extra)
        end = start + base + F.when(fold < extra, 1).otherwise(0)
        train = F.lit(True)
        if method == "hv_blocked":
            gap = 2 if gap is None else gap
            train = ~(((p >= start - gap) & (p < start)) | ((p >= end - 1) & (p < end - 1 + gap)))
    elif method == "sliding":
        size = (n / (k + 1)).cast("long")
        start = n - (F.lit(k) - fold) * size
        end = start + size
        last = start - (gap or 0)
        train = (p >= F.greatest(last - (n / k).cast("long"), F.lit(0))) & (p < last)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return F.when((p >= start) & (p < end), "test").when(train, "train")


def temporal_cv_splits(grid: DataFrame, method: str = "blocked", k: int = 5, gap: int | None = None,
                       test_size: float = 0.3, key: str = "series_key", ts: str = "ts") -> DataFrame:
    """(key, ts, fold, role) for holdout, blocked, hv_blocked and sliding splits.

    Fold bounds are integer arithmetic on the row position and the series
    length; folds are generated by exploding a fold index per row.
    """
    order = Window.partitionBy(key).orderBy(ts)
    folds = F.sequence(F.lit(0), F.lit(0 if method == "holdout" else k - 1))
    rows = grid.select(key, ts, (F.row_number().over(order) - 1).alias("p"),
                       F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n")).withColumn("fold", F.explode(folds))
    role = fold_role(method, F.col("p"), F.col("n"), F.col("fold"), k, gap, test_size)
    return rows.select(key, ts, "fold", role.alias("role")).filter(F.col("role").isNotNull())


def _unit_hash(*cols: Column) -> Column:
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def randomised_cv_splits(grid: DataFrame, method: str = "modified", k: int = 5, gap: int = 1,
                         train_size: float = 0.5, test_size: float = 0.1, seed: int = 0,
                         key: str = "series_key", ts: str = "ts") -> DataFrame:
    """(key, ts, fold, origin, role) for shuffled-with-gap and Monte Carlo splits.

    Shuffles and origins come from a seeded hash of the series key and the
    position (or fold), so they do not depend on partitioning.
    """
    order = Window.partitionBy(key).orderBy(ts)
    rows = grid.select(key, ts, (F.row_number().over(order) - 1).alias("p"),
                       F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n"))
    p, n = F.col("p"), F.col("n")
    if method == "modified":
        shuffle = Window.partitionBy(key).orderBy(_unit_hash(F.lit(seed), F.col(key), p), p)
        rows = rows.withColumn("q", F.row_number().over(shuffle) - 1)
        base = (n / k).cast("long")
        extra = F.pmod(n, F.lit(k))
        # blocked fold of the shuffled index q
        q = F.col("q")
        big = (base + 1) * extra
        own = F.when(q < big, (q / (base + 1)).cast("long")).otherwise(
            extra + ((q - big) / F.greatest(base, F.lit(1))).cast("long"))
        # the folds tested near a row are found before the row is repeated for each fold
        near = Window.partitionBy(key).orderBy("p").rowsBetween(-gap, gap)
        rows = rows.withColumn("own", own).withColumn("tested", F.collect_set("own").over(near)).withColumn(
            "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        role = F.when(F.col("own") == F.col("fold"), "test").when(
            ~F.array_contains("tested", F.col("fold").cast("long")), "train")
        return rows.select(key, ts, F.col("fold").cast("int"), F.lit(None).cast("int").alias("origin"),
                           role.alias("role")).filter(F.col("role").isNotNull())
    if method != "montecarlo":
        raise ValueError(f"unknown split method {method!r}")
    a = F.floor(n * F.lit(train_size)).cast("long") - 1
    b = F.floor(n * F.lit(test_size)).cast("long") - 1
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    lo = a + 1
    hi = n - b - 1
    origin = (lo + F.floor(_unit_hash(F.lit(seed), F.col(key), F.col("fold")) * (hi - lo))).cast("long")
    rows = rows.withColumn("origin", origin).withColumn("__a", a).withColumn("__b", b)
    o = F.col("origin")
    is_test = (p >= o) & (p < o + F.col("__b"))
    train = (p >= o - F.col("__a") - 1) & (p < o - F.greatest(F.lit(gap - 1), F.lit(0)))
    role = F.when(is_test, "test").when(train, "train")
    return rows.select(key, ts, F.col("fold").cast("int"), o.cast("int").alias("origin"),
                       role.alias("role")).filter(F.col("role").isNotNull())
