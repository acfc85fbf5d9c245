"""Row and column cleaning: repeats, most-complete rows, uninformative
columns, type narrowing, faceted filters, reproducible samples.

Decisions about columns (drop, narrow) come from one aggregate row whose
size is the column count; the row data itself is only filtered and
projected by Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import FLOAT_TYPES, INTEGER_TYPES, clean_float, is_missing
from quarry.operators.encoding import small_distinct_counts


def _value(df: DataFrame, c: str) -> Column:
    return clean_float(F.col(c), df.schema[c].dataType)


def duplicate_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of exact repeated rows and of repeated key values (nulls equal)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    rows = per_row.agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).alias("n_distinct_rows"))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
    key_stats = per_key.agg(
        F.count_if(F.col("__c") > 1).alias("n_keys_repeated"),
        F.coalesce(F.sum(F.when(F.col("__c") > 1, F.col("__c"))), F.lit(0)).cast("bigint")
        .alias("n_rows_with_repeated_key"))
    return rows.crossJoin(key_stats).select(
        "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeat_rows"),
        "n_keys_repeated", "n_rows_with_repeated_key")


def keep_most_complete(df: DataFrame, key: str) -> DataFrame:
    """One row per key: fewest missing cells, then the lexicographically smallest row.

    ``min_by`` with a struct ordering is a partial aggregate, so a key with
    many rows is reduced on the map side.
    """
    cols = df.columns
    nulls = sum((F.when(is_missing(F.col(c), df.schema[c].dataType), 1).otherwise(0) for c in cols),
                F.lit(0))
    order_parts = [nulls.alias("__nulls")]
    for i, c in enumerate(cols):
        order_parts += [F.col(c).isNull().alias(f"__n{i}"), F.col(c).alias(f"__v{i}")]
    best = (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_parts)).alias("r")))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def drop_uninformative_report(df: DataFrame) -> DataFrame:
    """(column_name, n_non_null, n_distinct, dropped, reason) for every column."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = _value(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.count_distinct(v).alias(f"d{i}")]
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_non_null"),
                 F.col(f"d{i}").alias("n_distinct")) for i, c in enumerate(df.columns)])).alias("e"))
    return long.select(
        "e.column_name", F.col("e.n_non_null").cast("bigint").alias("n_non_null"),
        F.col("e.n_distinct").cast("bigint").alias("n_distinct"),
        (F.col("e.n_distinct") < 2).alias("dropped"),
        F.when(F.col("e.n_non_null") == 0, "all_null").when(F.col("e.n_distinct") == 1, "constant")
        .alias("reason"))


def uninformative_columns(df: DataFrame) -> list[str]:
    """Columns that are all missing or hold fewer than two distinct values."""
    counts = small_distinct_counts(df.select(*[_value(df, c).alias(c) for c in df.columns]),
                                   df.columns, limit=2)
    return [c for c, n in counts.items() if n is not None and n < 2]


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    row = df.agg(*[F.count(_value(df, c)).alias(c) for c in df.columns]).first()
    return df.drop(*[c for c in df.columns if row[c] == 0])


INT_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
              ("int", -2147483648, 2147483647), ("bigint", -9223372036854775808, 9223372036854775807)]
FLOAT32_MAX = 3.4028235e38


def downcast_report(df: DataFrame, floats: bool = False) -> DataFrame:
    """(column_name, min, max, old_type, new_type) for every numeric column."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES)]
    spark = df.sparkSession
    if not numeric:
        return spark.createDataFrame([], "column_name string, min double, max double, "
                                         "old_type string, new_type string")
    row = df.agg(*[e for i, f in enumerate(numeric) for e in (
        F.min(_value(df, f.name)).alias(f"mn{i}"), F.max(_value(df, f.name)).alias(f"mx{i}"))])
    entries = []
    for i, f in enumerate(numeric):
        mn, mx = F.col(f"mn{i}"), F.col(f"mx{i}")
        old = f.dataType.simpleString()
        if isinstance(f.dataType, INTEGER_TYPES):
            new = F.lit(old)
            for name, lo, hi in reversed(INT_RANGES):
                new = F.when((mn > lo) & (mx < hi), F.lit(name)).otherwise(new)
            new = F.when(mn.isNull(), F.lit(old)).otherwise(new)
        elif floats:
            new = F.when(mn.isNull(), F.lit(old)).when(
                (mn > -FLOAT32_MAX) & (mx < FLOAT32_MAX), F.lit("float")).otherwise(F.lit("double"))
        else:
            new = F.lit(old)
        entries.append(F.struct(F.lit(f.name).alias("column_name"), mn.cast("double").alias("min"),
                                mx.cast("double").alias("max"), F.lit(old).alias("old_type"),
                                new.alias("new_type")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def apply_downcast(df: DataFrame, report_rows: list) -> DataFrame:
    new_types = {r["column_name"]: r["new_type"] for r in report_rows}
    return df.select(*[F.col(c).cast(new_types[c]).alias(c) if c in new_types else F.col(c)
                       for c in df.columns])


def faceted_filter(df: DataFrame, facets: dict) -> DataFrame:
    """Keep rows passing every facet; the facet kind follows the column's cardinality.

    Under 10 distinct values: membership in a value set.  Otherwise numbers
    and timestamps take an inclusive [lo, hi] range and strings a regular
    expression searched anywhere in the value.  A null fails its facet.
    """
    if not facets:
        return df
    counts = small_distinct_counts(df, list(facets), limit=9)
    cond = F.lit(True)
    for c, selection in facets.items():
        dtype = df.schema[c].dataType
        col = F.col(c)
        if counts[c] is not None and counts[c] < 10:
            values = list(selection) if isinstance(selection, (list, tuple, set)) else [selection]
            cond = cond & col.isin(values) & col.isNotNull()
        elif isinstance(dtype, (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)):
            lo, hi = selection
            cond = cond & col.isNotNull() & col.between(lo, hi)
        elif isinstance(dtype, T.StringType):
            cond = cond & col.isNotNull() & col.rlike(str(selection))
        else:
            raise ValueError(f"no facet kind for column {c} of type {dtype}")
    return df.filter(cond)


def _unit_hash(key: Column, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) from the key and seed alone."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def sample_rows(df: DataFrame, key: str, fraction: float = 0.002, seed: int = 0,
                with_replacement: bool = False) -> DataFrame:
    """Reproducible sample decided by each row's key and the seed.

    With replacement the number of copies is a Poisson draw (mean
    ``fraction``) made by inverting its distribution at a key-derived
    uniform number.
    """
    u = _unit_hash(F.col(key), seed)
    if not with_replacement:
        return df.filter(u < fraction).withColumn("copy", F.lit(1))
    terms = int(fraction + 12 * max(fraction, 1.0) ** 0.5 + 30)
    pk = math.exp(-fraction)
    cdf = pk
    k = F.lit(terms)
    bounds = []
    for i in range(terms):
        bounds.append((cdf, i))
        pk = pk * fraction / (i + 1)
        cdf = cdf + pk
    for bound, i in reversed(bounds):
        k = F.when(u < F.lit(bound), F.lit(i)).otherwise(k)
    with_k = df.withColumn("__k", k)
    return (with_k.filter(F.col("__k") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__k").cast("int"))))
            .drop("__k"))


def composite_score(df: DataFrame, criteria: list[str], inverted: list[str], group: str) -> DataFrame:
    """Criteria scaled by their maximum (inverted ones as 1 - c/max), averaged per row."""
    all_c = list(criteria) + list(inverted)
    maxima = df.agg(*[F.max(c).cast("double").alias(f"__max_{c}") for c in all_c])
    joined = df.crossJoin(F.broadcast(maxima))
    parts = []
    for c in all_c:
        m = F.col(f"__max_{c}")
        scaled = F.when(m != 0, F.col(c) / m)
        parts.append(1 - scaled if c in inverted else scaled)
    score = sum(parts, F.lit(0.0)) / len(parts)
    rows = joined.select(F.col(group).cast("string").alias("grp"), score.alias("score")).filter(
        F.col("grp").isNotNull())
    return rows.groupBy("grp").agg(F.count("score").alias("n_scored"),
                                   F.sum("score").alias("score_sum"),
                                   F.avg("score").alias("score_mean"))


def pivot_summary(df: DataFrame, value: str, row: str, column: str, aggfunc: str = "mean") -> DataFrame:
    v = clean_float(F.col(value), df.schema[value].dataType).cast("double")
    rows = df.select(F.col(row).cast("string").alias("row_level"),
                     F.col(column).cast("string").alias("col_level"), v.alias("v")).filter(
        F.col("row_level").isNotNull() & F.col("col_level").isNotNull())
    func = {"mean": F.avg("v"), "sum": F.sum("v"), "count": F.count("v").cast("double")}[aggfunc]
    return (rows.groupBy("row_level", "col_level").agg(func.alias("value"), F.count("v").alias("__n"))
            .filter(F.col("__n") > 0).drop("__n"))
