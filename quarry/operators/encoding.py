"""Categorical encoders: first-appearance codes, frequency ranks, one-hot
indicators and target-rate risk groups.

Each encoder fits a small level table (one row per distinct level) with an
aggregate, then applies it with a join that adaptive execution turns into a
broadcast once the level table's runtime size is known.  Level tables are
bounded by the column's cardinality, never by the row count, so the
windows that rank levels run over level-scale data only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import INTEGER_TYPES

MAX_LEVELS = 10_000


def fit_first_appearance_codes(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """(level, code): codes 0, 1, ... by the first row of each level in ``order_by``."""
    levels = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("level"))
              .agg(F.min(order_by).alias("__first")))
    return levels.select(
        "level", (F.row_number().over(Window.orderBy("__first", "level")) - 1)
        .cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, column: str, output: str | None = None,
                missing: int = -1) -> DataFrame:
    """Replace ``column`` by its code; null and unseen levels get ``missing``."""
    output = output or column
    tmp = f"__code_{column}"
    lookup = codes.select(F.col("level").alias(f"__lvl_{column}"), F.col("code").alias(tmp))
    joined = df.join(lookup, df[column].eqNullSafe(lookup[f"__lvl_{column}"]), "left")
    code = F.coalesce(F.col(tmp), F.lit(missing)).cast("int")
    if output == column:
        cols = [code.alias(column) if name == column else F.col(name) for name in df.columns]
    else:
        cols = [F.col(name) for name in df.columns if name != output] + [code.alias(output)]
    return joined.select(*cols)


def factorize(df: DataFrame, columns: list[str], order_by: str) -> DataFrame:
    """Apply first-appearance codes to several columns, fitted on ``df`` itself.

    Each column's level table is bounded by ``MAX_LEVELS``; it is collected
    and applied as a literal lookup map, so coding many columns costs one
    projection instead of one join per column.
    """
    maps = {}
    for column in columns:
        codes = fit_first_appearance_codes(df, column, order_by).limit(MAX_LEVELS + 1).collect()
        if len(codes) > MAX_LEVELS:
            df = apply_codes(df, fit_first_appearance_codes(df, column, order_by), column)
            continue
        pairs = [x for r in codes for x in (F.lit(r["level"]), F.lit(int(r["code"])))]
        maps[column] = F.create_map(*pairs) if pairs else None
    out = []
    for name in df.columns:
        if name in maps:
            lookup = maps[name]
            code = F.lit(-1) if lookup is None else F.coalesce(F.element_at(lookup, F.col(name)), F.lit(-1))
            out.append(code.cast("int").alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def ordinal_frequency_codes(df: DataFrame, column: str) -> DataFrame:
    """(level, n, code): 0-based dense rank of level counts, rarest first."""
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("level"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select(
        "level", "n", (F.dense_rank().over(Window.orderBy("n")) - 1).cast("int").alias("code"))


def small_distinct_counts(df: DataFrame, columns: list[str], limit: int = 64) -> dict[str, int | None]:
    """Exact distinct non-null counts for columns with few levels.

    A single HyperLogLog pass screens every column; only columns whose
    estimate is small get an exact ``collect_set`` (bounded by ``limit``).
    Columns above the limit map to None.
    """
    if not columns:
        return {}
    screen = max(2 * limit, limit + 20)
    out: dict[str, int | None] = {c: None for c in columns}
    for start in range(0, len(columns), 40):
        chunk = columns[start:start + 40]
        approx = df.agg(*[F.approx_count_distinct(c, 0.05).alias(c) for c in chunk]).first()
        small = [c for c in chunk if approx[c] <= screen]
        if small:
            exact = df.agg(*[F.size(F.collect_set(c)).alias(c) for c in small]).first()
            for c in small:
                out[c] = int(exact[c]) if exact[c] <= limit else None
    return out


def one_hot_long(df: DataFrame, key: str, columns: list[str],
                 nan_as_category: bool = True) -> DataFrame:
    """(key, indicator, value): one row per input row and indicator.

    The result is the product of rows and levels, so the rows are joined with
    the table of all levels, however many there are.
    """
    cells = [F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level")) for c in columns]
    if not cells:
        return df.select(key, F.lit("").alias("indicator"), F.lit(0).alias("value")).where(F.lit(False))
    levels = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("level IS NOT NULL").distinct()
    if nan_as_category:
        levels = levels.unionByName(df.sparkSession.createDataFrame([(c, None) for c in columns], levels.schema))
    own = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    return df.select(key, own.alias("own")).crossJoin(levels).select(
        key, F.concat_ws("_", "name", F.coalesce("level", F.lit("nan"))).alias("indicator"),
        F.element_at("own", F.col("name")).eqNullSafe(F.col("level")).cast("int").alias("value"))


def categorical_candidates(df: DataFrame, exclude: tuple[str, ...], lo: int = 4,
                           hi: int = 19) -> list[str]:
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType,) + INTEGER_TYPES) and f.name not in exclude]
    counts = small_distinct_counts(df, cols, hi)
    return [c for c in cols if counts[c] is not None and lo <= counts[c] <= hi]


def risk_group_table(df: DataFrame, target: str, columns: list[str], target_val: int = 1,
                     upper: float = 8.2, lower: float = 8.2) -> DataFrame:
    """(column_name, level, n_rows, rate_pct, high_risk, medium_risk, low_risk).

    The columns are unpivoted into one long (column, level) stream and
    counted in a single aggregate, so each column costs no extra scan.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in columns]))
    long = df.select(F.col(target).alias("__t"), pairs.alias("p")).select(
        "__t", "p.column_name", "p.level").filter(F.col("level").isNotNull())
    rates = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("__t") == target_val).alias("__hits"))
    rate = F.bround(F.col("__hits") * 100.0 / F.col("n_rows"), 1)
    hits = F.col("__hits") > 0
    return rates.select(
        "column_name", "level", "n_rows", rate.alias("rate_pct"),
        F.when(hits & (rate >= upper), 1).otherwise(0).alias("high_risk"),
        F.when(hits & (rate > lower) & (rate < upper), 1).otherwise(0).alias("medium_risk"),
        F.when(hits & (rate <= lower), 1).otherwise(0).alias("low_risk"))


def apply_risk_flags(df: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``{col}_HIGH_RISK`` / ``_MEDIUM_RISK`` / ``_LOW_RISK`` flags and drop the sources.

    The rate table has at most 19 levels per column, so it is collected and
    applied as literal lookup maps inside one projection (no join).
    """
    rows = table.filter(F.col("column_name").isin(columns)).collect()
    flags = []
    for c in columns:
        mine = sorted((r for r in rows if r["column_name"] == c), key=lambda r: r["level"])
        text = F.col(c).cast("string")
        for flag in ("high_risk", "medium_risk", "low_risk"):
            pairs = [x for r in mine for x in (F.lit(r["level"]), F.lit(int(r[flag])))]
            lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
            flags.append(F.coalesce(F.element_at(lookup, text), F.lit(0)).cast("int")
                         .alias(f"{c}_{flag.upper()}"))
    return df.select(*[F.col(c) for c in df.columns if c not in columns], *flags)
