"""Validation of the raw credit tables and the baseline flattening of the
credit hierarchy.

The integrity report counts, per table and check, the rows that fail:
orphans (anti joins against the whole parent table), exact repeats,
repeated keys, null keys and the 365243 date sentinel; the failing rows of
each check can be written to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_result_dir
from quarry.sources import read_table, write_parquet

NO_DATE = 365243
PARENT = {"bureau": ("SK_ID_CURR", "application"), "previous_application": ("SK_ID_CURR", "application"),
          "pos_cash": ("SK_ID_CURR", "application"), "installments": ("SK_ID_CURR", "application"),
          "credit_card": ("SK_ID_CURR", "application"), "bureau_balance": ("SK_ID_BUREAU", "bureau")}
PREV_CHILDREN = ("pos_cash", "installments", "credit_card")
UNIQUE_KEY = {"application": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV"}
ID_COLUMNS = {"application": ["SK_ID_CURR"], "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
              "bureau_balance": ["SK_ID_BUREAU"], "previous_application": ["SK_ID_PREV", "SK_ID_CURR"],
              "pos_cash": ["SK_ID_PREV", "SK_ID_CURR"], "installments": ["SK_ID_PREV", "SK_ID_CURR"],
              "credit_card": ["SK_ID_PREV", "SK_ID_CURR"]}
TABLES = ["application", "bureau", "bureau_balance", "previous_application", "pos_cash", "installments",
          "credit_card"]


def _repeats(df: DataFrame) -> DataFrame:
    """Every copy after the first of an exact repeated row."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c")).filter(F.col("__c") > 1)
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("__c"))).alias("__copy")).drop("__copy")


def integrity_failures(tables: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    out = {}
    for name, df in tables.items():
        if name in PARENT:
            col, parent = PARENT[name]
            out[(name, "orphan")] = df.join(tables[parent].select(col).distinct(), col, "left_anti")
        if name in PREV_CHILDREN:
            out[(name, "orphan_prev")] = df.join(
                tables["previous_application"].select("SK_ID_PREV").distinct(), "SK_ID_PREV", "left_anti")
        out[(name, "repeated_row")] = _repeats(df)
        if name in UNIQUE_KEY:
            key = UNIQUE_KEY[name]
            counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("__c")).filter(F.col("__c") > 1)
            out[(name, "repeated_key")] = counted.select(
                key, F.explode(F.sequence(F.lit(2), F.col("__c"))).alias("__copy"))
        null_key = None
        for c in ID_COLUMNS[name]:
            null_key = F.col(c).isNull() if null_key is None else null_key | F.col(c).isNull()
        out[(name, "null_key")] = df.filter(null_key)
        if name == "application":
            out[(name, "sentinel")] = df.filter(F.col("DAYS_EMPLOYED") == NO_DATE)
        if name == "previous_application":
            days = [c for c in df.columns if c.startswith("DAYS_")]
            cond = None
            for c in days:
                cond = (F.col(c) == NO_DATE) if cond is None else cond | (F.col(c) == NO_DATE)
            out[(name, "sentinel")] = df.filter(F.coalesce(cond, F.lit(False)))
    return out


def credit_integrity_report(tables: dict[str, DataFrame], quarantine_dir: str | None = None) -> DataFrame:
    failures = integrity_failures(tables)
    rows = []
    spark = next(iter(tables.values())).sparkSession
    for (name, check), bad in failures.items():
        if quarantine_dir:
            write_parquet(bad, f"{quarantine_dir}/{name}/{check}")
        rows.append((name, check, bad.count()))
    return spark.createDataFrame(rows, "table_name string, check_name string, n_rows bigint")


def credit_integrity_report_job(spark, data_dir, quarantine_dir: str | None = None):
    """The report; the failing rows go to ``quarantine_dir`` (a new folder if not given)."""
    return credit_integrity_report({t: read_table(spark, data_dir, t) for t in TABLES},
                                   quarantine_dir or new_result_dir(spark, "credit_quarantine"))


def baseline_flat_features(tables: dict[str, DataFrame]) -> DataFrame:
    """(SK_ID_CURR, source, feature, value): row count and mean of every
    numeric column and string-level indicator of each child table.

    Each child becomes a long stream of (applicant, feature, value) that is
    aggregated once; string levels are fitted as bounded vocabularies.
    """
    bb = tables["bureau_balance"]
    statuses = sorted(r[0] for r in bb.select("STATUS").distinct().collect() if r[0] is not None)
    bb_agg = bb.groupBy("SK_ID_BUREAU").agg(
        F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE"),
        *[F.avg(F.when(F.col("STATUS") == s, 1.0).otherwise(0.0)).alias(f"STATUS_{s}") for s in statuses],
        F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"))
    bureau = tables["bureau"].join(bb_agg, "SK_ID_BUREAU", "left")
    children = {"bureau": bureau, "previous_application": tables["previous_application"],
                "pos_cash": tables["pos_cash"], "installments": tables["installments"],
                "credit_card": tables["credit_card"]}
    parts = []
    ids = {"SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV"}
    for source, df in children.items():
        entries = [F.struct(F.lit("COUNT").alias("feature"), F.lit(None).cast("double").alias("v"))]
        for f in df.schema.fields:
            if f.name in ids:
                continue
            if isinstance(f.dataType, T.NumericType):
                v = F.col(f.name).cast("double")
                if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                    v = F.when(~F.isnan(F.col(f.name)), v)
                entries.append(F.struct(F.lit(f.name).alias("feature"), v.alias("v")))
            elif isinstance(f.dataType, T.StringType):
                levels = sorted(r[0] for r in df.select(f.name).distinct().collect() if r[0] is not None)
                for lvl in levels:
                    entries.append(F.struct(F.lit(f"{f.name}_{lvl}").alias("feature"),
                                            F.when(F.col(f.name) == lvl, 1.0).otherwise(0.0).alias("v")))
        long = df.select("SK_ID_CURR", F.explode(F.array(*entries)).alias("e")).select(
            "SK_ID_CURR", "e.feature", "e.v")
        agg = long.groupBy("SK_ID_CURR", "feature").agg(F.avg("v").alias("value"),
                                                       F.count(F.lit(1)).alias("__n"))
        parts.append(agg.select("SK_ID_CURR", F.lit(source).alias("source"), "feature",
                                F.when(F.col("feature") == "COUNT", F.col("__n").cast("double"))
                                .otherwise(F.col("value")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_flat_features_job(spark, data_dir):
    return baseline_flat_features({t: read_table(spark, data_dir, t) for t in TABLES})
