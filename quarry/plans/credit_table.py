"""The flat credit feature table and its post-processing.

Applicants (cleaned, with derived features) are left-joined with the five
per-applicant child summaries.  Every child summary is an aggregate keyed
by SK_ID_CURR, so the sort-merge joins reuse that partitioning and only the
applicant side is shuffled.  Post-processing then sanitises names, replaces
mid-cardinality categorical columns by risk flags, codes the remaining text
columns, drops uninformative and listed columns and narrows integer types;
its decisions come from aggregates whose size is the column count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import cleaning, encoding
from quarry.plans import credit
from quarry.session import cut_lineage
from quarry.sources import read_table

KEY = "SK_ID_CURR"


def sanitise(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", name)


def joined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = credit.application_clean(read_table(spark, data_dir, "application"))
    derived = credit.application_derived_features(clean)
    flat = clean.join(derived, KEY, "left")
    children = [
        credit.bureau_features(read_table(spark, data_dir, "bureau"),
                               read_table(spark, data_dir, "bureau_balance")),
        credit.previous_application_features(read_table(spark, data_dir, "previous_application")),
        credit.pos_cash_features(read_table(spark, data_dir, "pos_cash")),
        credit.installment_features(read_table(spark, data_dir, "installments")),
        credit.credit_card_features(read_table(spark, data_dir, "credit_card")),
    ]
    for child in children:
        flat = flat.join(child, KEY, "left")
    return flat


def post_process(flat: DataFrame, drop_list: tuple[str, ...] = (), target: str = "TARGET",
                 upper: float = 8.2, lower: float = 8.2) -> tuple[DataFrame, list[tuple]]:
    """(clean table, decisions): one decision row per input column."""
    decisions = []
    # every later decision scans the joined table, so it is materialised once
    flat = cut_lineage(flat)
    renamed = {c: sanitise(c) for c in flat.columns}
    if len(set(renamed.values())) != len(renamed):
        raise ValueError("sanitised column names collide")
    df = flat.select(*[F.col(f"`{c}`").alias(n) for c, n in renamed.items()])
    labelled = df.filter(F.col(target).isNotNull())
    risk_cols = encoding.categorical_candidates(labelled.select(*[f.name for f in df.schema.fields
                                                                  if isinstance(f.dataType, T.StringType)]),
                                                (KEY, target))
    if risk_cols:
        table = encoding.risk_group_table(labelled, target, risk_cols, 1, upper, lower)
        df = encoding.apply_risk_flags(df, table, risk_cols)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = encoding.factorize(df, text_cols, KEY)
    listed = [c for c in drop_list if c in df.columns]
    df = df.drop(*listed)
    candidates = [c for c in df.columns if c not in (KEY, target)]
    useless = cleaning.uninformative_columns(df.select(*candidates))
    df = df.drop(*useless)
    report = cleaning.downcast_report(df.select(*[c for c in df.columns if c not in (KEY, target)])).collect()
    types = {r["column_name"]: (r["old_type"], r["new_type"]) for r in report}
    df = cleaning.apply_downcast(df, report)
    for original, name in renamed.items():
        if name in risk_cols:
            action = "risk_flags"
        elif name in listed:
            action = "dropped_listed"
        elif name in useless:
            action = "dropped_uninformative"
        elif name in text_cols:
            action = "coded"
        else:
            action = "kept"
        old, new = types.get(name, (flat.schema[original].dataType.simpleString(),) * 2)
        decisions.append((original, name, action, old, new if action in ("kept", "coded") else None))
    return df, decisions


def credit_feature_table(spark: SparkSession, data_dir: str, drop_list: tuple[str, ...] = ()) -> DataFrame:
    table, _ = post_process(joined_features(spark, data_dir), drop_list)
    return table


def credit_feature_table_job(spark, data_dir):
    return credit_feature_table(spark, data_dir)


def credit_post_processing_job(spark, data_dir):
    _, decisions = post_process(joined_features(spark, data_dir))
    return spark.createDataFrame(decisions, "column_name string, output_name string, action string, "
                                            "old_type string, new_type string")
