"""Consumer-credit feature jobs: applicants plus five child tables rolled up
to one row per applicant.

Plan shape (per child table): drop exact repeats where the table can hold
them (a shuffle on all columns, which spreads a hot applicant evenly), then
one aggregate per hierarchy level.  Every aggregate is planned partial +
final, so an applicant owning a large share of the child rows is combined
on the map side.  Per-loan "latest row" values use ``min_by`` over a struct
ordering instead of a window, and the "three most recent loans" step uses a
row-number filter that Spark evaluates as a partial group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import (array_excess_kurtosis, array_mean, array_median,
                                      array_var, indicator, row_nonnull, safe_div)
from quarry.operators.encoding import factorize
from quarry.sources import read_table

NO_DATE = 365243
DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 9)]
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
BINARY_TEXT_FLAGS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
PREV_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                    "DAYS_LAST_DUE", "DAYS_TERMINATION"]
CHILD_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash",
                "installments", "credit_card"]


def _null_if(c: str, value) -> Column:
    return F.when(~F.col(c).eqNullSafe(value), F.col(c))


# --------------------------------------------------------------------------- applicants

def application_clean(app: DataFrame) -> DataFrame:
    """Drop invalid applicants, null the sentinels and code the binary text flags.

    Kept: CODE_GENDER other than 'XNA' (a null gender stays) and income below
    20,000,000.  DAYS_EMPLOYED 365243 and DAYS_LAST_PHONE_CHANGE 0 become
    null.  The three text flags become codes in order of first appearance by
    SK_ID_CURR, null as -1.
    """
    kept = app.filter(~F.col("CODE_GENDER").eqNullSafe("XNA")
                      & (F.col("AMT_INCOME_TOTAL") < 20_000_000))
    kept = kept.select(*[
        _null_if(c, NO_DATE).alias(c) if c == "DAYS_EMPLOYED"
        else _null_if(c, 0).cast(kept.schema[c].dataType).alias(c) if c == "DAYS_LAST_PHONE_CHANGE"
        else F.col(c)
        for c in kept.columns])
    return factorize(kept, BINARY_TEXT_FLAGS, "SK_ID_CURR")


def application_derived_features(clean: DataFrame) -> DataFrame:
    """Document counts, age band, external-score statistics and amount ratios."""
    docs = F.array(*[F.col(c).cast("double") for c in DOCUMENT_FLAGS])
    age = -F.col("DAYS_BIRTH") / 365.0
    age_range = (F.when(age < 27, 1).when(age < 40, 2).when(age < 50, 3)
                 .when(age < 65, 4).when(age < 99, 5).otherwise(0))
    e1, e2, e3 = (F.col(c) for c in EXT_SOURCES)
    present = row_nonnull(EXT_SOURCES)
    base = clean.select(
        "SK_ID_CURR",
        sum((F.col(c) for c in DOCUMENT_FLAGS), F.lit(0)).cast("int").alias("DOCUMENT_COUNT"),
        array_excess_kurtosis(docs).alias("NEW_DOC_KURT"),
        age_range.cast("int").alias("AGE_RANGE"),
        (e1 * e2 * e3).alias("EXT_SOURCES_PROD"),
        (2 * e1 + e2 + 3 * e3).alias("EXT_SOURCES_WEIGHTED"),
        F.array_min(F.when(F.size(present) > 0, present)).alias("EXT_SOURCES_MIN"),
        F.array_max(F.when(F.size(present) > 0, present)).alias("EXT_SOURCES_MAX"),
        array_mean(present).alias("EXT_SOURCES_MEAN"),
        array_median(present).alias("EXT_SOURCES_NANMEDIAN"),
        array_var(present, ddof=0).alias("EXT_SOURCES_VAR"),
        F.sqrt(array_var(present, ddof=1)).alias("__ext_std"),
        safe_div("DAYS_EMPLOYED", "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
        safe_div("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
        safe_div("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"),
        safe_div("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        safe_div("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
        safe_div("AMT_CREDIT", "AMT_GOODS_PRICE").alias("CREDIT_TO_GOODS_RATIO"),
    )
    # the fill value is one scalar aggregate, joined back as a one-row broadcast
    fill = base.agg(F.avg("__ext_std").alias("__ext_std_mean"))
    with_fill = base.crossJoin(F.broadcast(fill))
    cols = []
    for c in base.columns:
        if c == "__ext_std":
            continue
        cols.append(F.col(c))
        if c == "EXT_SOURCES_VAR":
            cols.append(F.coalesce(F.col("__ext_std"), F.col("__ext_std_mean"))
                        .alias("APPS_EXT_SOURCE_STD"))
    return with_fill.select(*cols)


# --------------------------------------------------------------------------- bureau

def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Monthly balances -> credits -> applicants, with active and closed segments."""
    balance = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        F.avg(indicator(F.col("STATUS") == "X").cast("double")).alias("STATUS_X_MEAN"))
    credits = bureau.select(
        "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "DAYS_CREDIT", "AMT_CREDIT_SUM",
        "AMT_CREDIT_SUM_DEBT",
        safe_div("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM").alias("BUREAU_CREDIT_DEBT_RATIO"),
        indicator(F.col("CREDIT_DAY_OVERDUE") > 0).alias("BUREAU_IS_DPD"),
        indicator(F.col("CREDIT_DAY_OVERDUE") > 120).alias("BUREAU_IS_DPD_OVER120"),
    ).join(balance, "SK_ID_BUREAU", "left")
    active = F.col("CREDIT_ACTIVE") == "Active"
    closed = F.col("CREDIT_ACTIVE") == "Closed"
    n_active = F.count_if(active)
    n_closed = F.count_if(closed)
    out = credits.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_BUREAU").alias("BURO_SK_ID_BUREAU_COUNT"),
        F.min("DAYS_CREDIT").alias("BURO_DAYS_CREDIT_MIN"),
        F.max("DAYS_CREDIT").alias("BURO_DAYS_CREDIT_MAX"),
        F.avg("DAYS_CREDIT").alias("BURO_DAYS_CREDIT_MEAN"),
        F.var_samp("DAYS_CREDIT").alias("BURO_DAYS_CREDIT_VAR"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("BURO_AMT_CREDIT_SUM_SUM"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("BURO_AMT_CREDIT_SUM_DEBT_SUM"),
        F.avg("BUREAU_CREDIT_DEBT_RATIO").alias("BURO_BUREAU_CREDIT_DEBT_RATIO_MEAN"),
        F.sum("BUREAU_IS_DPD").cast("bigint").alias("BURO_BUREAU_IS_DPD_SUM"),
        F.sum("BUREAU_IS_DPD_OVER120").cast("bigint").alias("BURO_BUREAU_IS_DPD_OVER120_SUM"),
        F.coalesce(F.sum("MONTHS_BALANCE_SIZE"), F.lit(0)).cast("bigint")
        .alias("BURO_MONTHS_BALANCE_SIZE_SUM"),
        F.avg("STATUS_X_MEAN").alias("BURO_STATUS_X_MEAN_MEAN"),
        F.when(n_active > 0, F.count(F.when(active, F.col("SK_ID_BUREAU"))))
        .alias("ACTIVE_SK_ID_BUREAU_COUNT"),
        F.when(n_active > 0, F.coalesce(F.sum(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))),
                                        F.lit(0.0))).alias("ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"),
        F.when(n_closed > 0, F.count(F.when(closed, F.col("SK_ID_BUREAU"))))
        .alias("CLOSED_SK_ID_BUREAU_COUNT"),
        F.max(F.when(closed, F.col("DAYS_CREDIT"))).alias("CLOSED_DAYS_CREDIT_MAX"),
    )
    return out.withColumn("SK_ID_CURR", F.col("SK_ID_CURR").cast("bigint"))


# --------------------------------------------------------------------------- previous

def previous_application_features(prev: DataFrame) -> DataFrame:
    """Asked versus granted, simple interest, timing, refusal share, segments."""
    rows = prev.select(
        "SK_ID_CURR", "SK_ID_PREV", "AMT_CREDIT", "DAYS_DECISION", "NAME_CONTRACT_STATUS",
        _null_if("DAYS_TERMINATION", NO_DATE).cast("double").alias("DAYS_TERMINATION"),
        safe_div("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"),
        safe_div(safe_div(F.col("AMT_ANNUITY") * F.col("CNT_PAYMENT"), "AMT_CREDIT") - 1,
                 "CNT_PAYMENT").alias("SIMPLE_INTERESTS"))
    status = F.col("NAME_CONTRACT_STATUS")
    aggs = [
        F.count_distinct("SK_ID_PREV").alias("PREV_SK_ID_PREV_NUNIQUE"),
        F.coalesce(F.sum("AMT_CREDIT"), F.lit(0.0)).alias("PREV_AMT_CREDIT_SUM"),
        F.avg("APP_CREDIT_PERC").alias("PREV_APP_CREDIT_PERC_MEAN"),
        F.var_samp("APP_CREDIT_PERC").alias("PREV_APP_CREDIT_PERC_VAR"),
        F.min("DAYS_DECISION").alias("PREV_DAYS_DECISION_MIN"),
        F.max("DAYS_DECISION").alias("PREV_DAYS_DECISION_MAX"),
        F.max("DAYS_TERMINATION").alias("PREV_DAYS_TERMINATION_MAX"),
        F.avg("SIMPLE_INTERESTS").alias("PREV_SIMPLE_INTERESTS_MEAN"),
        F.avg(indicator(status == "Refused").cast("double"))
        .alias("PREV_NAME_CONTRACT_STATUS_Refused_MEAN"),
    ]
    for label in ("Approved", "Refused"):
        seg = status == label
        prefix = label.upper()
        aggs += [
            F.when(F.count_if(seg) > 0,
                   F.coalesce(F.sum(F.when(seg, F.col("AMT_CREDIT"))), F.lit(0.0)))
            .alias(f"{prefix}_AMT_CREDIT_SUM"),
            F.max(F.when(seg, F.col("DAYS_DECISION"))).alias(f"{prefix}_DAYS_DECISION_MAX"),
            F.avg(F.when(seg, F.col("SIMPLE_INTERESTS"))).alias(f"{prefix}_SIMPLE_INTERESTS_MEAN"),
        ]
    return rows.groupBy("SK_ID_CURR").agg(*aggs)


# --------------------------------------------------------------------------- pos cash

def _first_non_null_smallest(value: str, month_order: Column) -> Column:
    """Value at the extreme month; among rows of that month the smallest non-null."""
    return F.min_by(F.col(value), F.struct(month_order, F.col(value).isNull(), F.col(value)))


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """Lateness bands, completion, remaining instalments, lateness of recent loans.

    Rows are reduced once to one row per loan; applicant figures, including
    the row-level counts and means, are combined from the loan rows.
    """
    rows = pos.dropDuplicates().select("SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "CNT_INSTALMENT",
                                       "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD")
    dpd = F.col("SK_DPD")
    month = F.col("MONTHS_BALANCE")
    loans = rows.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(dpd).alias("dpd_sum"), F.count(dpd).alias("dpd_n"), F.max(dpd).alias("dpd_max"),
        F.count_if(dpd > 0).alias("late_rows"),
        F.count_if((dpd > 0) & (dpd < 120)).alias("under_120"),
        F.count_if(dpd >= 120).alias("over_120"),
        F.avg(indicator(F.col("NAME_CONTRACT_STATUS") == "Completed").cast("double"))
        .alias("completed_share"),
        _first_non_null_smallest("CNT_INSTALMENT", month).alias("first_cnt"),
        _first_non_null_smallest("CNT_INSTALMENT", -month).alias("last_cnt"),
        _first_non_null_smallest("CNT_INSTALMENT_FUTURE", -month).alias("remaining"),
        F.max("MONTHS_BALANCE").alias("last_month"))
    loans = loans.withColumn(
        "completed_before",
        indicator((F.col("first_cnt") > F.col("last_cnt")) & (F.col("completed_share") > 0)))
    per_applicant = loans.groupBy("SK_ID_CURR").agg(
        F.sum("n").cast("bigint").alias("POS_COUNT"),
        F.max("dpd_max").alias("POS_SK_DPD_MAX"),
        (F.sum("dpd_sum") / F.sum("dpd_n")).alias("POS_SK_DPD_MEAN"),
        F.count("SK_ID_PREV").alias("POS_SK_ID_PREV_NUNIQUE"),
        (F.sum("late_rows") / F.sum("n")).alias("POS_LATE_PAYMENT_MEAN"),
        F.sum("under_120").cast("bigint").alias("POS_IS_DPD_UNDER_120_SUM"),
        F.sum("over_120").cast("bigint").alias("POS_IS_DPD_OVER_120_SUM"),
        F.sum("completed_share").alias("POS_LOAN_COMPLETED_MEAN"),
        F.sum("completed_before").cast("bigint").alias("POS_COMPLETED_BEFORE_MEAN"),
        F.sum("remaining").alias("POS_REMAINING_INSTALMENTS"))
    recent = Window.partitionBy("SK_ID_CURR").orderBy(F.desc("last_month"), F.desc("SK_ID_PREV"))
    last3 = (loans.withColumn("__rn", F.row_number().over(recent)).filter(F.col("__rn") <= 3)
             .groupBy("SK_ID_CURR").agg(F.avg("late_rows").alias("LATE_PAYMENT_SUM")))
    return per_applicant.join(last3, "SK_ID_CURR", "left")


# --------------------------------------------------------------------------- instalments

def installment_features(ins: DataFrame) -> DataFrame:
    """Split payments summed, days late and early, lateness flags, last-year view."""
    rows = ins.select("SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION",
                      "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
                      "AMT_INSTALMENT", "AMT_PAYMENT").dropDuplicates()
    paid = (rows.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER")
            .agg(F.sum("AMT_PAYMENT").alias("PAID_GROUPED")))
    rows = rows.join(paid, ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER"], "left")
    entry, due = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    dpd = F.coalesce(F.greatest(entry - due, F.lit(0.0)), F.lit(0.0))
    dbd = F.coalesce(F.greatest(due - entry, F.lit(0.0)), F.lit(0.0))
    rows = rows.select(
        "SK_ID_CURR", "SK_ID_PREV", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT",
        (F.col("AMT_INSTALMENT") - F.col("PAID_GROUPED")).alias("PAYMENT_DIFFERENCE"),
        safe_div("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        dpd.cast("double").alias("DPD"), dbd.cast("double").alias("DBD"))
    recent = F.col("DAYS_ENTRY_PAYMENT") >= -365
    n_recent = F.count_if(recent)
    return rows.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
        F.count_distinct("SK_ID_PREV").alias("INSTAL_SK_ID_PREV_NUNIQUE"),
        F.max("DPD").alias("INSTAL_DPD_MAX"),
        F.avg("DPD").alias("INSTAL_DPD_MEAN"),
        F.sum("DBD").alias("INSTAL_DBD_SUM"),
        F.avg("PAYMENT_PERC").alias("INSTAL_PAYMENT_PERC_MEAN"),
        F.avg("PAYMENT_DIFFERENCE").alias("INSTAL_PAYMENT_DIFFERENCE_MEAN"),
        F.sum("AMT_PAYMENT").alias("INSTAL_AMT_PAYMENT_SUM"),
        F.avg(indicator(F.col("DPD") > 0).cast("double")).alias("INSTAL_LATE_PAYMENT_MEAN"),
        F.avg(indicator(F.col("DPD") >= 7).cast("double")).alias("INSTAL_DPD_7_MEAN"),
        F.avg(indicator(F.col("DPD") >= 15).cast("double")).alias("INSTAL_DPD_15_MEAN"),
        F.when(n_recent > 0, n_recent).alias("INS_D365_COUNT"),
        F.sum(F.when(recent, F.col("DPD"))).alias("INS_D365_DPD_SUM"))


# --------------------------------------------------------------------------- cards

CARD_HORIZONS = (12, 24, 48)


def credit_card_features(cc: DataFrame) -> DataFrame:
    """Limit use, balances, lateness, latest balance and active-card horizons.

    Rows are first reduced to one row per card (sums and counts, so means
    stay exact); applicant figures are then combined from the cards.
    """
    rows = cc.select("SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE", "AMT_BALANCE",
                     "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD").dropDuplicates()
    rows = rows.withColumn("LIMIT_USE", safe_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"))
    cards = rows.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("AMT_BALANCE").alias("bal_sum"), F.count("AMT_BALANCE").alias("bal_n"),
        F.max("AMT_BALANCE").alias("bal_max"),
        F.sum("LIMIT_USE").alias("use_sum"), F.count("LIMIT_USE").alias("use_n"),
        F.max("LIMIT_USE").alias("use_max"),
        F.max("SK_DPD").alias("dpd_max"),
        F.count_if(F.col("SK_DPD") > 0).alias("late_rows"),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.min_by(F.col("AMT_BALANCE"),
                 F.struct(-F.col("MONTHS_BALANCE"), F.col("AMT_BALANCE").isNull(),
                          F.col("AMT_BALANCE"))).alias("last_balance"))
    aggs = [
        F.sum("n").cast("bigint").alias("CC_COUNT"),
        (F.sum("bal_sum") / F.sum("bal_n")).alias("CC_AMT_BALANCE_MEAN"),
        F.max("bal_max").alias("CC_AMT_BALANCE_MAX"),
        safe_div(F.sum("use_sum"), F.sum("use_n")).alias("CC_LIMIT_USE_MEAN"),
        F.max("use_max").alias("CC_LIMIT_USE_MAX"),
        F.max("dpd_max").alias("CC_SK_DPD_MAX"),
        F.avg("last_balance").alias("CC_LAST_AMT_BALANCE_MEAN"),
    ]
    for h in CARD_HORIZONS:
        q = F.col("last_month") >= -h
        aggs += [
            F.max(F.when(q, F.col("bal_max"))).alias(f"INS_{h}M_AMT_BALANCE_MAX"),
            F.max(F.when(q, F.col("use_max"))).alias(f"INS_{h}M_LIMIT_USE_MAX"),
            F.sum(F.when(q, F.col("late_rows"))).cast("bigint").alias(f"INS_{h}M_LATE_PAYMENT_SUM"),
        ]
    return cards.groupBy("SK_ID_CURR").agg(*aggs)


# --------------------------------------------------------------------------- jobs

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def application_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_clean(read_table(spark, data_dir, "application"))


def application_derived_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_derived_features(application_clean_job(spark, data_dir))


def bureau_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau_features(*_tables(spark, data_dir, "bureau", "bureau_balance"))


def previous_application_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_application_features(read_table(spark, data_dir, "previous_application"))


def pos_cash_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_cash_features(read_table(spark, data_dir, "pos_cash"))


def installment_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return installment_features(read_table(spark, data_dir, "installments"))


def credit_card_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_card_features(read_table(spark, data_dir, "credit_card"))
