"""Profiling, cleaning and encoding jobs over the project tables.

Each ``*_job(spark, data_dir)`` applies one operator from
``quarry.operators`` to its default table and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import string_columns
from quarry.operators import cleaning, encoding, profile
from quarry.operators.relational import drop_small_groups
from quarry.plans.credit import application_clean
from quarry.sources import read_table


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application")


def _clean_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return application_clean(_app(spark, data_dir))


def missing_value_profile_job(spark, data_dir, threshold: float = 0):
    return profile.missing_value_profile(
        {"application": _app(spark, data_dir),
         "food_products": read_table(spark, data_dir, "food_products")}, threshold)


def column_summary_job(spark, data_dir):
    return profile.column_summary(read_table(spark, data_dir, "food_products"))


def group_statistics_job(spark, data_dir):
    return profile.group_statistics(_app(spark, data_dir), "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE")


def value_counts_job(spark, data_dir):
    return profile.value_counts(_app(spark, data_dir), "ORGANIZATION_TYPE")


def class_balance_job(spark, data_dir):
    return profile.class_balance(_app(spark, data_dir), "CODE_GENDER", "TARGET")


def target_rate_by_category_job(spark, data_dir):
    return profile.target_rate_by_category(_clean_app(spark, data_dir), "NAME_EDUCATION_TYPE")


def histogram_bins_job(spark, data_dir):
    return profile.histogram_bins(_app(spark, data_dir), "AMT_CREDIT", 10)


def boxplot_stats_job(spark, data_dir):
    return profile.boxplot_stats(_app(spark, data_dir), "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE")


def density_estimate_job(spark, data_dir):
    return profile.density_estimate(_app(spark, data_dir), "EXT_SOURCE_2", "TARGET")


def lorenz_curve_job(spark, data_dir):
    return profile.lorenz_curve(_app(spark, data_dir), "AMT_INCOME_TOTAL")


def gini_coefficient_job(spark, data_dir):
    return profile.gini_coefficient(_app(spark, data_dir), "AMT_INCOME_TOTAL")


def duplicate_report_job(spark, data_dir):
    return cleaning.duplicate_report(read_table(spark, data_dir, "shop_orders"), ["order_id"])


def keep_most_complete_job(spark, data_dir):
    return cleaning.keep_most_complete(read_table(spark, data_dir, "food_products"), "code")


def drop_uninformative_columns_job(spark, data_dir):
    return cleaning.drop_uninformative_report(read_table(spark, data_dir, "food_products"))


def downcast_types_job(spark, data_dir):
    return cleaning.downcast_report(_app(spark, data_dir))


DEFAULT_FACETS = {"CODE_GENDER": ["F"], "AMT_INCOME_TOTAL": (100_000.0, 300_000.0),
                  "ORGANIZATION_TYPE": "Business"}


def faceted_filter_job(spark, data_dir, facets: dict | None = None):
    return cleaning.faceted_filter(_app(spark, data_dir),
                                   DEFAULT_FACETS if facets is None else facets)


def sample_rows_job(spark, data_dir, fraction: float = 0.002, seed: int = 0,
                    with_replacement: bool = False):
    return cleaning.sample_rows(_app(spark, data_dir), "SK_ID_CURR", fraction, seed,
                                with_replacement)


def remove_small_groups_job(spark, data_dir):
    return drop_small_groups(_app(spark, data_dir), "ORGANIZATION_TYPE", 5)


def composite_score_job(spark, data_dir):
    return cleaning.composite_score(_app(spark, data_dir), ["AMT_INCOME_TOTAL", "EXT_SOURCE_2"],
                                    ["AMT_CREDIT"], "ORGANIZATION_TYPE")


def pivot_table_summary_job(spark, data_dir):
    return cleaning.pivot_summary(_app(spark, data_dir), "AMT_CREDIT", "NAME_INCOME_TYPE",
                                  "NAME_FAMILY_STATUS", "mean")


def one_hot_encoding_job(spark, data_dir):
    app = _app(spark, data_dir)
    return encoding.one_hot_long(app, "SK_ID_CURR", string_columns(app), nan_as_category=True)


def factorize_codes_job(spark, data_dir):
    app = _app(spark, data_dir)
    codes = encoding.fit_first_appearance_codes(app, "ORGANIZATION_TYPE", "SK_ID_CURR")
    coded = encoding.apply_codes(app.select("SK_ID_CURR", "ORGANIZATION_TYPE"), codes,
                                 "ORGANIZATION_TYPE", output="code")
    return coded.select("SK_ID_CURR", F.col("ORGANIZATION_TYPE").alias("level"), "code")


def ordinal_frequency_codes_job(spark, data_dir):
    return encoding.ordinal_frequency_codes(_app(spark, data_dir), "OCCUPATION_TYPE")


def rows_with_missing_job(spark, data_dir):
    return profile.rows_with_missing(_app(spark, data_dir))


def risk_group_flags_job(spark, data_dir, upper: float = 8.2, lower: float = 8.2):
    labelled = _clean_app(spark, data_dir).filter(F.col("TARGET").isNotNull())
    columns = encoding.categorical_candidates(labelled, ("SK_ID_CURR", "TARGET"))
    return encoding.risk_group_table(labelled, "TARGET", columns, 1, upper, lower)
