"""Which credit features a default model needs: all that beat chance, and what is left without the strongest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.selection import all_relevant, selection_by_auc
from quarry.plans.credit_model import training_rows
from quarry.plans.credit_table import KEY, credit_feature_table


def labelled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled applicants with ``label`` and all features as doubles without nulls."""
    table = credit_feature_table(spark, data_dir).filter(F.col("TARGET").isNotNull())
    features = [c for c in table.columns if c not in (KEY, "TARGET")]
    return training_rows(table, features), features


def boruta_selection_job(spark, data_dir, max_rounds: int = 20, seed: int = 0):
    """Confirmed, tentative and rejected features against shuffled copies of all of them."""
    rows, features = labelled_features(spark, data_dir)
    return all_relevant(rows, KEY, "label", features, max_rounds, seed=seed)


def feature_selection_by_auc_job(spark, data_dir, limit: float = 0.7, seed: int = 0):
    """Features in the order in which boosted trees use them up, and those that carry too little to keep."""
    rows, features = labelled_features(spark, data_dir)
    return selection_by_auc(rows, "label", features, limit, seed=seed)
