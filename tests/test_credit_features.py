import pytest
from duck_compare import assert_frames_match

from quarry.plans import credit, credit_sql

CASES = [
    (credit.application_clean_job, credit_sql.APPLICATION_CLEAN_SQL),
    (credit.application_derived_features_job, credit_sql.APPLICATION_DERIVED_FEATURES_SQL),
    (credit.bureau_features_job, credit_sql.BUREAU_FEATURES_SQL),
    (credit.previous_application_features_job, credit_sql.PREVIOUS_APPLICATION_FEATURES_SQL),
    (credit.pos_cash_features_job, credit_sql.POS_CASH_FEATURES_SQL),
    (credit.installment_features_job, credit_sql.INSTALLMENT_FEATURES_SQL),
    (credit.credit_card_features_job, credit_sql.CREDIT_CARD_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_frames_match(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_frames_match(job(spark, odd), sql, odd)


def test_clean_laws(spark, sf01):
    df = credit.application_clean_job(spark, sf01)
    assert df.filter("DAYS_EMPLOYED = 365243 OR DAYS_LAST_PHONE_CHANGE = 0").count() == 0
    assert dict(df.dtypes)["CODE_GENDER"] == "int"


def test_card_horizon_laws(spark, sf01):
    df = credit.credit_card_features_job(spark, sf01)
    bad = df.filter("(INS_24M_LATE_PAYMENT_SUM IS NULL AND INS_12M_LATE_PAYMENT_SUM IS NOT NULL)"
                    " OR INS_48M_LATE_PAYMENT_SUM < INS_24M_LATE_PAYMENT_SUM"
                    " OR INS_24M_LATE_PAYMENT_SUM < INS_12M_LATE_PAYMENT_SUM")
    assert bad.count() == 0
