"""Reference SQL (DuckDB dialect) for the credit feature jobs.

Each constant states, over the raw tables registered under their names,
the result of the job of the same name in ``quarry.plans.credit``.
"""

_CLEAN_CTE = """
kept AS (
  SELECT * FROM application
  WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND AMT_INCOME_TOTAL < 20000000
),
g AS (SELECT CODE_GENDER AS level, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
      FROM kept WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER),
c AS (SELECT FLAG_OWN_CAR AS level, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
      FROM kept WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR),
r AS (SELECT FLAG_OWN_REALTY AS level, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
      FROM kept WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY),
clean AS (
  SELECT k.* REPLACE (
    coalesce(g.code, -1)::INT AS CODE_GENDER,
    coalesce(c.code, -1)::INT AS FLAG_OWN_CAR,
    coalesce(r.code, -1)::INT AS FLAG_OWN_REALTY,
    CASE WHEN k.DAYS_EMPLOYED = 365243 THEN NULL ELSE k.DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CASE WHEN k.DAYS_LAST_PHONE_CHANGE = 0 THEN NULL ELSE k.DAYS_LAST_PHONE_CHANGE END
      AS DAYS_LAST_PHONE_CHANGE)
  FROM kept k
  LEFT JOIN g ON k.CODE_GENDER = g.level
  LEFT JOIN c ON k.FLAG_OWN_CAR = c.level
  LEFT JOIN r ON k.FLAG_OWN_REALTY = r.level
)"""

APPLICATION_CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

APPLICATION_DERIVED_FEATURES_SQL = f"""
WITH {_CLEAN_CTE},
base AS (
  SELECT *, list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS ext,
         [FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5,
          FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8]::DOUBLE[] AS docs
  FROM clean
),
feat AS (
  SELECT SK_ID_CURR,
    (FLAG_DOCUMENT_2 + FLAG_DOCUMENT_3 + FLAG_DOCUMENT_4 + FLAG_DOCUMENT_5 + FLAG_DOCUMENT_6
     + FLAG_DOCUMENT_7 + FLAG_DOCUMENT_8)::INT AS DOCUMENT_COUNT,
    CASE WHEN list_var_pop(docs) = 0 THEN 0.0 ELSE list_kurtosis(docs) END AS NEW_DOC_KURT,
    (CASE WHEN -DAYS_BIRTH / 365.0 < 27 THEN 1 WHEN -DAYS_BIRTH / 365.0 < 40 THEN 2
          WHEN -DAYS_BIRTH / 365.0 < 50 THEN 3 WHEN -DAYS_BIRTH / 365.0 < 65 THEN 4
          WHEN -DAYS_BIRTH / 365.0 < 99 THEN 5 ELSE 0 END)::INT AS AGE_RANGE,
    EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_SOURCES_PROD,
    2 * EXT_SOURCE_1 + EXT_SOURCE_2 + 3 * EXT_SOURCE_3 AS EXT_SOURCES_WEIGHTED,
    list_min(ext) AS EXT_SOURCES_MIN, list_max(ext) AS EXT_SOURCES_MAX,
    list_avg(ext) AS EXT_SOURCES_MEAN, list_median(ext) AS EXT_SOURCES_NANMEDIAN,
    CASE WHEN len(ext) > 0 THEN list_var_pop(ext) END AS EXT_SOURCES_VAR,
    CASE WHEN len(ext) > 1 THEN list_stddev_samp(ext) END AS ext_std,
    CASE WHEN DAYS_BIRTH <> 0 THEN DAYS_EMPLOYED::DOUBLE / DAYS_BIRTH END AS DAYS_EMPLOYED_PERC,
    CASE WHEN AMT_CREDIT <> 0 THEN AMT_INCOME_TOTAL / AMT_CREDIT END AS INCOME_CREDIT_PERC,
    CASE WHEN CNT_FAM_MEMBERS <> 0 THEN AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_PERSON,
    CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_PERC,
    CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS PAYMENT_RATE,
    CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_TO_GOODS_RATIO
  FROM base
)
SELECT SK_ID_CURR, DOCUMENT_COUNT, NEW_DOC_KURT, AGE_RANGE, EXT_SOURCES_PROD, EXT_SOURCES_WEIGHTED,
       EXT_SOURCES_MIN, EXT_SOURCES_MAX, EXT_SOURCES_MEAN, EXT_SOURCES_NANMEDIAN, EXT_SOURCES_VAR,
       coalesce(ext_std, avg(ext_std) OVER ()) AS APPS_EXT_SOURCE_STD,
       DAYS_EMPLOYED_PERC, INCOME_CREDIT_PERC, INCOME_PER_PERSON, ANNUITY_INCOME_PERC,
       PAYMENT_RATE, CREDIT_TO_GOODS_RATIO
FROM feat
"""

BUREAU_FEATURES_SQL = """
WITH bb AS (
  SELECT SK_ID_BUREAU, count(*) AS MONTHS_BALANCE_SIZE,
         avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X_MEAN
  FROM bureau_balance GROUP BY SK_ID_BUREAU
), b AS (
  SELECT bureau.*, CASE WHEN AMT_CREDIT_SUM <> 0 THEN AMT_CREDIT_SUM_DEBT / AMT_CREDIT_SUM END AS RATIO,
         CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END AS IS_DPD,
         CASE WHEN CREDIT_DAY_OVERDUE > 120 THEN 1 ELSE 0 END AS IS_DPD120,
         bb.MONTHS_BALANCE_SIZE, bb.STATUS_X_MEAN
  FROM bureau LEFT JOIN bb USING (SK_ID_BUREAU)
)
SELECT SK_ID_CURR::BIGINT AS SK_ID_CURR,
  count(SK_ID_BUREAU) AS BURO_SK_ID_BUREAU_COUNT,
  min(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MIN, max(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MAX,
  avg(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MEAN, var_samp(DAYS_CREDIT) AS BURO_DAYS_CREDIT_VAR,
  coalesce(sum(AMT_CREDIT_SUM), 0)::DOUBLE AS BURO_AMT_CREDIT_SUM_SUM,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0)::DOUBLE AS BURO_AMT_CREDIT_SUM_DEBT_SUM,
  avg(RATIO) AS BURO_BUREAU_CREDIT_DEBT_RATIO_MEAN,
  sum(IS_DPD)::BIGINT AS BURO_BUREAU_IS_DPD_SUM, sum(IS_DPD120)::BIGINT AS BURO_BUREAU_IS_DPD_OVER120_SUM,
  coalesce(sum(MONTHS_BALANCE_SIZE), 0)::BIGINT AS BURO_MONTHS_BALANCE_SIZE_SUM,
  avg(STATUS_X_MEAN) AS BURO_STATUS_X_MEAN_MEAN,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
       THEN count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Active') END AS ACTIVE_SK_ID_BUREAU_COUNT,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
       THEN coalesce(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0)::DOUBLE
       END AS ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0
       THEN count(SK_ID_BUREAU) FILTER (WHERE CREDIT_ACTIVE = 'Closed') END AS CLOSED_SK_ID_BUREAU_COUNT,
  max(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_DAYS_CREDIT_MAX
FROM b GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_FEATURES_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, AMT_CREDIT, DAYS_DECISION, NAME_CONTRACT_STATUS AS st,
         CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END::DOUBLE AS DT,
         CASE WHEN AMT_CREDIT <> 0 THEN AMT_APPLICATION / AMT_CREDIT END AS ACP,
         CASE WHEN CNT_PAYMENT <> 0 AND AMT_CREDIT <> 0
              THEN (AMT_ANNUITY * CNT_PAYMENT / AMT_CREDIT - 1) / CNT_PAYMENT END AS SI
  FROM previous_application
)
SELECT SK_ID_CURR,
  count(DISTINCT SK_ID_PREV) AS PREV_SK_ID_PREV_NUNIQUE,
  coalesce(sum(AMT_CREDIT), 0)::DOUBLE AS PREV_AMT_CREDIT_SUM,
  avg(ACP) AS PREV_APP_CREDIT_PERC_MEAN, var_samp(ACP) AS PREV_APP_CREDIT_PERC_VAR,
  min(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN, max(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX,
  max(DT) AS PREV_DAYS_TERMINATION_MAX, avg(SI) AS PREV_SIMPLE_INTERESTS_MEAN,
  avg(CASE WHEN st = 'Refused' THEN 1.0 ELSE 0.0 END) AS PREV_NAME_CONTRACT_STATUS_Refused_MEAN,
  CASE WHEN count(*) FILTER (WHERE st = 'Approved') > 0
       THEN coalesce(sum(AMT_CREDIT) FILTER (WHERE st = 'Approved'), 0)::DOUBLE END AS APPROVED_AMT_CREDIT_SUM,
  max(DAYS_DECISION) FILTER (WHERE st = 'Approved') AS APPROVED_DAYS_DECISION_MAX,
  avg(SI) FILTER (WHERE st = 'Approved') AS APPROVED_SIMPLE_INTERESTS_MEAN,
  CASE WHEN count(*) FILTER (WHERE st = 'Refused') > 0
       THEN coalesce(sum(AMT_CREDIT) FILTER (WHERE st = 'Refused'), 0)::DOUBLE END AS REFUSED_AMT_CREDIT_SUM,
  max(DAYS_DECISION) FILTER (WHERE st = 'Refused') AS REFUSED_DAYS_DECISION_MAX,
  avg(SI) FILTER (WHERE st = 'Refused') AS REFUSED_SIMPLE_INTERESTS_MEAN
FROM p GROUP BY SK_ID_CURR
"""

POS_CASH_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
         NAME_CONTRACT_STATUS, SK_DPD FROM pos_cash
), loan_months AS (
  SELECT SK_ID_CURR, SK_ID_PREV, min(MONTHS_BALANCE) AS m0, max(MONTHS_BALANCE) AS m1,
         avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END) AS cs,
         count(*) FILTER (WHERE SK_DPD > 0) AS late_rows
  FROM r GROUP BY SK_ID_CURR, SK_ID_PREV
), loans AS (
  SELECT l.*,
    (SELECT min(CNT_INSTALMENT) FROM r WHERE r.SK_ID_PREV = l.SK_ID_PREV AND r.SK_ID_CURR = l.SK_ID_CURR
        AND r.MONTHS_BALANCE = l.m0) AS first_cnt,
    (SELECT min(CNT_INSTALMENT) FROM r WHERE r.SK_ID_PREV = l.SK_ID_PREV AND r.SK_ID_CURR = l.SK_ID_CURR
        AND r.MONTHS_BALANCE = l.m1) AS last_cnt,
    (SELECT min(CNT_INSTALMENT_FUTURE) FROM r WHERE r.SK_ID_PREV = l.SK_ID_PREV
        AND r.SK_ID_CURR = l.SK_ID_CURR AND r.MONTHS_BALANCE = l.m1) AS remaining
  FROM loan_months l
), per_loan AS (
  SELECT SK_ID_CURR, sum(cs) AS POS_LOAN_COMPLETED_MEAN,
    sum(CASE WHEN first_cnt > last_cnt AND cs > 0 THEN 1 ELSE 0 END)::BIGINT AS POS_COMPLETED_BEFORE_MEAN,
    sum(remaining) AS POS_REMAINING_INSTALMENTS
  FROM loans GROUP BY SK_ID_CURR
), last3 AS (
  SELECT SK_ID_CURR, avg(late_rows) AS LATE_PAYMENT_SUM FROM (
    SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY m1 DESC, SK_ID_PREV DESC) AS rn
    FROM loans) WHERE rn <= 3 GROUP BY SK_ID_CURR
), app AS (
  SELECT SK_ID_CURR, count(*) AS POS_COUNT, max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
    count(DISTINCT SK_ID_PREV) AS POS_SK_ID_PREV_NUNIQUE,
    avg(CASE WHEN SK_DPD > 0 THEN 1.0 ELSE 0.0 END) AS POS_LATE_PAYMENT_MEAN,
    count(*) FILTER (WHERE SK_DPD > 0 AND SK_DPD < 120) AS POS_IS_DPD_UNDER_120_SUM,
    count(*) FILTER (WHERE SK_DPD >= 120) AS POS_IS_DPD_OVER_120_SUM
  FROM r GROUP BY SK_ID_CURR
)
SELECT app.*, per_loan.POS_LOAN_COMPLETED_MEAN, per_loan.POS_COMPLETED_BEFORE_MEAN,
       per_loan.POS_REMAINING_INSTALMENTS, last3.LATE_PAYMENT_SUM
FROM app LEFT JOIN per_loan USING (SK_ID_CURR) LEFT JOIN last3 USING (SK_ID_CURR)
"""

INSTALLMENT_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM installments),
p AS (SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, sum(AMT_PAYMENT) AS PAID FROM r
      GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER),
x AS (
  SELECT r.SK_ID_CURR, r.SK_ID_PREV, r.AMT_PAYMENT, r.DAYS_ENTRY_PAYMENT,
    r.AMT_INSTALMENT - p.PAID AS PD,
    CASE WHEN r.AMT_INSTALMENT <> 0 THEN r.AMT_PAYMENT / r.AMT_INSTALMENT END AS PP,
    coalesce(greatest(r.DAYS_ENTRY_PAYMENT - r.DAYS_INSTALMENT, 0), 0)::DOUBLE AS DPD,
    coalesce(greatest(r.DAYS_INSTALMENT - r.DAYS_ENTRY_PAYMENT, 0), 0)::DOUBLE AS DBD
  FROM r LEFT JOIN p ON r.SK_ID_PREV = p.SK_ID_PREV AND r.NUM_INSTALMENT_NUMBER = p.NUM_INSTALMENT_NUMBER
)
SELECT SK_ID_CURR, count(*) AS INSTAL_COUNT, count(DISTINCT SK_ID_PREV) AS INSTAL_SK_ID_PREV_NUNIQUE,
  max(DPD) AS INSTAL_DPD_MAX, avg(DPD) AS INSTAL_DPD_MEAN, sum(DBD) AS INSTAL_DBD_SUM,
  avg(PP) AS INSTAL_PAYMENT_PERC_MEAN, avg(PD) AS INSTAL_PAYMENT_DIFFERENCE_MEAN,
  sum(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_SUM,
  avg(CASE WHEN DPD > 0 THEN 1.0 ELSE 0.0 END) AS INSTAL_LATE_PAYMENT_MEAN,
  avg(CASE WHEN DPD >= 7 THEN 1.0 ELSE 0.0 END) AS INSTAL_DPD_7_MEAN,
  avg(CASE WHEN DPD >= 15 THEN 1.0 ELSE 0.0 END) AS INSTAL_DPD_15_MEAN,
  CASE WHEN count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT >= -365) > 0
       THEN count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT >= -365) END AS INS_D365_COUNT,
  sum(DPD) FILTER (WHERE DAYS_ENTRY_PAYMENT >= -365) AS INS_D365_DPD_SUM
FROM x GROUP BY SK_ID_CURR
"""

CREDIT_CARD_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL, SK_DPD
  FROM credit_card
), x AS (
  SELECT *, CASE WHEN AMT_CREDIT_LIMIT_ACTUAL <> 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS LU
  FROM r
), cards AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(MONTHS_BALANCE) AS last_month, max(AMT_BALANCE) AS bal_max,
         max(LU) AS lu_max, count(*) FILTER (WHERE SK_DPD > 0) AS late_rows,
         arg_min(AMT_BALANCE, (-MONTHS_BALANCE, AMT_BALANCE IS NULL, AMT_BALANCE)) AS last_balance
  FROM x GROUP BY SK_ID_CURR, SK_ID_PREV
), app AS (
  SELECT SK_ID_CURR, count(*) AS CC_COUNT, avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN,
         max(AMT_BALANCE) AS CC_AMT_BALANCE_MAX, avg(LU) AS CC_LIMIT_USE_MEAN, max(LU) AS CC_LIMIT_USE_MAX,
         max(SK_DPD) AS CC_SK_DPD_MAX
  FROM x GROUP BY SK_ID_CURR
), cardagg AS (
  SELECT SK_ID_CURR, avg(last_balance) AS CC_LAST_AMT_BALANCE_MEAN,
    max(bal_max) FILTER (WHERE last_month >= -12) AS INS_12M_AMT_BALANCE_MAX,
    max(lu_max) FILTER (WHERE last_month >= -12) AS INS_12M_LIMIT_USE_MAX,
    sum(late_rows) FILTER (WHERE last_month >= -12)::BIGINT AS INS_12M_LATE_PAYMENT_SUM,
    max(bal_max) FILTER (WHERE last_month >= -24) AS INS_24M_AMT_BALANCE_MAX,
    max(lu_max) FILTER (WHERE last_month >= -24) AS INS_24M_LIMIT_USE_MAX,
    sum(late_rows) FILTER (WHERE last_month >= -24)::BIGINT AS INS_24M_LATE_PAYMENT_SUM,
    max(bal_max) FILTER (WHERE last_month >= -48) AS INS_48M_AMT_BALANCE_MAX,
    max(lu_max) FILTER (WHERE last_month >= -48) AS INS_48M_LIMIT_USE_MAX,
    sum(late_rows) FILTER (WHERE last_month >= -48)::BIGINT AS INS_48M_LATE_PAYMENT_SUM
  FROM cards GROUP BY SK_ID_CURR
)
SELECT app.SK_ID_CURR, CC_COUNT, CC_AMT_BALANCE_MEAN, CC_AMT_BALANCE_MAX, CC_LIMIT_USE_MEAN,
       CC_LIMIT_USE_MAX, CC_SK_DPD_MAX, CC_LAST_AMT_BALANCE_MEAN,
       INS_12M_AMT_BALANCE_MAX, INS_12M_LIMIT_USE_MAX, INS_12M_LATE_PAYMENT_SUM,
       INS_24M_AMT_BALANCE_MAX, INS_24M_LIMIT_USE_MAX, INS_24M_LATE_PAYMENT_SUM,
       INS_48M_AMT_BALANCE_MAX, INS_48M_LIMIT_USE_MAX, INS_48M_LATE_PAYMENT_SUM
FROM app JOIN cardagg USING (SK_ID_CURR)
"""
