"""Reference SQL (DuckDB dialect) for the profiling jobs in ``quarry.plans.profiling``."""

APP_COLUMNS = [
    "SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
    "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "REGION_POPULATION_RELATIVE", "DAYS_BIRTH",
    "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "CNT_FAM_MEMBERS",
    "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY", "HOUR_APPR_PROCESS_START",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE",
    "FLAG_DOCUMENT_2", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_4", "FLAG_DOCUMENT_5", "FLAG_DOCUMENT_6",
    "FLAG_DOCUMENT_7", "FLAG_DOCUMENT_8", "AMT_REQ_CREDIT_BUREAU_YEAR"]
APP_FLOATS = {"AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
              "REGION_POPULATION_RELATIVE", "DAYS_REGISTRATION", "OWN_CAR_AGE", "CNT_FAM_MEMBERS",
              "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE",
              "AMT_REQ_CREDIT_BUREAU_YEAR"}
APP_STRINGS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
               "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
               "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]


def _missing(c: str, floats: set[str]) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in floats else f"({c} IS NULL)"


def _profile_part(table: str, cols: list[str], floats: set[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, floats)}) AS n_missing, "
        f"{i} AS pos FROM {table}" for i, c in enumerate(cols))
    return f"""SELECT '{table}' AS table_name, p.column_name, p.n_missing::BIGINT AS n_missing,
      (SELECT count(*) FROM {table}) AS n_rows, {len(cols)}::INT AS n_columns
    FROM ({parts}) p"""


FOOD_COLUMNS = ["code", "creator", "created_t", "last_modified_t", "product_name", "quantity",
                "brands", "categories_tags", "countries_tags", "cities", "allergens",
                "pnns_groups_1", "nutrition_grade_fr", "energy_100g", "fat_100g",
                "saturated_fat_100g", "carbohydrates_100g", "sugars_100g", "fiber_100g",
                "proteins_100g", "salt_100g", "sodium_100g", "nutrition_score_fr_100g", "ph_100g"]
FOOD_FLOATS = {c for c in FOOD_COLUMNS if c.endswith("_100g")}

MISSING_VALUE_PROFILE_SQL = f"""
WITH parts AS (
  {_profile_part("application", APP_COLUMNS, APP_FLOATS)}
  UNION ALL
  {_profile_part("food_products", FOOD_COLUMNS, FOOD_FLOATS)}
), t AS (
  SELECT *, sum(n_missing) OVER (PARTITION BY table_name)::BIGINT AS cells_missing,
         CASE WHEN n_rows > 0 THEN n_missing * 100.0 / n_rows END AS pct FROM parts
)
SELECT table_name, column_name, n_missing, round_even(pct, 2) AS pct_missing,
       (n_rows - n_missing)::BIGINT AS n_present, round_even(100 - pct, 2) AS pct_present,
       n_rows::BIGINT AS n_rows, n_columns, cells_missing,
       CASE WHEN n_rows * n_columns > 0 THEN cells_missing * 100.0 / (n_rows * n_columns) END
         AS cells_missing_pct
FROM t WHERE pct >= 0 OR pct IS NULL
"""

_FOOD_NUMERIC = [c for c in FOOD_COLUMNS if c.endswith("_100g")]
_FOOD_TEXT = [c for c in FOOD_COLUMNS if not c.endswith("_100g")]

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, 'numeric' AS kind, count(v)::BIGINT AS count, avg(v) AS mean,
         stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
         quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max,
         NULL::BIGINT AS distinct, NULL::VARCHAR AS top, NULL::BIGINT AS freq
       FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM food_products)"""
     for c in _FOOD_NUMERIC]
    + [f"""SELECT '{c}', 'text', coalesce(sum(f), 0)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         count(*)::BIGINT, arg_min(v, (-f, v)), max(f)::BIGINT
       FROM (SELECT {c} AS v, count(*) AS f FROM food_products WHERE {c} IS NOT NULL GROUP BY {c})"""
       for c in _FOOD_TEXT])

GROUP_STATISTICS_SQL = """
WITH r AS (
  SELECT NAME_INCOME_TYPE AS grp, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS x
  FROM application WHERE NAME_INCOME_TYPE IS NOT NULL
), m AS (
  SELECT grp, arg_min(x, (-f, x)) AS mode FROM (
    SELECT grp, x, count(*) AS f FROM r WHERE x IS NOT NULL GROUP BY grp, x) GROUP BY grp
), s AS (
  SELECT grp, count(x) AS count, min(x) AS min, avg(x) AS mean, median(x) AS median, max(x) AS max,
    sum(x) AS sum, var_pop(x) AS var, stddev_pop(x) AS std,
    CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skew,
    CASE WHEN count(x) < 4 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE kurtosis(x) END AS kurtosis
  FROM r WHERE x IS NOT NULL GROUP BY grp
), c AS (
  SELECT s.*, m.mode, CASE WHEN mean <> 0 THEN abs(100 * std / mean) END AS cv FROM s JOIN m USING (grp)
), x AS (SELECT *, count * std * cv AS xx FROM c)
SELECT grp, count, min, mean, median, mode, max, sum, var, std, cv, skew, kurtosis,
  CASE WHEN max(xx) OVER () > 0 THEN 100 * xx / max(xx) OVER () END AS score
FROM x
"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT ORGANIZATION_TYPE AS value, count(*) AS n FROM application
           WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
SELECT value, n, n / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, value))::INT AS rank
FROM c
"""

CLASS_BALANCE_SQL = """
WITH r AS (SELECT CODE_GENDER::VARCHAR AS a, TARGET::VARCHAR AS b FROM application
           WHERE CODE_GENDER IS NOT NULL AND TARGET IS NOT NULL),
a AS (SELECT DISTINCT a FROM r), b AS (SELECT b, count(*) AS tot FROM r GROUP BY b),
c AS (SELECT a, b, count(*) AS n FROM r GROUP BY a, b)
SELECT a.a AS a_value, b.b AS b_value, coalesce(c.n, 0)::BIGINT AS n,
       coalesce(c.n, 0) * 100.0 / b.tot AS pct
FROM a CROSS JOIN b LEFT JOIN c ON c.a = a.a AND c.b = b.b
"""

HISTOGRAM_BINS_SQL = """
WITH v AS (SELECT AMT_CREDIT AS x FROM application WHERE AMT_CREDIT IS NOT NULL AND NOT isnan(AMT_CREDIT)),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
g AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper, hi
      FROM b, range(1, 11) t(i))
SELECT NULL::VARCHAR AS grp, bin::INT AS bin, lower, upper,
  (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 10 AND x <= hi)))::BIGINT AS n
FROM g
"""

BOXPLOT_STATS_SQL = """
WITH r AS (SELECT NAME_INCOME_TYPE AS grp, AMT_INCOME_TOTAL AS x FROM application
           WHERE NAME_INCOME_TYPE IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL AND NOT isnan(AMT_INCOME_TOTAL)),
q AS (SELECT grp, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, median(x) AS median,
             quantile_cont(x, 0.75) AS q3 FROM r GROUP BY grp)
SELECT q.grp, n, mean, q1, median, q3, q3 - q1 AS iqr,
  (SELECT min(x) FROM r WHERE r.grp = q.grp AND x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(x) FROM r WHERE r.grp = q.grp AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM r WHERE r.grp = q.grp AND (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)))::BIGINT
    AS n_outliers
FROM q
"""

LORENZ_CURVE_SQL = """
WITH v AS (SELECT AMT_INCOME_TOTAL AS x FROM application
           WHERE AMT_INCOME_TOTAL IS NOT NULL AND NOT isnan(AMT_INCOME_TOTAL)),
s AS (SELECT x, row_number() OVER (ORDER BY x) AS k, sum(x) OVER (ORDER BY x ROWS UNBOUNDED PRECEDING) AS cs
      FROM v),
t AS (SELECT count(*) AS n, sum(x) AS tot FROM v)
SELECT 0::BIGINT AS k, 0.0 AS pop_share, CASE WHEN tot <> 0 THEN 0.0 END AS value_share FROM t
UNION ALL
SELECT k::BIGINT, k / n, CASE WHEN tot <> 0 THEN cs / tot END FROM s, t
"""

GINI_COEFFICIENT_SQL = """
WITH v AS (SELECT AMT_INCOME_TOTAL AS x FROM application
           WHERE AMT_INCOME_TOTAL IS NOT NULL AND NOT isnan(AMT_INCOME_TOTAL)),
s AS (SELECT x, row_number() OVER (ORDER BY x) AS i FROM v)
SELECT count(*)::BIGINT AS n, coalesce(sum(x), 0)::DOUBLE AS total,
  CASE WHEN count(*) > 0 AND sum(x) <> 0
       THEN 2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1) / count(*) END AS gini
FROM s
"""

DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT count(*) AS n_rows FROM shop_orders),
d AS (SELECT count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM shop_orders)),
k AS (SELECT count(*) FILTER (WHERE c > 1) AS n_keys_repeated,
             coalesce(sum(c) FILTER (WHERE c > 1), 0) AS n_rows_with_repeated_key
      FROM (SELECT order_id, count(*) AS c FROM shop_orders GROUP BY order_id))
SELECT n_rows::BIGINT AS n_rows, n_distinct_rows::BIGINT AS n_distinct_rows,
       (n_rows - n_distinct_rows)::BIGINT AS n_repeat_rows, n_keys_repeated::BIGINT AS n_keys_repeated,
       n_rows_with_repeated_key::BIGINT AS n_rows_with_repeated_key
FROM r, d, k
"""

_FOOD_NULLS = " + ".join(
    f"(CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in FOOD_FLOATS else ''} THEN 1 ELSE 0 END)"
    for c in FOOD_COLUMNS)
_FOOD_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in FOOD_COLUMNS)

KEEP_MOST_COMPLETE_SQL = f"""
SELECT {", ".join(FOOD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY ({_FOOD_NULLS}), {_FOOD_ORDER}) AS rn
  FROM food_products WHERE code IS NOT NULL) WHERE rn = 1
"""


def _food_value(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in FOOD_FLOATS else c


DROP_UNINFORMATIVE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({_food_value(c)})::BIGINT AS n_non_null,
        count(DISTINCT {_food_value(c)})::BIGINT AS n_distinct,
        count(DISTINCT {_food_value(c)}) < 2 AS dropped,
        CASE WHEN count({_food_value(c)}) = 0 THEN 'all_null'
             WHEN count(DISTINCT {_food_value(c)}) = 1 THEN 'constant' END AS reason
      FROM food_products""" for c in FOOD_COLUMNS)

APP_INTEGERS = [c for c in APP_COLUMNS if c not in APP_FLOATS and c not in APP_STRINGS]
_INT_TYPES = {"SK_ID_CURR": "bigint"}


def _int_choice(c: str) -> str:
    old = _INT_TYPES.get(c, "int")
    return (f"CASE WHEN min({c}) IS NULL THEN '{old}' "
            f"WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint' "
            f"WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint' "
            f"WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END")


DOWNCAST_TYPES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
     f"'{_INT_TYPES.get(c, 'int')}' AS old_type, {_int_choice(c)} AS new_type FROM application"
     for c in APP_INTEGERS]
    + [f"SELECT '{c}', min(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::DOUBLE, "
       f"max(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::DOUBLE, 'double', 'double' FROM application"
       for c in APP_COLUMNS if c in APP_FLOATS])

FACETED_FILTER_SQL = """
SELECT * FROM application
WHERE CODE_GENDER IN ('F') AND AMT_INCOME_TOTAL BETWEEN 100000 AND 300000
  AND regexp_matches(ORGANIZATION_TYPE, 'Business')
"""

REMOVE_SMALL_GROUPS_SQL = """
SELECT * FROM application a WHERE (SELECT count(*) FROM application b
  WHERE b.ORGANIZATION_TYPE IS NOT DISTINCT FROM a.ORGANIZATION_TYPE) > 5
"""

COMPOSITE_SCORE_SQL = """
WITH m AS (SELECT max(AMT_INCOME_TOTAL) AS mi, max(EXT_SOURCE_2) AS me, max(AMT_CREDIT) AS mc FROM application),
s AS (SELECT ORGANIZATION_TYPE AS grp,
        ((CASE WHEN mi <> 0 THEN AMT_INCOME_TOTAL / mi END) + (CASE WHEN me <> 0 THEN EXT_SOURCE_2 / me END)
         + (1 - CASE WHEN mc <> 0 THEN AMT_CREDIT / mc END)) / 3 AS score
      FROM application, m WHERE ORGANIZATION_TYPE IS NOT NULL)
SELECT grp, count(score) AS n_scored, sum(score) AS score_sum, avg(score) AS score_mean FROM s GROUP BY grp
"""

PIVOT_TABLE_SUMMARY_SQL = """
SELECT NAME_INCOME_TYPE AS row_level, NAME_FAMILY_STATUS AS col_level, avg(AMT_CREDIT) AS value
FROM application WHERE NAME_INCOME_TYPE IS NOT NULL AND NAME_FAMILY_STATUS IS NOT NULL
  AND AMT_CREDIT IS NOT NULL AND NOT isnan(AMT_CREDIT)
GROUP BY 1, 2
"""

ONE_HOT_ENCODING_SQL = " UNION ALL ".join(
    f"""SELECT a.SK_ID_CURR, '{c}_' || l.level AS indicator,
          (CASE WHEN a.{c} = l.level THEN 1 ELSE 0 END)::INT AS value
        FROM application a, (SELECT DISTINCT {c} AS level FROM application WHERE {c} IS NOT NULL) l
        UNION ALL SELECT SK_ID_CURR, '{c}_nan', (CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)::INT
        FROM application""" for c in APP_STRINGS)

FACTORIZE_CODES_SQL = """
WITH l AS (SELECT ORGANIZATION_TYPE AS level, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
           FROM application WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
SELECT a.SK_ID_CURR, a.ORGANIZATION_TYPE AS level, coalesce(l.code, -1)::INT AS code
FROM application a LEFT JOIN l ON a.ORGANIZATION_TYPE = l.level
"""

ORDINAL_FREQUENCY_CODES_SQL = """
SELECT level, n, (dense_rank() OVER (ORDER BY n) - 1)::INT AS code
FROM (SELECT OCCUPATION_TYPE AS level, count(*) AS n FROM application
      WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY 1)
"""

ROWS_WITH_MISSING_SQL = "SELECT * FROM application WHERE " + " OR ".join(
    _missing(c, APP_FLOATS) for c in APP_COLUMNS)

TARGET_RATE_BY_CATEGORY_SQL = """
SELECT NAME_EDUCATION_TYPE AS level, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS n_target,
       count(*) FILTER (WHERE TARGET = 1) * 100.0 / count(*) AS rate_pct
FROM application
WHERE TARGET IS NOT NULL AND NAME_EDUCATION_TYPE IS NOT NULL
  AND CODE_GENDER IS DISTINCT FROM 'XNA' AND AMT_INCOME_TOTAL < 20000000
GROUP BY 1
"""
