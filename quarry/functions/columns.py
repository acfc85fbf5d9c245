"""Column-expression helpers shared by the operators.

All of these build Catalyst expressions, so they stay inside whole-stage
code generation.  They encode the pandas-style rules the library follows:
a zero divisor gives NULL instead of an error or infinity, NaN counts as
missing, and sums of nothing are 0 where a group exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as double; NULL when either is NULL or the divisor is 0."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    return F.when(b != 0, a / b)


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating columns."""
    c = col_of(c)
    if data_type is None or isinstance(data_type, FLOAT_TYPES):
        if data_type is None:
            return c.isNull()
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_float(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """The value with NaN turned into NULL (floating types only)."""
    c = col_of(c)
    if isinstance(data_type, FLOAT_TYPES):
        return F.when(~F.isnan(c), c)
    return c


def indicator(cond: Column) -> Column:
    """1 when cond is true, else 0 (NULL conditions give 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Every numeric column (integers, floats, decimals), boolean excluded."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def as_text(c: str | Column) -> Column:
    return col_of(c).cast("string")


def strength_label(abs_value: Column) -> Column:
    """Strength of an association from its absolute value."""
    return (F.when(abs_value >= 0.8, "very strong")
            .when(abs_value >= 0.6, "strong")
            .when(abs_value >= 0.4, "medium")
            .when(abs_value >= 0.2, "weak")
            .when(abs_value.isNotNull(), "none"))


def array_of(cols: list[str | Column]) -> Column:
    return F.array(*[col_of(c).cast("double") for c in cols])


def row_nonnull(cols: list[str | Column]) -> Column:
    """Array of the non-null values of the given columns."""
    return F.filter(array_of(cols), lambda x: x.isNotNull())


def array_mean(arr: Column) -> Column:
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def array_var(arr: Column, ddof: int = 0) -> Column:
    """Variance of the elements of a non-null array, NULL when n <= ddof."""
    n = F.size(arr)
    mean = array_mean(arr)
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > ddof, ss / (n - ddof))


def array_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.element_at(s, ((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(s, (n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)


def array_excess_kurtosis(arr: Column) -> Column:
    """Bias-corrected sample excess kurtosis (pandas ``kurt``); 0 when constant."""
    n = F.size(arr).cast("double")
    mean = array_mean(arr)
    m2 = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2))
    m4 = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, 4))
    adj = (n + 1) * n * (n - 1) / ((n - 2) * (n - 3)) * (m4 / (m2 * m2)) \
        - 3 * (n - 1) * (n - 1) / ((n - 2) * (n - 3))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(adj))
