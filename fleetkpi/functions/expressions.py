"""Column expressions shared by the measures.

Everything here is a built-in Spark expression, so it runs inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_bucket(ts: Column | str) -> Column:
    """Whole hours since the epoch; the equi-join key of the range joins."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed microseconds from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(num, den)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of two columns without NULLs; NULL, not an error, if either is constant."""
    return safe_div(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def is_false(c: Column | str) -> Column:
    """TRUE only for FALSE: a NULL flag is not false."""
    return col(c).eqNullSafe(F.lit(False))


def is_true(c: Column | str) -> Column:
    return col(c).eqNullSafe(F.lit(True))


def count_where(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """Elements with a non-NULL ``id`` that pass ``pred``; 0 for an empty or NULL array."""
    arr = col(arr)
    n = F.size(F.filter(arr, lambda x: F.coalesce(pred(x) & x["id"].isNotNull(), F.lit(False))))
    return F.when(arr.isNull(), F.lit(0)).otherwise(n).cast("bigint")


def explode_fields(arr: str, fields: dict[str, str]) -> Column:
    """Explode an array of structs into its elements, keeping only ``fields`` (alias -> path).

    Exploding the whole struct makes the scan read every nested field; zipping
    the wanted field arrays first lets Parquet read only those. NULL and empty
    arrays give no row, as with a plain explode.
    """
    return F.explode(pick_fields(arr, fields))


def pick_fields(arr: str, fields: dict[str, str]) -> Column:
    """An array of structs with only ``fields`` (alias -> path), so that a scan reads no others."""
    return F.arrays_zip(*[F.col(f"{arr}.{path}").alias(alias) for alias, path in fields.items()])


def mean_of(values: Column) -> Column:
    """Mean of the non-NULL numbers of an array; NULL when there are none."""
    kept = F.filter(values, lambda v: v.isNotNull())
    total = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    return F.try_divide(total.cast("double"), F.size(kept).cast("double"))


def clock_parts(micros: Column) -> tuple[Column, Column, Column]:
    """Sign, whole-minute component (hours dropped) and whole-second component of a duration."""
    a = F.abs(micros)
    minutes = F.pmod(F.floor(a / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    seconds = F.pmod(F.floor(a / F.lit(MICROS_PER_SECOND)), F.lit(60))
    return F.signum(micros), minutes, seconds


def waiting_as_reported(micros: Column) -> Column:
    """Minute component plus second component / 60, signed; hours are dropped.

    1 h 5 min 30 s gives 5.5. This is how the order-grain reports measure
    waiting at the vendor.
    """
    sign, minutes, seconds = clock_parts(micros)
    return sign * (minutes + seconds / F.lit(60.0))


def minutes_plus_seconds(micros: Column) -> Column:
    """Minute component plus unscaled second component, signed: 2 min 30 s gives 32."""
    sign, minutes, seconds = clock_parts(micros)
    return (sign * (minutes + seconds)).cast("double")


def valid_json(text: Column | str) -> Column:
    """A parsed JSON text; NULL unless the whole text is one JSON value.

    The parser stops after the first value. Text behind it shows once the text
    stands inside an array and an object.
    """
    s = col(text)
    whole = (F.try_parse_json(F.concat(F.lit("["), s, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), s, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(s))


def json_scalar(text: Column | str, path: str) -> Column:
    """Text of the scalar at ``path``; NULL for invalid JSON, a missing key, null, object or array."""
    value = F.try_variant_get(valid_json(text), path, "variant")
    kind = F.schema_of_variant(value)
    is_scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    return F.when(is_scalar, F.try_variant_get(value, "$", "string"))


def json_kind(text: Column | str, path: str) -> Column:
    """Type name of the value at ``path`` (OBJECT, ARRAY, VOID for null, ...); NULL if absent."""
    value = F.try_variant_get(valid_json(text), path, "variant")
    return F.when(value.isNotNull(), F.schema_of_variant(value))


def regexp_first(text: Column | str, pattern: str, group: int = 0) -> Column:
    """First match of a Java pattern, or of one of its capture groups; NULL when nothing matches."""
    return F.get(F.regexp_extract_all(col(text), F.lit(pattern), F.lit(group)), F.lit(0))


def leading_year(text: Column | str) -> Column:
    """The first four characters as an integer, NULL unless they are all digits."""
    head = F.substring(col(text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def parse_day(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """A date parsed with an explicit format, NULL when it does not parse."""
    return F.try_to_date(col(text), fmt)
