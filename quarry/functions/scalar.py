"""Column-level helpers: null tokens, safe arithmetic, protected math, strict casts.

Everything returns a Spark ``Column`` built from built-in functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that read as a missing value.
NULL_TOKENS = ["", "NA", "NaN"]

# Words accepted as booleans, true forms then false forms.
TRUE_WORDS = ["1", "t", "T", "true", "True", "TRUE"]
FALSE_WORDS = ["0", "f", "F", "false", "False", "FALSE"]

INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def null_token(c) -> Column:
    """Null for the null tokens, else the text itself."""
    c = col_of(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def safe_divide(x, y) -> Column:
    """``x / y`` as double, 0 when ``y`` is 0, null when either side is null."""
    x, y = col_of(x), col_of(y)
    return F.when(x.isNotNull() & (y == 0), F.lit(0.0)).otherwise(F.try_divide(x.cast("double"), y.cast("double")))


def ratio_or_null(x, y) -> Column:
    """``x / y`` as double, null when ``y`` is 0 or either side is null."""
    return F.try_divide(col_of(x).cast("double"), col_of(y).cast("double"))


def scale(c, k: float) -> Column:
    """Multiply by a constant with numeric promotion to double; null stays null."""
    return col_of(c).cast("double") * F.lit(float(k))


def shift(c, k: float) -> Column:
    return col_of(c).cast("double") + F.lit(float(k))


def strict_double(c) -> Column:
    """Text to double when it is a plain decimal number, else null (no bools, no suffixes)."""
    c = col_of(c)
    return F.when(c.rlike(FLOAT_PATTERN), c.cast("double"))


def strict_long(c) -> Column:
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def bool_word(c, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Boolean from an accepted word; null for anything else."""
    c = col_of(c)
    return F.when(c.isin(list(true_words)), F.lit(True)).when(c.isin(list(false_words)), F.lit(False))


def strict_cast(c, to: str, label: str = "value") -> Column:
    """Cast that fails the query on a value that does not convert exactly (null stays null)."""
    c = col_of(c)
    if to in ("int", "bigint", "long"):
        number = c.cast("string").try_cast("double")
        ok = c.cast("string").rlike(INT_PATTERN) | F.coalesce(number == F.floor(number), F.lit(False))
        target = "bigint"
    elif to in ("double", "float"):
        ok = c.cast("string").rlike(FLOAT_PATTERN)
        target = "double"
    elif to in ("bool", "boolean"):
        ok = c.cast("string").isin(TRUE_WORDS + FALSE_WORDS)
        return F.when(c.isNull(), F.lit(None).cast("boolean")).when(ok, bool_word(c.cast("string"))).otherwise(
            F.raise_error(F.concat(F.lit(f"cannot cast {label} to bool: "), c.cast("string"))).cast("boolean")
        )
    else:
        return c.cast("string")
    value = F.coalesce(c.cast("string").try_cast(target), c.cast("string").try_cast("double").try_cast(target))
    return F.when(c.isNull(), F.lit(None).cast(target)).when(ok & value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot cast {label} to {to}: "), c.cast("string"))).cast(target)
    )


# Protected operators used by formula trees.

def protected_div(a: Column, b: Column) -> Column:
    """``a / b``, or 1 when ``abs(b) < 1e-10``."""
    return F.when(F.abs(b) < F.lit(1e-10), F.lit(1.0)).otherwise(a / b)


def protected_log(a: Column) -> Column:
    """Natural log, or 0 for ``a <= 0``."""
    return F.when(a <= 0, F.lit(0.0)).otherwise(F.log(a))


def protected_pow(a: Column, b: Column) -> Column:
    """``a ** b``, or 0 for a negative base with a fractional exponent or ``abs(b) > 100``."""
    bad = ((a < 0) & (b != F.floor(b))) | (F.abs(b) > 100)
    return F.when(bad, F.lit(0.0)).otherwise(F.pow(a, b))


def split_symbols(text) -> Column:
    """Split on ``,`` or ``;``, trim, upper-case and drop empty entries."""
    parts = F.split(col_of(text), r"[,;]")
    return F.filter(F.transform(parts, lambda s: F.upper(F.trim(s))), lambda s: F.length(s) > 0)


def day_text(ts) -> Column:
    """A timestamp or date as ``YYYY-MM-DD`` text (time zone already dropped)."""
    return F.date_format(col_of(ts), "yyyy-MM-dd")


def in_date_range(ts, first: str, last: str) -> Column:
    """Inclusive date range test on the calendar day of ``ts``."""
    d = F.to_date(col_of(ts))
    return d.between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def to_local_timestamp(text, fmt: str | None = None) -> Column:
    """Text to a timestamp without time zone."""
    c = col_of(text)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def try_steps(value, steps) -> Column:
    """Run fallible steps on a value and keep the first error: ``struct<value, error>``.

    ``steps`` is a list of ``(check, transform, message)``: when ``check(value)`` is false the
    value becomes null and ``message`` is recorded, and later steps are skipped. Otherwise the
    value becomes ``transform(value)``. Split the result with ``.value`` and ``.error``, or
    default it with ``coalesce(result.value, default)``.
    """
    v = col_of(value)
    err = F.lit(None).cast("string")
    for check, transform, message in steps:
        ok = err.isNull() & F.coalesce(check(v), F.lit(False))
        new_err = F.when(err.isNull() & ~ok, F.lit(message)).otherwise(err)
        v = F.when(ok, transform(v))
        err = new_err
    return F.struct(v.alias("value"), err.alias("error"))
