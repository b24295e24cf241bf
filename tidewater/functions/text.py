"""Text forms of values and row hashes.

Hashes join values as text.  Doubles use their shortest round-trip decimal
form written out in plain notation (Spark writes 1e7 as ``1.0E7``; this writes
``10000000.0``); timestamps use UTC ``yyyy-MM-dd HH:mm:ss`` with the fraction
of a second only when it is not zero.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """Shortest round-trip text of a double, in plain notation for 1e-4 <= |x| < 1e16.

    Spark already writes the shortest digits; it only switches to scientific
    notation outside [1e-3, 1e7), which is expanded here.
    """
    c = _col(c)
    s = c.cast("string")
    sci = s.rlike(r"^-?\d\.\d+E-?\d+$")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(s, r"^-?(\d)\.", 1), F.regexp_extract(s, r"\.(\d+)E", 1)),
        "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    n = F.length(digits)
    positive = F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit("."),
                        F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0")))
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    a = F.abs(c)
    expand = sci & (((a >= 1e7) & (a < 1e16)) | ((a >= 1e-4) & (a < 1e-3)))
    return F.when(expand & (exp >= 0), positive).when(expand, negative).otherwise(s)


def ts_text(c) -> Column:
    """UTC text of a timestamp, fraction of a second only when non-zero."""
    c = _col(c)
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def value_text(c, dtype=None) -> Column:
    """Text of a value for hashing, by its type."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return ts_text(c)
    return c.cast("string")


def md5_join(cols: Iterable, sep: str = "||", nulls: str = "skip", schema=None) -> Column:
    """Lowercase hex MD5 of values joined by ``sep``.

    ``nulls='skip'`` leaves NULLs out of the joined text (``concat_ws``);
    ``nulls='empty'`` writes them as empty text.  With ``schema`` given, names
    are rendered by their type (doubles and timestamps as described above).
    """
    parts = []
    for c in cols:
        dtype = schema[c].dataType if (schema is not None and isinstance(c, str)) else None
        t = value_text(c, dtype)
        parts.append(F.coalesce(t, F.lit("")) if nulls == "empty" else t)
    return F.md5(F.concat_ws(sep, *parts))


def is_json_object(c) -> Column:
    """True if the text is one JSON object and nothing else.

    JSON parsers stop after the first value, so the text is parsed inside
    another object whose last field must still be there.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"value":'), _col(c), F.lit(',"end":1}')))
    inner = F.schema_of_variant(F.try_variant_get(wrapped, "$.value", "variant"))
    last = F.try_variant_get(wrapped, "$.end", "int")
    return F.coalesce(inner.startswith("OBJECT") & (last == 1), F.lit(False))


def strip_ws(c) -> Column:
    """Text without leading and trailing whitespace (tabs included; Spark's ``trim`` strips only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_code(c) -> Column:
    """Whitespace-stripped, upper-cased code; NULL stays NULL."""
    return F.upper(strip_ws(c))


def round_half_up(c, scale: int = 2) -> Column:
    """Round a double half up at ``scale`` places by its decimal text, so 1.005 gives 1.01."""
    return F.round(_col(c).cast("double"), scale)


def exact_sum(c, scale: int = 2) -> Column:
    """Sum of money as a decimal (exact to the cent), returned as a double."""
    return F.sum(F.round(_col(c).cast("decimal(38,10)"), scale)).cast("double")
