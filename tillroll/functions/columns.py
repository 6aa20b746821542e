"""Column-level cleaning and business expressions.

Every function returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(18,2)"
QUANTITY = "decimal(12,3)"
UNIT_COST = "decimal(18,4)"
RATE = "decimal(18,6)"
FAR_FUTURE = "9999-12-31"

# Regular expressions that a text date must match before it is parsed, so that a
# lenient parser can never accept a short or padded value.
_DATE_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with empty or white-space-only text as NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def norm_id(c: ColumnOrName) -> Column:
    """Identifier without padding: trimmed, leading zeros removed, empty becomes NULL."""
    t = F.ltrim(F.trim(_col(c)), F.lit("0"))
    return F.when(t != F.lit(""), t)


def strict_date(c: ColumnOrName, fmt: str) -> Column:
    """Parse trimmed text as a date in exactly one format; anything else is NULL.

    Impossible dates such as 30 February also give NULL.
    """
    t = F.trim(_col(c))
    # Written with dashes, a date needs no pattern to be parsed, which is several times faster.
    parsed = (F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)).try_cast("date")
              if fmt == "yyyyMMdd" else F.try_to_date(t, fmt))
    return F.when(t.rlike(_DATE_SHAPES[fmt]), parsed)


def try_num(c: ColumnOrName, dtype: str) -> Column:
    """Trimmed text as a number of the given type, NULL when it does not parse."""
    return F.trim(_col(c)).try_cast(dtype)


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Replace codes by names through a fixed mapping; unknown codes give ``default``."""
    src = _col(c)
    out = None
    for code, name in mapping.items():
        out = (F.when(src == F.lit(code), F.lit(name)) if out is None
               else out.when(src == F.lit(code), F.lit(name)))
    if default is None:
        return out
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def file_date(c: ColumnOrName = "_source_file") -> Column:
    """The yyyyMMdd date written just before ``.csv`` in a landed file name."""
    return F.try_to_date(F.regexp_extract(_col(c), r"([0-9]{8})\.csv$", 1), "yyyyMMdd")


def pseudonymise(c: ColumnOrName, absent: str | None = "ANONYMOUS") -> Column:
    """Lower-case hex SHA-256 of the trimmed text; ``absent`` when blank."""
    t = blank_to_null(c)
    h = F.sha2(t, 256)
    return h if absent is None else F.coalesce(h, F.lit(absent))


def to_usd(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Local money times the rate, rounded half away from zero to cents."""
    return F.round(_col(amount) * _col(rate), 2).cast(MONEY)


def hms_timestamp(day: ColumnOrName, hhmmss: ColumnOrName) -> Column:
    """Local wall-clock timestamp (no zone) from a date and ``HMMSS`` text.

    The time is left-padded to six digits first, so ``93015`` means 09:30:15.
    """
    t = F.lpad(F.trim(_col(hhmmss)), 6, "0")
    text = F.concat(_col(day).cast("string"), F.lit(" "),
                    F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":"),
                    F.substring(t, 5, 2))
    return F.when(t.rlike(r"^[0-9]{6}$"), text.try_cast("timestamp_ntz"))


def signed(value: ColumnOrName, line_type_code: ColumnOrName) -> Column:
    """Returns carry negative values; sales and voids stay positive."""
    return F.when(_col(line_type_code) == F.lit("R"), -_col(value)).otherwise(_col(value))


def line_key(prefix: str, *parts: ColumnOrName) -> Column:
    """``PREFIX-a-b-c``; NULL when any part is missing."""
    cols = [F.lit(prefix)]
    for p in parts:
        cols += [F.lit("-"), _col(p).cast("string")]
    return F.concat(*cols)


def null_safe_false(c: Column) -> Column:
    """A boolean that is never NULL: NULL becomes false."""
    return F.coalesce(c, F.lit(False))


def contains_text(c: ColumnOrName, text: str) -> Column:
    """Case-insensitive substring test; wildcard characters in ``text`` stay literal."""
    return F.instr(F.lower(_col(c)), text.lower()) > 0


def looks_like_card(c: ColumnOrName) -> Column:
    """A value shaped like a loyalty card number: ten characters, '60' then a digit."""
    return (F.length(_col(c)) == 10) & _col(c).rlike(r"^60[0-9]")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Ratio of two aggregates as a double; NULL when the divisor is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d != F.lit(0.0), _col(num).cast("double") / d)
