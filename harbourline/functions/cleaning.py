"""Column expressions that clean raw CSV text into typed values.

Every helper takes and returns a ``Column`` built from ``pyspark.sql.functions``,
so the work stays inside whole-stage code generation on the executors. Strict
casts follow the session's ANSI setting: unreadable text fails the job, which is
what the typed layers promise. The quarantine job (``plans.audits``) uses the
``readable_*`` predicates instead, to set bad values aside without failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as a true flag, compared after lower-casing. Anything else,
# including NULL and padded text, is false.
TRUE_FLAG_WORDS = ["t", "true", "1", "y", "yes"]

MICROS_PER_DAY = 86_400_000_000

DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_SHAPE = r"^ *[+-]?[0-9]+ *\z"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Strip leading and trailing spaces; empty text becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def cast_as(c: Column, data_type: str, on_error: str = "raise") -> Column:
    """Cast strictly (``on_error='raise'``) or give NULL for unreadable text (``'null'``)."""
    if on_error == "raise":
        return c.cast(data_type)
    if on_error == "null":
        return c.try_cast(data_type)
    raise ValueError(f"unknown on_error {on_error!r}")


def read_number(c: Column, data_type: str, on_error: str = "raise") -> Column:
    """Empty text becomes NULL, anything else is cast (no trimming)."""
    return cast_as(blank_to_null(c), data_type, on_error)


def flag_is_true(c: Column) -> Column:
    """True for t, true, 1, y or yes in any case; false otherwise, NULL included."""
    return F.coalesce(F.lower(c).isin(TRUE_FLAG_WORDS), F.lit(False))


def flag_as_text(c: Column) -> Column:
    """The flag rule rendered as the text 't' or 'f'."""
    return F.when(flag_is_true(c), F.lit("t")).otherwise(F.lit("f"))


def text_flag_to_bool(c: Column) -> Column:
    """Read a 't'/'f' text flag as a boolean ('t' true, 'f' false, else NULL)."""
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def keep_characters(c: Column, allowed: str) -> Column:
    """Remove every character outside the regex class body ``allowed``."""
    return F.regexp_replace(c, f"[^{allowed}]", "")


def digits_to_int(c: Column, data_type: str = "int", extra: str = "") -> Column:
    """Keep digits (and ``extra`` characters), NULL when nothing remains, then cast.

    ``LGA10050`` gives 10050.
    """
    return blank_to_null(keep_characters(c, "0-9" + extra)).cast(data_type)


def money_unsigned(c: Column, data_type: str = "decimal(10,2)", on_error: str = "raise") -> Column:
    """Keep digits and dots only, so a minus sign or currency word is dropped."""
    return cast_as(blank_to_null(keep_characters(c, "0-9.")), data_type, on_error)


def money_signed(c: Column, data_type: str = "decimal(10,2)", on_error: str = "raise") -> Column:
    """Keep digits, dots and minus signs."""
    return cast_as(blank_to_null(keep_characters(c, "0-9.\\-")), data_type, on_error)


def money_symbols(c: Column, data_type: str = "decimal(12,2)", on_error: str = "raise") -> Column:
    """Remove only '$', ',' and spaces; text that is empty once trimmed is NULL."""
    return F.when(F.trim(c) != "", cast_as(F.regexp_replace(c, "[$, ]", ""), data_type, on_error))


def day_first_date(c: Column, on_error: str = "raise") -> Column:
    """Parse d/m/yyyy text (1-2, 1-2 and 4 digits); other shapes give NULL.

    An impossible date of the right shape (31/02/2015) fails under ANSI mode,
    or gives NULL with ``on_error='null'``.
    """
    parse = F.try_to_date(c, "d/M/yyyy") if on_error == "null" else F.to_date(c, "d/M/yyyy")
    return F.when(c.rlike(DAY_FIRST_SHAPE), parse)


def iso_date_or_null(c: Column) -> Column:
    """Read yyyy-mm-dd text as a date; empty or other text gives NULL."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date(c: Column, on_error: str = "raise") -> Column:
    """Read yyyy-mm-dd text as a date; other text, shorter dates included, fails or gives NULL (``'null'``)."""
    return iso_date_or_null(c) if on_error == "null" else F.to_date(c, "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date, as a DATE."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def area_code(c: Column) -> Column:
    """'LGA' followed by the code left-padded with zeros to five characters.

    ``concat_ws`` skips a NULL code, so NULL gives 'LGA', and ``lpad`` truncates
    longer input to five characters.
    """
    return F.concat_ws("", F.lit("LGA"), F.lpad(c.cast("string"), 5, "0"))


# ---------------------------------------------------------------------------
# Readability predicates, used to quarantine values instead of failing a run.
# ---------------------------------------------------------------------------


def readable_long(c: Column) -> Column:
    """Whole integer text (spaces around allowed) that fits 64 bits."""
    return c.rlike(INTEGER_SHAPE) & F.trim(c).try_cast("bigint").isNotNull()


def readable_int(c: Column) -> Column:
    """Whole integer text (spaces around allowed) that fits 32 bits."""
    return c.rlike(INTEGER_SHAPE) & F.trim(c).try_cast("int").isNotNull()


def readable_decimal(c: Column, precision: int, scale: int) -> Column:
    """A plain decimal number that fits ``decimal(precision, scale)`` exactly."""
    digits = precision - scale
    shape = rf"^[+-]?([0-9]{{0,{digits}}}(\.[0-9]{{0,{scale}}})?)\z"
    stripped = F.regexp_replace(c, r"^([+-]?)0+([0-9])", "$1$2")
    return stripped.rlike(shape) & c.rlike("[0-9]")


def readable_iso_date(c: Column) -> Column:
    return F.try_to_date(c, "yyyy-MM-dd").isNotNull() & c.rlike(ISO_DATE_SHAPE)


def readable_day_first(c: Column) -> Column:
    """Text not shaped d/m/yyyy reads as NULL (fine); shaped text must be a real date."""
    return ~c.rlike(DAY_FIRST_SHAPE) | F.try_to_date(c, "d/M/yyyy").isNotNull()
