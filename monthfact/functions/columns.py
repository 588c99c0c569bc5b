"""Column -> Column helpers for months, names, codes, amounts and file paths.

Every helper is a composition of Spark built-in expressions, so plans stay in
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from monthfact.schema import AMOUNT_TYPE, MONEY_TYPE, TOTAL_TYPE, UPLIFT_FACTOR, UPLIFT_SINCE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_month(month: Column | str) -> Column:
    """True when a yyyyMM integer has six digits and a month part 01-12; null stays null."""
    m = _col(month)
    return m.between(100000, 999999) & (m % 100).between(1, 12)


def month_start(month: Column | str) -> Column:
    """First day of a yyyyMM month as a date; null for null or invalid months, never an error."""
    m = _col(month)
    return F.when(valid_month(m), F.make_date(F.floor(m / 100).cast("int"), (m % 100).cast("int"), F.lit(1)))


def month_index(month: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), so that month differences are subtractions."""
    m = _col(month)
    return F.floor(m / 100).cast("int") * 12 + (m % 100) - 1


def add_months(month: Column | str, n: int | Column) -> Column:
    """Shift a yyyyMM month by n calendar months (202601 - 1 gives 202512)."""
    idx = month_index(month) + n
    return (F.floor(idx / 12) * 100 + F.pmod(idx, F.lit(12)) + 1).cast("int")


def first_name(name: Column | str) -> Column:
    """Text before the first space of the name after trimming spaces (U+0020 only) at both ends."""
    return F.substring_index(F.trim(_col(name)), " ", 1)


def infer_gender(name: Column | str) -> Column:
    """'Feminino' when the first name ends in 'A' or 'a', else 'Masculino'.

    This is a spelling heuristic on the payee's first name, not recorded gender.
    Null and empty names, and endings such as 'Ã', give 'Masculino'; accents are
    not folded.
    """
    first = first_name(name)
    return F.when(first.endswith("A") | first.endswith("a"), F.lit("Feminino")).otherwise(F.lit("Masculino"))


def _accented_letters() -> tuple[str, str]:
    """All letters that decompose into one letter and combining marks, and these letters."""
    accented, plain = [], []
    for code in range(0xC0, 0x2000):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.combining(m) for m in marks):
            accented.append(chr(code))
            plain.append(base)
    return "".join(accented), "".join(plain)


def plain_name(name: Column | str) -> Column:
    """A name for comparing: lower case, without accents and surrounding spaces."""
    letters = F.translate(F.regexp_replace(_col(name), r"\p{M}", ""), *_accented_letters())
    return F.lower(F.trim(letters))


def parse_code(code: Column | str) -> Column:
    """Municipality code text with surrounding spaces removed, as an integer; null if not an integer."""
    return F.trim(_col(code).cast("string")).try_cast("int")


def exact_amount(amount: Column | str) -> Column:
    """An instalment amount as an exact decimal with 6 places, ready for an exact sum."""
    return _col(amount).cast(AMOUNT_TYPE)


def cents(total: Column | str) -> Column:
    """Round an exact total half up to cents once, as decimal(18,2)."""
    return F.round(_col(total), 2).cast(MONEY_TYPE)


def total_cents(total: Column | str) -> Column:
    """Round an exact total half up to cents, as decimal(28,2) for report sums."""
    return F.round(_col(total), 2).cast(TOTAL_TYPE)


def adjust_amount(
    amount: Column | str,
    month: Column | str,
    since: int = UPLIFT_SINCE,
    factor: Decimal = UPLIFT_FACTOR,
    kind: DecimalType = MONEY_TYPE,
) -> Column:
    """Apply the dated uplift: from month `since` (inclusive) multiply by `factor` and round to cents.

    Earlier months, and rows whose month is unknown, pass through unchanged. The
    factor is a decimal literal so the product is exact before rounding.
    """
    v = _col(amount)
    return (
        F.when(_col(month) >= since, F.round(v * F.lit(factor), 2)).otherwise(v).cast(kind)
    )


def file_name_of(path: Column | str) -> Column:
    """Last component of a '/'-separated path."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """A path up to, not including, its last '/'; empty when there is none."""
    p = _col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def file_month_of(path: Column | str) -> Column:
    """First run of six consecutive digits in the file's name, as an unvalidated integer; null if none."""
    digits = F.regexp_extract(file_name_of(path), r"(\d{6})", 1)
    return F.when(digits != "", digits.cast("int"))
