"""Rules of the student document: ids, email addresses and grades.

All rules are regular expressions and casts evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A document id: exactly 24 hexadecimal digits, either case, nothing trimmed.
HEX_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"

# A good email: one '@'; a local part of letters, digits and . _ % + - that
# neither starts nor ends with '.'; a domain of letter-digit-hyphen labels
# with at least one dot; no spaces anywhere.
EMAIL_PATTERN = r"^(?!\.)[A-Za-z0-9._%+-]+(?<!\.)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+\z"

# A grade text that reads as a finite decimal or exponent number, once
# surrounding white space is removed; infinities are numbers too.  NaN is not.
GPA_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"

GPA_CAP = 4.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hex_id(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(HEX_ID_PATTERN), F.lit(False))


def is_good_email(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(EMAIL_PATTERN), F.lit(False))


def normalized_email(text: Column | str) -> Column:
    """The local part unchanged and the domain in lower case."""
    t = _col(text)
    return F.concat(F.substring_index(t, "@", 1), F.lit("@"), F.lower(F.substring_index(t, "@", -1)))


def parse_gpa(text: Column | str) -> Column:
    """The grade value of a text, null when it is not a number after trimming white space."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(GPA_PATTERN), trimmed.try_cast("double"))


def gpa_over_cap(value: Column | str) -> Column:
    """True for grades above the cap and for NaN."""
    v = _col(value)
    return F.isnan(v) | (v > F.lit(GPA_CAP))


def errors_array(*checks: tuple[str, Column]) -> Column:
    """The names of the failed checks, in the order given."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
