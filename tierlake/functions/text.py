"""Unicode-aware text cleaning. Spark's ``trim`` only removes ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers prevent backtracking, so matching runs in linear time.
_EMAIL_PATTERN = r"\A[^@{0}]++@[^@{0}][^@.{0}]*+\.[^@{0}]++\z".format(
    r"\p{IsWhite_Space}"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", "")


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return text.isNull() | (strip(text) == "")


def normalize_label(text: Column) -> Column:
    """Lowercase and strip a label so that its variants compare equal."""
    return strip(F.lower(text))


def email_domain(email: Column) -> Column:
    """Extract the text after the first ``@`` on the last line, preserving case. Return null if there is none."""
    last_line = F.substring_index(email, "\n", -1)
    at_pos = F.instr(last_line, "@")
    return F.when(
        (at_pos > 0) & (at_pos < F.length(last_line)), F.substr(last_line, at_pos + 1)
    )


def is_valid_email(email: Column) -> Column:
    """Check for a non-empty local part, exactly one ``@``, a dot inside the domain, and no whitespace."""
    return email.rlike(_EMAIL_PATTERN)


def format_padded_id(prefix: str, number: Column, width: int) -> Column:
    """Append a non-negative number to ``prefix``, zero-padded to ``width``. Longer numbers are not truncated."""
    text = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")
    )
