"""Text normalisation for codes, flags and card numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c) -> Column:
    """Trimmed, upper-cased text (null stays null)."""
    return F.upper(F.trim(_col(c)))


def norm_flag(c, true_value: str = "Y") -> Column:
    """1 when the trimmed, upper-cased flag equals ``true_value``, else 0."""
    return F.when(upper_trim(c) == true_value, 1).otherwise(0)


def clean_card_number(c, width: int = 11, exact: bool = False) -> Column:
    """Normalise a raw card number.

    Blanks are trimmed.  A value of 1..``width`` ASCII digits is left-padded
    with zeros to ``width`` characters; anything else becomes null.  With
    ``exact`` the value must already have exactly ``width`` digits.
    """
    t = F.trim(_col(c))
    pattern = f"^[0-9]{{{width}}}$" if exact else f"^[0-9]{{1,{width}}}$"
    return F.when(t.rlike(pattern), F.lpad(t, width, "0"))
