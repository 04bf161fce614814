"""Text rules used by the cleansing and matching steps.

All of them are built from Spark's own string functions so they stay
inside generated code. Only the space character counts as padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Closed code lists: code (trimmed, upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Other"}

# Open alias lists: spelling (trimmed, upper-cased) -> label.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
GENDER_ALIASES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return F.trim(_c(c))


def match_key(c: Column | str) -> Column:
    """Join form of a text key: equal ignoring case and trailing spaces.

    Leading spaces still count, and NULL stays NULL so it never matches.
    """
    return F.upper(F.rtrim(_c(c)))


def decode(c: Column | str, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Closed lookup on the trimmed, upper-cased code; anything else is the default."""
    code = F.upper(F.trim(_c(c)))
    out = None
    for key, label in mapping.items():
        out = F.when(code == key, label) if out is None else out.when(code == key, label)
    return out.otherwise(default)


def normalize(c: Column | str, aliases: dict[str, str], blank: str = NOT_AVAILABLE) -> Column:
    """Open lookup: known spellings map to a label, blank or NULL to ``blank``,
    any other value passes through trimmed with its case unchanged."""
    trimmed = F.trim(_c(c))
    code = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == ""), F.lit(blank))
    for key, label in aliases.items():
        out = out.when(code == key, label)
    return out.otherwise(trimmed)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every separator character so ERP ids line up with CRM keys."""
    return F.replace(_c(c), F.lit(sep), F.lit(""))


def strip_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Drop a leading prefix (any case) and trim the rest; other ids are unchanged."""
    col = _c(c)
    return F.when(F.upper(col).startswith(prefix.upper()),
                  F.trim(F.substring(col, len(prefix) + 1, 1 << 30))).otherwise(col)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; a NULL part counts as empty text."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "), F.coalesce(_c(last), F.lit("")))


def untrimmed(c: Column | str) -> Column:
    """True when a non-NULL value carries leading or trailing spaces."""
    col = _c(c)
    return col.isNotNull() & (col != F.trim(col))
