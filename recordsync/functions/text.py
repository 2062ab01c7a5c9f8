"""Null-safe text helpers built from native Spark expressions.

Spark's ``trim`` removes only the space character, while the catalogue pads
values with tabs, no-break spaces and other Unicode white space.  ``strip``
removes the full Unicode white-space set with ``btrim``, which stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping (the Unicode white-space
# set, plus the ASCII information separators 0x1C-0x1F).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def blank(c) -> Column:
    """True when the value is null or only white space."""
    return col(c).isNull() | (strip(col(c).cast("string")) == "")


def not_blank(c) -> Column:
    return ~blank(c)


def nonblank_or_null(c) -> Column:
    """The value itself, or null when it is blank."""
    return F.when(not_blank(c), col(c))


def stripped_or_null(c) -> Column:
    """The stripped value, or null when nothing is left."""
    return F.nullif(strip(col(c)), F.lit(""))


def join_nn(sep: str, *cols) -> Column:
    """Join the non-null values with ``sep``; null when none are left."""
    return F.nullif(F.concat_ws(sep, *[col(c) for c in cols]), F.lit(""))


def missing_text(c, tokens=("", "nan")) -> Column:
    """True when the stripped, lower-cased value is null or one of ``tokens``."""
    return col(c).isNull() | F.lower(strip(col(c).cast("string"))).isin(*tokens)


NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c) -> Column:
    """Stripped decimal text (``12``, ``7.0``, ``1e3``) read as a double, else null."""
    s = strip(col(c).cast("string"))
    d = F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def whole_number_text(c) -> Column:
    """The plain digits of stripped text such as ``007`` or ``-12.0``, of any length; null for other text."""
    s = strip(col(c).cast("string"))
    digits = F.regexp_replace(F.regexp_replace(s, r"^\+|\..*$", ""), r"^(-?)0+(?=[0-9])", "$1")
    return F.when(s.rlike(WHOLE_TEXT), F.when(digits == "-0", "0").otherwise(digits))


def to_int(c) -> Column:
    """Text read as an integer: digits, or an integral number such as ``7.0`` or ``1e3``."""
    whole, d = whole_number_text(c), to_number(c)
    return F.when(whole.isNotNull(), whole.try_cast("long")).when(d == F.floor(d), d.try_cast("long"))


def localized(c, locale: str) -> Column:
    """Text of a locale map at ``locale`` (null when absent)."""
    return F.try_element_at(col(c), F.lit(locale))


def term(c, locale: str) -> Column:
    """Term text of a ``struct<term: map>`` at ``locale``."""
    return F.try_element_at(col(c).getField("term"), F.lit(locale))


def literal_map(mapping: dict) -> Column:
    """A literal ``map<string,string>`` built from a Python dict."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def first_item(arr) -> Column:
    """Item 0 of an array, null for a null or empty array."""
    return F.get(col(arr), 0)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))
