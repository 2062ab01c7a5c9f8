"""Export cell formats and labels, each a native Spark column expression.

All functions take and return ``Column`` objects and are null-safe: a null
input gives the documented empty value instead of an error, so they can be
used inside a single ``select`` over billions of rows without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsync.config import GRANT_ROLE_LABELS, MONTH_NAMES, RESEARCH_ROLE_LABELS
from recordsync.functions.text import (blank, col, join_nn, literal_map, missing_text, strip,
                                       stripped_or_null, to_int, whole_number_text)


def status_item(statuses) -> Column:
    """The status entry of a record: the first with ``current`` true, else entry 0."""
    s = col(statuses)
    return F.coalesce(F.get(F.filter(s, lambda x: x.getField("current")), 0), F.get(s, 0))


def status_date(y, m, d) -> Column:
    """``MM/dd/yyyy`` of (y, m or 1, d or 1); null for a missing year or impossible date."""
    y, m, d = col(y), F.coalesce(col(m), F.lit(1)), F.coalesce(col(d), F.lit(1))
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    date = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(ok, F.date_format(date, "MM/dd/yyyy"))


def partial_iso_date(y, m, d) -> Column:
    """``yyyy-MM-dd`` of (y, m or 1, d or 1); only 1-12 and 1-31 are checked, else ''."""
    y, m, d = col(y), F.coalesce(col(m), F.lit(1)), F.coalesce(col(d), F.lit(1))
    ok = y.isNotNull() & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.format_string("%04d-%02d-%02d", y, m, d)).otherwise(F.lit(""))


def semester(m, d) -> Column:
    """Summer for months 5 and 7, Fall for 8 and 12, Spring for 1 and 4, given a day; else ''."""
    m, d = col(m), col(d)
    label = (F.when(m.isin(5, 7), "Summer").when(m.isin(8, 12), "Fall")
              .when(m.isin(1, 4), "Spring"))
    return F.when(d.isNotNull(), F.coalesce(label, F.lit(""))).otherwise(F.lit(""))


def month_year(y, m) -> Column:
    """``March 2024``; '' when a part is missing or the month is out of range."""
    y, m = col(y), col(m)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    name = F.when(m.between(1, 12), F.get(names, m - 1))
    return F.coalesce(F.concat(name, F.lit(" "), y.cast("string")), F.lit(""))


def academic_term(y, m) -> Column:
    """Spring (months 1-5), Summer (6-7) or Fall, and the year; '' when missing."""
    y, m = col(y), col(m)
    term = F.when(m.between(1, 5), "Spring").when(m.between(6, 7), "Summer").otherwise("Fall")
    return F.when(y.isNotNull() & m.isNotNull(),
                  F.concat(term, F.lit(" "), y.cast("string"))).otherwise(F.lit(""))


def canonical_doi(doi) -> Column:
    """Keep ``http(s)://doi.org/...`` links, prefix bare ``10.`` DOIs, else null."""
    s = strip(col(doi))
    low = F.lower(s)
    return (F.when(low.startswith("https://doi.org/") | low.startswith("http://doi.org/"), s)
             .when(s.startswith("10."), F.concat(F.lit("https://doi.org/"), s)))


def _isbn_part(c, case_insensitive_nan: bool) -> Column:
    s = strip(col(c))
    bad = F.lower(s) == "nan" if case_insensitive_nan else s == "nan"
    return F.when((s != "") & ~bad, s)


def isbn_list(electronic, print_, case_insensitive_nan: bool = False) -> Column:
    """Stripped ``electronic; print``, skipping blanks and ``nan``; null if none."""
    return join_nn("; ", _isbn_part(electronic, case_insensitive_nan),
                   _isbn_part(print_, case_insensitive_nan))


def person_name(first, middle, last) -> Column:
    """``Last, First Middle`` from the stripped non-blank parts; null if none."""
    fm = join_nn(" ", stripped_or_null(first), stripped_or_null(middle))
    return join_nn(", ", stripped_or_null(last), fm)


def research_role_label(role) -> Column:
    """Editor for EDITOR and GUEST_EDITOR (upper-cased), else Author."""
    return F.coalesce(F.try_element_at(literal_map(RESEARCH_ROLE_LABELS), F.upper(col(role))),
                      F.lit("Author"))


def grant_role_label(role) -> Column:
    """PI, CoPI, COINVESTIGATOR or OTHER from the upper-cased role, else Author."""
    return F.coalesce(F.try_element_at(literal_map(GRANT_ROLE_LABELS), F.upper(col(role))),
                      F.lit("Author"))


def normalize_id(value) -> Column:
    """Stripped id; integral numbers as plain integers ('007' -> 7, '12.0' -> 12); blank -> null."""
    s = strip(col(value).cast("string"))
    # Only text with an exponent or without a leading digit, such as 1e3 or .0, needs reading as a number.
    return F.when(s != "", F.coalesce(whole_number_text(s), F.when(s.rlike(r"[eE]|^[+-]?\."), to_int(s).cast("string")), s))


def composite_record_id(record_id, faculty_id) -> Column:
    """``<record>_<normalized faculty id>``, or the record id alone."""
    fid = normalize_id(faculty_id)
    return F.when(fid.isNotNull(), F.concat(col(record_id), F.lit("_"), fid)).otherwise(col(record_id))


def page_field(number_of_pages, pages) -> Column:
    """Number of pages as text, else the pages text; blank, nan and none become ''."""
    def clean(c):
        s = strip(col(c).cast("string"))
        return F.when(s.isNull() | F.lower(s).isin("", "nan", "none"), F.lit("")).otherwise(s)
    n = clean(number_of_pages)
    return F.when(n != "", n).otherwise(clean(pages))


def _location_part(c) -> Column:
    s = strip(col(c))
    return F.when((s != "") & (s != "nan"), s)


def event_location(city, country) -> Column:
    """``city, country`` of the stripped parts, skipping blank and nan; null if none."""
    return join_nn(", ", _location_part(city), _location_part(country))


def clean_name(c) -> Column:
    """Stripped text, or null when it is blank or a missing-value token."""
    return F.when(~missing_text(c, ("", "nan", "null", "none", "<na>")), strip(col(c)))


def client_name(member_of_name, managing) -> Column:
    """The member-of organization, else the managing one, else ''."""
    return F.coalesce(clean_name(member_of_name), clean_name(managing), F.lit(""))


def host_work_title(title, subtitle) -> Column:
    """``title: subtitle`` of the non-blank parts, untrimmed; null if none."""
    t = F.when(~blank(title), col(title))
    s = F.when(~blank(subtitle), col(subtitle))
    return join_nn(": ", t, s)


def public_flag(visibility) -> Column:
    """Yes when the upper-cased text contains FREE, otherwise No."""
    return F.when(F.upper(col(visibility)).contains("FREE"), "Yes").otherwise("No")


def peer_review_label(value) -> Column:
    """Blind Peer Reviewed, Not Peer-reviewed, or null for other values."""
    v = F.lower(strip(col(value).cast("string")))
    return (F.when(v.isin("true", "1", "yes", "y"), "Blind Peer Reviewed")
             .when(v.isin("false", "0", "no", "n"), "Not Peer-reviewed"))


def count_text(value) -> Column:
    """An integer with thousands separators; '0' when unreadable."""
    n = to_int(value)
    return F.coalesce(F.format_number(n, 0), F.lit("0"))


def rate_text(numerator, denominator) -> Column:
    """A percentage with one decimal, half to even on the exact value; 'n/a' if undefined."""
    num = to_int(numerator).cast("decimal(38,0)")
    den = to_int(denominator).cast("decimal(38,0)")
    # Tenths of a percent in whole numbers; what is left over decides the rounding.
    size, by = F.abs(num).cast("decimal(22,0)") * 1000, F.abs(den).cast("decimal(20,0)")
    left = size % by
    tenths = ((size - left) / by).cast("decimal(30,0)")
    up = (left * 2 > by) | ((left * 2 == by) & (tenths % 2 == 1))
    tenths = tenths + F.when(up, 1).otherwise(0)
    sign = F.when((F.signum(num) * F.signum(den) < 0) & (tenths > 0), "-").otherwise("")
    whole = ((tenths - tenths % 10) / 10).cast("decimal(30,0)")
    text = F.concat(sign, whole.cast("string"), F.lit("."), (tenths % 10).cast("int").cast("string"), F.lit("%"))
    return F.coalesce(F.when(den != 0, text), F.lit("n/a"))
