"""Identity resolution: catalogue person -> email -> target-system id.

The directory index is an aggregate keyed by normalised email (highest
``seq`` wins), and persons are resolved against it once, as a dimension-sized
join.  Participant rows then need a single join on ``person_uuid``; a person
who appears in very many lists is a hot key on the large side only, which
adaptive execution splits (or the resolved-person side is broadcast when its
measured size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import blank, first_item, strip


def email_key(c) -> F.Column:
    """Join key of an email: stripped of Unicode white space and lower-cased."""
    return F.lower(strip(c))


def directory_index(directory: DataFrame) -> DataFrame:
    """``email_key -> faculty_id``; blank emails or ids skipped, highest seq wins."""
    usable = directory.where(~blank("email") & ~blank("userid"))
    return usable.groupBy(email_key(F.col("email")).alias("email_key")).agg(
        F.max_by("userid", "seq").alias("faculty_id"))


def person_email(persons: DataFrame) -> DataFrame:
    """``person_uuid, email``: first email of the first staff association, as stored."""
    first_assoc = first_item("staffOrganizationAssociations")
    return persons.select(F.col("uuid").alias("person_uuid"),
                          first_item(first_assoc.getField("emails")).getField("value").alias("email"))


def resolve_persons(persons: DataFrame, directory: DataFrame) -> DataFrame:
    """``person_uuid, email, faculty_id`` for every catalogue person."""
    idx = directory_index(directory)
    pe = person_email(persons)
    return pe.join(idx, email_key(pe["email"]) == idx["email_key"], "left").select(
        "person_uuid", "email", "faculty_id")


def attach_faculty_id(rows: DataFrame, resolved: DataFrame, with_email: bool = False) -> DataFrame:
    """Add ``faculty_id`` (and ``email``) to participant rows; unmatched rows keep nulls."""
    cols = ["person_uuid", "faculty_id"] + (["email"] if with_email else [])
    r = resolved.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    # Many participants have no person.  A key of their own spreads them instead of sending all to one task.
    plain = [c for c, kind in rows.dtypes if kind in ("string", "int", "bigint")]
    key = F.coalesce("person_uuid", F.concat(F.lit("none "), F.xxhash64(*plain).cast("string")))
    joined = rows.withColumn("_key", key).join(r, F.col("_key") == F.col("_r_person_uuid"), "left")
    out = joined.drop("_r_person_uuid", "_key")
    for c in cols[1:]:
        out = out.withColumnRenamed(f"_r_{c}", c)
    return out


def internal_resolved(rows: DataFrame) -> DataFrame:
    """Rows whose ``internal`` is 1 and whose ``faculty_id`` is not blank."""
    return rows.where((F.col("internal") == 1) & ~blank("faculty_id"))
