"""Participant expansion: one row per list position of a record's people.

``posexplode`` keeps the list position, which is the author order the
exports need.  A record's list is already stored in one row, so the
expansion never gathers more than one record's people in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsync.functions.text import term

PARTICIPANT_COLUMNS = ("sort_order", "internal", "person_uuid", "external_uuid",
                       "first_name", "last_name", "role")


def explode_participants(records: DataFrame, list_col: str, locale: str,
                         keep: tuple = ("uuid",), outer: bool = False) -> DataFrame:
    """One row per item of ``list_col`` with 1-based ``sort_order``.

    ``internal`` is 1 when the item names a catalogue person.  A null item
    keeps its position with null fields.  With ``outer`` an empty or null list
    keeps one row whose participant fields and ``sort_order`` are null.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    ex = records.select(*keep, gen(F.col(list_col)).alias("_pos", "_p"))
    p = F.col("_p")
    return ex.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("sort_order"),
        F.when(F.col("_pos").isNull(), F.lit(None).cast("int"))
         .when(p.getField("person").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("internal"),
        p.getField("person").getField("uuid").alias("person_uuid"),
        p.getField("externalPerson").getField("uuid").alias("external_uuid"),
        p.getField("name").getField("firstName").alias("first_name"),
        p.getField("name").getField("lastName").alias("last_name"),
        term(p.getField("role"), locale).alias("role"),
    )
