"""Landed API pages: change-feed pages, paged collections and directory CSV files.

Pages fetched from the source and target systems are landed as files and read
here as tables.  Order matters for the change feed, so every event gets an
explicit ``seq`` from its page number and position inside the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.functions.text import strip

CHANGE_PAGE_FIELDS = ("page_no: BIGINT, resumptionToken: STRING, moreChanges: BOOLEAN, "
                      "items: ARRAY<STRUCT<uuid: STRING, changeType: STRING, familySystemName: STRING, "
                      "version: BIGINT>>")
# Items per page are far below this bound; the position is packed under it.
POSITION_BITS = 24


def read_page(value, schema: str):
    """A page parsed strictly: text that is cut off or of another shape fails the job."""
    return F.from_json(value, schema, {"mode": "FAILFAST"})


def items_or_fail(items, page):
    """A page's items; a page without a list fails the job, because what it held would be lost."""
    return F.coalesce(items, F.raise_error(F.concat(F.lit("unreadable page: "), F.left(F.coalesce(page, F.lit("null")), F.lit(80)))))


def read_change_pages(spark: SparkSession, path: str) -> DataFrame:
    """Change events of landed JSON pages (one page per line) in arrival order.

    ``seq`` is ``page_no * 2**24 + position``, so sorting by ``seq`` replays
    pages in order and items in page order.  A page that cannot be read raises.
    """
    pages = spark.read.text(path).where(strip("value") != "")
    page = read_page(F.col("value"), f"STRUCT<{CHANGE_PAGE_FIELDS}>")
    pages = pages.select(page.alias("page"), "value").select("page.page_no", items_or_fail(F.col("page.items"), F.col("value")).alias("items"))
    ex = pages.select("page_no", F.posexplode("items").alias("pos", "item"))
    return ex.select(
        (F.col("page_no") * F.lit(1 << POSITION_BITS) + F.col("pos")).cast("long").alias("seq"),
        "page_no", F.col("item.uuid").alias("uuid"), F.col("item.changeType").alias("changeType"),
        F.col("item.familySystemName").alias("familySystemName"), F.col("item.version").alias("version"))


LANDING = ("ARRAY<STRUCT<items: ARRAY<STRUCT<uuid: STRING, changeType: STRING, familySystemName: STRING, "
           "version: BIGINT>>, end_mark: BOOLEAN>>")


def parse_landings(landings: DataFrame) -> DataFrame:
    """Adds ``items`` and ``readable`` to landings of feed pages (``landing_no, page_no, body``).

    Readable is a body that is one whole JSON object with a list of objects as
    ``items``.  The parser stops at the end of a value, so each body is read as
    the first of two list items: text after the page would keep the mark behind
    it from being the second one.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), "body", F.lit(', {"end_mark": true}]')), LANDING, strict)
    items = F.get(pair, F.lit(0))["items"]
    whole = (F.size(pair) == 2) & F.get(pair, F.lit(1))["end_mark"] & F.forall(items, lambda item: item.isNotNull())
    return landings.withColumn("items", items).withColumn("readable", F.coalesce(whole, F.lit(False)))


def page_events(landings: DataFrame) -> DataFrame:
    """One row per event of each page's last readable landing, with its place in the page from 1."""
    pages = landings.where("readable").groupBy("page_no").agg(
        F.max("landing_no").alias("landing_no"), F.max_by("items", "landing_no").alias("items"))
    events = pages.select("page_no", "landing_no", F.posexplode("items").alias("pos", "item"))
    return events.select("page_no", (F.col("pos") + 1).alias("item_pos"), "landing_no", "item.*")


def read_paged_collection(spark: SparkSession, path: str, item_schema: str,
                          envelopes=("items", "users")) -> DataFrame:
    """All items of landed pages, one JSON page per file.

    A page is an envelope object holding the list under one of ``envelopes``,
    or a bare array, whatever white space stands before it.  Items keep their
    page file and position.  A page that cannot be read raises.
    """
    pages = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("page"), strip("value").alias("value"))
    arr = f"ARRAY<{item_schema}>"
    envelope = read_page(F.col("value"), f"STRUCT<{', '.join(f'{e}: {arr}' for e in envelopes)}>")
    items = F.when(F.col("value").startswith("["), read_page(F.col("value"), arr)).otherwise(F.coalesce(*(envelope[e] for e in envelopes)))
    return pages.select("page", F.posexplode(items_or_fail(items, F.col("value"))).alias("position", "item")).select(
        "page", "position", "item.*")


def read_directory_csv(spark: SparkSession, path: str, order_col: str = "seq") -> DataFrame:
    """Directory rows from a header CSV: ``seq, email, userid``.

    ``facultyid`` stands in for ``faculty_id`` when the latter is absent.  The
    file must hold ``email``, a faculty id column and ``order_col`` (which
    decides the winner among repeated emails).
    """
    df = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    cols = {c.lower(): c for c in df.columns}
    fid = cols.get("faculty_id") or cols.get("facultyid")
    missing = [n for n, c in (("email", cols.get("email")), ("faculty_id", fid),
                              (order_col, cols.get(order_col.lower()))) if c is None]
    if missing:
        raise ValueError(f"directory file lacks columns {missing}")
    return df.select(F.col(cols[order_col.lower()]).cast("long").alias("seq"),
                     F.col(cols["email"]).alias("email"), F.col(fid).alias("userid"))
