"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of landed Parquet tables named after the tables
(``change_log.parquet``, ``research_outputs.parquet``, ...).  Where a job can
be stated as plain SQL over those tables, a ``<job>.sql`` file beside its
module states the expected result independently of the Spark plan.
"""

from recordsync.jobs.changes import *
from recordsync.jobs.columns import *
from recordsync.jobs.enrichment import *
from recordsync.jobs.exports import *
from recordsync.jobs.dimensions import *
from recordsync.jobs.metrics import *
from recordsync.jobs.records import *
from recordsync.jobs.delivery import *
from recordsync.jobs.exports import write_enriched_research_outputs
