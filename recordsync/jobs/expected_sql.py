"""Access to the SQL statements that state job results over the landed tables."""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def statements() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a ``.sql`` file."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


TABLES = (
    "change_log", "research_outputs", "activities", "projects", "awards", "persons",
    "directory_users", "organisations", "venues", "journal_metrics", "base_snapshot",
    "run_summaries", "ingest_cursors", "change_pages", "person_dimension",
)
