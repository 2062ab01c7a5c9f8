"""Tenant and scope settings.

Values here decide output text, so they are stated plainly.  A tenant differs
from another only by these settings; the plans take them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SCHOLARLY = "Scholarly Activities"
GRANTS = "Grants"
CUSTOM = "Custom Sections"
SCOPES = (SCHOLARLY, GRANTS, CUSTOM)

# Record family -> scope.  Families not listed belong to no scope.
FAMILY_SCOPE = {
    "ResearchOutput": SCHOLARLY,
    "Project": GRANTS,
    "Award": GRANTS,
    "Activity": CUSTOM,
}

# Change types a scope lets through after compaction (None keeps all).
DEFAULT_ALLOW_LISTS = {
    SCHOLARLY: ("DELETE",),
    GRANTS: ("CREATE", "UPDATE", "DELETE"),
    CUSTOM: ("DELETE",),
}

DEFAULT_LOCALE = "en_GB"
LOCALES = ("en_GB", "en_US")

# Research-output subtype -> export type (exact, case-sensitive).
RESEARCH_EXPORT_TYPES = {
    "Article": "Journal",
    "Conference article": "Journal",
    "Review article": "Journal",
    "Conference contribution": "Proceeding",
    "Book": "Book",
    "Chapter": "Chapter",
    "Editorial": "Editorial",
    "Patent": "Patent",
    "Comment/debate": "Other",
    "Commissioned report": "Other",
    "Foreword/postscript": "Other",
    "Letter": "Other",
    "Meeting Abstract": "Other",
    "Other contribution": "Other",
    "Paper": "Other",
    "Short survey": "Other",
}

# Activity subtypes with a template, and the slug used in table and file names.
ACTIVITY_EXPORT_TYPES = {
    "Service: Professional": "service_professional",
    "Service: University - other than Committees": "service_university",
    "Other: Professional Membership": "other_professional_membership",
    "Other: Consulting": "other_consulting",
}

# Contributor role (upper-cased) -> label for research outputs; anything else is Author.
RESEARCH_ROLE_LABELS = {"EDITOR": "Editor", "GUEST_EDITOR": "Editor"}
# Grant participant role (upper-cased) -> label; anything else is Author.
GRANT_ROLE_LABELS = {"PI": "PI", "COPI": "CoPI", "COINVESTIGATOR": "COINVESTIGATOR", "OTHER": "OTHER"}

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

PUBLICATION_STATUS_TEXT = "Completed/Published"

# Project keyword-group status -> award status; anything else is Completed.
AWARD_STATUS_MAP = {
    "Award Active": "Funded - In Progress",
    "Award Pending": "Funded - In Progress",
    "Funded - In Progress": "Funded - In Progress",
    "Withdrawn": "Withdrawn",
    "Award Suspended": "Withdrawn",
    "Terminated": "Terminated",
}
AWARD_STATUS_DEFAULT = "Completed"

# Grant type values folded into Research; others are kept.
GRANT_TYPE_MAP = {
    "Experimental Development/Translation Research": "Research",
    "Applied Research": "Research",
    "Basic Research": "Research",
    "Others": "Research",
}

PROJECT_STATUS_GROUP = "Project Status"
FUNDING_TYPE_GROUP = "Funding Type"


@dataclass(frozen=True)
class Tenant:
    """Settings of one target tenant."""

    locale: str = DEFAULT_LOCALE
    allow_lists: dict = field(default_factory=lambda: dict(DEFAULT_ALLOW_LISTS))
    review_text: str = "To be Reviewed - Ch"
    default_currency: str = "QAR"
    # Sponsor -> funding type recode; unmapped sponsors keep their value.
    funding_type_map: dict = field(default_factory=dict)
    abstract_uri: str = "/vocab/project/descriptions/layabstract"
    # Export types this tenant receives (research types and activity subtypes);
    # None delivers every type that has a template.
    export_types: tuple | None = None

    def delivers(self, export_type: str) -> bool:
        return self.export_types is None or export_type in self.export_types


DEFAULT_TENANT = Tenant()
