"""Grant pairing: projects and awards linked through award clusters.

A grant is a (project, award) pair; either side may be absent.  Links are
read from the projects' cluster lists, so pairing is a handful of joins on
cluster and award keys instead of one lookup per changed record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_linked_award(clusters: str | Column = "awardClusters") -> Column:
    """Award uuid of item 0 of the first cluster, in list order, with any awards."""
    c = F.col(clusters) if isinstance(clusters, str) else clusters
    nonempty = F.filter(c, lambda x: F.coalesce(F.size(x.getField("containedAwards")) > 0, F.lit(False)))
    return F.get(F.get(nonempty, 0).getField("containedAwards"), 0).getField("uuid")


def link_project_to_award(projects: DataFrame) -> DataFrame:
    """``project_uuid, award_uuid`` for every project (null when it lists no award)."""
    return projects.select(F.col("uuid").alias("project_uuid"),
                           first_linked_award().alias("award_uuid"))


def cluster_owner(projects: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """``cluster_uuid, project_uuid``: the project holding a cluster, lowest systemId first.

    With ``clusters`` (a ``cluster_uuid`` column) only those clusters are resolved.
    """
    ex = projects.select("uuid", "systemId", F.explode("awardClusters").alias("c")).select(
        "uuid", "systemId", F.col("c").getField("uuid").alias("cluster_uuid")).where(
        F.col("cluster_uuid").isNotNull())
    if clusters is not None:
        ex = ex.join(clusters.select("cluster_uuid"), "cluster_uuid", "left_semi")
    return ex.groupBy("cluster_uuid").agg(F.min_by("uuid", "systemId").alias("project_uuid"))


def link_award_to_project(awards: DataFrame, projects: DataFrame, only_own_clusters: bool = False) -> DataFrame:
    """``award_uuid, project_uuid`` for every award (null without a cluster or holder).

    With ``only_own_clusters`` the cluster owners are resolved for these
    awards' clusters only, which keeps a small award batch from aggregating
    every project's clusters.
    """
    a = awards.select(F.col("uuid").alias("award_uuid"),
                      F.col("cluster").getField("uuid").alias("cluster_uuid"))
    owners = cluster_owner(projects, a if only_own_clusters else None)
    return a.join(owners, "cluster_uuid", "left").select("award_uuid", "project_uuid")


def project_awards(projects: DataFrame, awards: DataFrame) -> DataFrame:
    """``project_uuid, award_uuid`` for every award a project's clusters list that exists."""
    ex = (projects.select(F.col("uuid").alias("project_uuid"), F.explode("awardClusters").alias("c"))
          .select("project_uuid", F.explode(F.col("c").getField("containedAwards")).alias("a"))
          .select("project_uuid", F.col("a").getField("uuid").alias("award_uuid")))
    return ex.join(awards.select(F.col("uuid").alias("award_uuid")), "award_uuid", "left_semi").distinct()


def pair_grants(changed: DataFrame, projects: DataFrame, awards: DataFrame, by: tuple = ()) -> DataFrame:
    """Pair each changed project or award with its counterpart.

    ``changed`` holds ``uuid, changeType, familySystemName`` of non-deleted
    last events.  A project pairs with every existing award of its clusters
    (or none); an award pairs with its cluster's project (or none).  When both
    sides changed, the project's change type wins.  With ``by`` (columns of
    ``changed``, such as the run's date) each run's changes are paired apart.
    """
    cp = changed.where(F.col("familySystemName") == "Project").join(
        projects.select("uuid"), "uuid", "left_semi")
    ca = changed.where(F.col("familySystemName") == "Award").join(
        awards.select("uuid"), "uuid", "left_semi")
    links = project_awards(projects.join(cp.select("uuid"), "uuid", "left_semi"), awards)
    p_rows = (cp.select(*by, F.col("uuid").alias("project_uuid"), "changeType")
                .join(links, "project_uuid", "left")
                .select(*by, "project_uuid", "award_uuid", "changeType",
                        F.lit("Project").alias("trigger_family"), F.lit(0).alias("_rank")))
    a_links = link_award_to_project(awards.join(ca.select("uuid"), "uuid", "left_semi"), projects,
                                    only_own_clusters=True)
    a_rows = (ca.select(*by, F.col("uuid").alias("award_uuid"), "changeType")
                .join(a_links, "award_uuid", "left")
                .select(*by, "project_uuid", "award_uuid", "changeType",
                        F.lit("Award").alias("trigger_family"), F.lit(1).alias("_rank")))
    both = p_rows.unionByName(a_rows)
    win = F.min_by(F.struct("changeType", "trigger_family"), "_rank")
    return both.groupBy(*by, "project_uuid", "award_uuid").agg(win.alias("_w")).select(
        *by, "project_uuid", "award_uuid", F.col("_w.changeType").alias("changeType"),
        F.col("_w.trigger_family").alias("trigger_family"))


def grant_records(pairs: DataFrame, projects: DataFrame, awards: DataFrame) -> DataFrame:
    """Pairs with both nested records attached as ``project`` and ``award`` structs."""
    p = projects.select(F.col("uuid").alias("project_uuid"), F.struct(*projects.columns).alias("project"))
    a = awards.select(F.col("uuid").alias("award_uuid"), F.struct(*awards.columns).alias("award"))
    return pairs.join(p, "project_uuid", "left").join(a, "award_uuid", "left")


def grant_participant_list(with_records: DataFrame, by: tuple = ()) -> DataFrame:
    """``grant_uuid, award_uuid, changeType, people``: project participants, else award holders."""
    proj_list = F.col("project").getField("participants")
    return with_records.select(
        *by, F.coalesce("project_uuid", "award_uuid").alias("grant_uuid"), "award_uuid", "changeType",
        F.coalesce(proj_list, F.col("award").getField("awardHolders")).alias("people"))
