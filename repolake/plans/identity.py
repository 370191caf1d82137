"""Repository identity across runs: ids and names that refer to the same project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolake.operators.components import connected_components
from repolake.sources.tables import read_repo_snapshots


def repo_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids linked through shared full names (case-insensitive), however long the chain.

    Each name links all its ids to the least of them (a star, never all pairs), and
    components of that id graph are found by :func:`connected_components`. Returns
    per id its component (least id), and the distinct ids and names in it.
    """
    s = read_repo_snapshots(spark, data_dir)
    links = s.select("id", F.lower("full_name").alias("name")).distinct()
    named = links.where(F.col("name").isNotNull())
    hub = named.groupBy("name").agg(F.min("id").alias("hub"))
    edges = (named.join(hub, "name").select(F.col("id").alias("u"), F.col("hub").alias("v"))
                  .unionByName(links.select(F.col("id").alias("u"), F.col("id").alias("v"))))
    comp = connected_components(edges).select(F.col("node").alias("id"), "component")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ids_in_component"))
    names = (named.join(comp, "id").groupBy("component")
                  .agg(F.countDistinct("name").alias("names_in_component")))
    return (comp.join(sizes, "component").join(names, "component", "left")
                .select("id", F.col("component").alias("component_id"), "ids_in_component",
                        F.coalesce("names_in_component", F.lit(0)).cast("bigint")
                         .alias("names_in_component")))


# DuckDB reference SQL: components by iterating min-label propagation to a fixpoint
# (a recursive CTE over the id-name links), used as the exact check.
REPO_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT id, lower(full_name) AS name FROM repo_snapshots WHERE full_name IS NOT NULL
),
id_id AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b USING (name)
    UNION SELECT DISTINCT id, id FROM repo_snapshots
),
reach(src, dst) AS (
    SELECT src, dst FROM id_id
    UNION
    SELECT r.src, e.dst FROM reach r JOIN id_id e ON r.dst = e.src
),
comp AS (SELECT src AS id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT c.id, c.component_id,
       (SELECT count(*) FROM comp c2 WHERE c2.component_id = c.component_id) AS ids_in_component,
       (SELECT count(DISTINCT l.name) FROM links l JOIN comp c3 ON l.id = c3.id
         WHERE c3.component_id = c.component_id) AS names_in_component
FROM comp c"""
