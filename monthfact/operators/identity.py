"""Linking payee identifiers that appear to belong to one person.

Two ids are linked when lines of each carry the same masked tax id and the same
trimmed, upper-cased non-empty name. Clusters are the connected components of
these links. Each key links its ids to the smallest of them, so keys held by one
id drop out at once and a key of n ids gives n - 1 links, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfact.operators.components import connected_components
from monthfact.sources.tables import ensure_checkpoint_dir

NIS = "nis_favorecido"


def identity_links(lines: DataFrame) -> DataFrame:
    """Distinct (id, key) edges: key = (masked tax id, trimmed upper-cased name), both present."""
    name = F.upper(F.trim("nome_favorecido"))
    return (
        lines.where(F.col(NIS).isNotNull() & F.col("cpf_favorecido").isNotNull() & (name != ""))
        .select(NIS, F.struct(F.col("cpf_favorecido"), name.alias("nome")).alias("_key"))
        .distinct()
    )


def identity_clusters(lines: DataFrame) -> DataFrame:
    """Ids in clusters of two or more: the cluster's smallest id (`grupo`) and its size (`tamanho`)."""
    ensure_checkpoint_dir(lines.sparkSession)
    edges = identity_links(lines).checkpoint()
    shared = edges.groupBy("_key").agg(F.min(NIS).alias("_first"), F.max(NIS).alias("_last")).where("_first < _last")
    links = edges.join(shared, "_key").select(NIS, "_first")
    clusters = connected_components(links, NIS, "_first").toDF(NIS, "grupo")
    sizes = clusters.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamanho"))
    return clusters.join(sizes, "grupo").select(NIS, "grupo", "tamanho")
