"""Fleet identities: vehicle codes and plates linked through shared use.

Nodes are vehicle codes and plates; every (vehicle, plate) pair seen in a
clean ping is an edge (one row per distinct pair, far fewer than the pings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.operators.components import connected_components


def identity_edges(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("codigo_veiculo").isNotNull() & F.col("placa_veiculo").isNotNull())
            .select(F.col("codigo_veiculo").alias("v"), F.col("placa_veiculo").alias("p")).distinct())


def vehicle_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest vehicle code) per vehicle code: columns ``v``, ``grupo``."""
    nodes = connected_components(edges.select(F.concat(F.lit("v"), "v").alias("a"), F.concat(F.lit("p"), "p").alias("b")))
    vehicles = nodes.where(F.col("node").startswith("v")).select(F.expr("substring(node, 2)").alias("v"), "component")
    smallest = vehicles.groupBy("component").agg(F.min("v").alias("grupo"))
    return vehicles.join(smallest, "component").select("v", "grupo")


def fleet_identity_groups(clean: DataFrame) -> DataFrame:
    """Per vehicle code: its group (smallest vehicle code of the component), the
    number of vehicle codes in the component, and the component's plates in
    code-point order."""
    edges = identity_edges(clean).checkpoint()
    groups = vehicle_components(edges)
    sizes = groups.groupBy("grupo").agg(F.count(F.lit(1)).alias("veiculos_no_grupo"))
    plates = (edges.join(groups, "v").select("grupo", "p").distinct()
              .groupBy("grupo").agg(F.sort_array(F.collect_list("p")).alias("placas")))
    return (groups.join(sizes, "grupo").join(plates, "grupo", "left")
            .select(F.col("v").alias("codigo_veiculo"), "grupo", "veiculos_no_grupo",
                    F.coalesce("placas", F.array().cast("array<string>")).alias("placas")))
