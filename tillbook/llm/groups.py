"""Group near-duplicates by the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate
from tillbook.operators.graphs import connected_components
from tillbook.storage.scratch import ScratchFolder


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` value in each node's connected component."""
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    labelled_nodes = scratch.store(
        labelled_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = scratch.store(
        aggregate(labelled_nodes, ["component"], leader=F.min("first"))
    )
    return labelled_nodes.join(component_ids, "component").drop("component")
