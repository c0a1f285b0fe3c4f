"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame

from balcao.functions.expressions import named
from balcao.operators.joins import lookup
from balcao.storage.scratch import checkpoint_eagerly


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``edges`` (columns ``a`` and ``b``) with its ``component``.

    The label is one of the component's nodes. Each iteration maps every node to the lowest-hash node among itself and
    its neighbours, then rebuilds the edges between the resulting groups. The hash is reseeded each time, so any graph
    shrinks by a constant factor: even a long chain needs only a logarithmic number of progressively cheaper iterations.
    """
    directed_edges = checkpoint_eagerly(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    mappings = []
    for seed in count():
        representative_expr = f"min(least({_node_priority_expr('node', seed)}, {_node_priority_expr('neighbour', seed)})).id"
        mapping = directed_edges.groupBy("node").agg(
            *named(component=representative_expr)
        )
        mappings.append(mapping)
        neighbour_mapping = mapping.selectExpr(
            "node AS neighbour", "component AS far_component"
        )
        directed_edges = checkpoint_eagerly(
            lookup(
                lookup(directed_edges, mapping, "node"), neighbour_mapping, "neighbour"
            )
            .filter("component != far_component")
            .selectExpr("component AS node", "far_component AS neighbour")
            .distinct()
        )
        if directed_edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _node_priority_expr(node: str, seed: int) -> str:
    return f"named_struct('draw', xxhash64({seed}, {node}), 'id', {node})"
