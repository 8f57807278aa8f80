"""Graph algorithms as iterative joins over edge lists with columns ``source`` and ``target``.

Nodes and edges stay distributed. Each iteration is checkpointed, which truncates lineage and lets
a job resume from the last iteration after losing an executor.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint, materialize

_WALK_STEPS_PER_PASS = 6

# Pack a path's length and leg count into one integer so that ``min`` orders by both.
_LEG_BITS = 24


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``out_weight`` and ``score``.

    The random walk follows an edge with probability ``damping`` and otherwise teleports to a
    random node; it always teleports from a dangling node. Iteration stops when the total absolute
    change in scores is below ``tolerance``.
    """
    edges = checkpoint(edges)
    endpoints_sql = "inline(array(struct(source AS node, weight), struct(target AS node, 0L AS weight)))"
    nodes = (
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    # Add a zero-weight self-loop to every node so that it stays in the result of each step.
    transitions = checkpoint(
        edges.join(nodes, F.col("source") == F.col("node"))
        .selectExpr("node", "target", f"{damping}D * weight / out_weight AS share")
        .unionByName(nodes.selectExpr("node", "node AS target", "0D AS share"))
    )
    scores = checkpoint(nodes.selectExpr("*", "1D AS score", "0D AS previous"))
    while True:
        num_nodes, total_score, propagated_score, delta = scores.selectExpr(
            "count(*)",
            "sum(score)",
            f"sum(if(out_weight > 0, {damping}D * score, 0))",
            "sum(abs(score - previous))",
        ).first()
        scores = scores.select(
            "node", "out_weight", (F.col("score") / total_score).alias("score")
        )
        if num_nodes == 0 or delta < tolerance:
            return scores
        score_expr = (
            F.sum(F.col("score") * F.col("share"))
            + (1 - propagated_score / total_score) / num_nodes
        )
        next_scores = scores
        for _ in range(_WALK_STEPS_PER_PASS):
            # Each step outputs scores partitioned by node, so this join needs no further exchange.
            contribs = transitions.join(next_scores.hint("shuffle_hash"), "node")
            next_scores = contribs.groupBy(F.col("target").alias("node")).agg(
                score_expr.alias("score")
            )
        scores = checkpoint(
            scores.withColumnRenamed("score", "previous").join(next_scores, "node")
        )


def find_pointer_components(pointers: DataFrame) -> DataFrame:
    """Label the connected components of a graph where every node has exactly one outgoing edge.

    Following pointers always ends in a cycle, one per component. Each pointer-jumping iteration
    doubles the distance covered and tracks the smallest node visited, so after log2(nodes)
    iterations every node points into its cycle, whose smallest node is the ``component`` label.
    """
    jumps = checkpoint(pointers.selectExpr("source", "target", "source AS smallest"))

    def join_successors() -> DataFrame:
        successors = jumps.selectExpr(
            "source AS target", "target AS beyond", "smallest AS component"
        )
        return jumps.join(successors, "target")

    for _ in range(math.ceil(math.log2(max(jumps.count(), 1)))):
        jump_exprs = [
            "source",
            "beyond AS target",
            "least(smallest, component) AS smallest",
        ]
        jumps = checkpoint(join_successors().selectExpr(*jump_exprs))
    return join_successors().select("source", "component")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by ``length``, breaking ties by fewest ``legs``.

    Edge lengths must be positive integers. Each iteration extends only the paths improved by the
    previous one, stopping when no path improves.
    """
    cost_sql = f"shiftleft(CAST(length AS BIGINT), {_LEG_BITS}) + 1 AS cost"
    paths = checkpoint(
        edges.selectExpr("source", "target", cost_sql, "true AS improved")
    )
    legs = materialize(
        paths.selectExpr("source AS target", "target AS beyond", "cost AS leg_cost")
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while not (frontier := paths.filter("improved")).isEmpty():
        # The join fans out a small frontier, so repartition it across all cores first.
        extended_paths = (
            frontier.repartition(parallelism, "source")
            .join(legs, "target")
            .filter("source <> beyond")
            .selectExpr(
                "source", "beyond AS target", "cost + leg_cost AS cost", "true AS new"
            )
        )
        paths = checkpoint(
            extended_paths.unionByName(
                paths.selectExpr("source", "target", "cost", "false AS new")
            )
            .groupBy("source", "target")
            .agg(
                F.min("cost").alias("cost"),
                F.expr(
                    "min(cost) IS DISTINCT FROM min(if(new, NULL, cost)) AS improved"
                ),
            )
        )
    return paths.selectExpr(
        "source",
        "target",
        f"shiftright(cost, {_LEG_BITS}) AS length",
        f"CAST(cost % {2**_LEG_BITS} AS INT) AS legs",
    )
