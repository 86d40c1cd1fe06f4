"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.draws import DEFAULT_SEED, random_fraction
from gleanery.operators.relational import join_null_safe
from gleanery.session import (
    broadcast_if_small,
    materialize_parquet,
    materialize_with_cleanup,
)

# Weights are scaled to integers that sum to roughly this value. Integer sums do not depend on row order.
WEIGHT_SCALE = 2**50
# Fractions of vertices allowed to move per sweep. The next one is tried when simultaneous moves conflict.
MOVE_FRACTIONS = (1.0, 0.5, 0.1, 0.01)
# Sweeps and levels stop when the total potential modularity gain of the remaining moves falls below this.
TOLERANCE = 0.003

# One local-move sweep. ``fit`` is a vertex's edge weight to a community minus the weight expected by chance.
_MOVES_SQL = """
    WITH offers AS (
        SELECT vertex, degree, community, volume, may_move,
               sum(if(target = community, link, 0)) - :penalty * degree * (volume - degree) AS fit,
               max(struct(link - :penalty * degree * target_volume AS fit,
                          (target_volume, xxhash64(target) AS lot) AS heft, target))
                   FILTER (WHERE target != community) AS best
        FROM {links}
        GROUP BY ALL
    )
    SELECT vertex, degree, bigint(fit) AS fit_before, bigint(greatest(best.fit - fit, 0)) AS promise,
           -- A vertex that is alone joins only a heavier community, or two of them would trade places.
           -- Ties go by a hash: by id, the vertices of a chain would all just move up by one.
           if(may_move AND best.fit > fit AND (volume > degree OR best.heft > (volume, xxhash64(community))),
              best.target, community) AS community
    FROM offers"""


@dataclass(frozen=True)
class _Graph:
    """A graph's arcs in both directions, with summary statistics. A self-loop holds a vertex's internal weight."""

    arcs: DataFrame
    degrees: DataFrame
    penalty: float
    vertex_count: int
    modularity: int

    @classmethod
    def measure(cls, arcs: DataFrame, resolution: float) -> _Graph:
        penalty = resolution / (2 * WEIGHT_SCALE)
        agg_exprs = ["sum(weight) AS degree", "sum(if(src = dst, weight, 0)) AS inside"]
        degrees = materialize_parquet(
            arcs.groupBy(F.expr("src AS vertex")).agg(*map(F.expr, agg_exprs))
        )
        totals = degrees.selectExpr(
            "count(*)", f"sum(inside - bigint({penalty!r}D * degree * degree))"
        )
        return cls(
            arcs,
            degrees.select("vertex", "degree"),
            penalty,
            *[n or 0 for n in totals.first()],
        )

    def singletons(self) -> DataFrame:
        return self.degrees.selectExpr("*", "vertex AS community", "degree AS volume")

    def links(self, state: DataFrame, alone: bool) -> DataFrame:
        """Join each vertex's ``state`` to its ``link`` weight to every candidate ``target`` community.

        Set ``alone`` when every community is a singleton. Each arc is then a separate link, so the weights need no
        aggregation, and other communities are filtered down to the best-scoring candidates for each vertex.
        """
        maybe_broadcast = partial(broadcast_if_small, rows=self.vertex_count)
        targets = state.selectExpr(
            "vertex AS dst", "community AS target", "volume AS target_volume"
        )
        arcs = self.arcs.join(maybe_broadcast(targets), "dst").selectExpr(
            "src AS vertex",
            "target",
            "target_volume",
            "if(src = dst, 0, weight) AS link",
        )
        if not alone:
            link_weights = arcs.groupBy("vertex", "target", "target_volume").agg(
                F.expr("sum(link) AS link")
            )
            return link_weights.join(maybe_broadcast(state), "vertex")
        score_expr = f"link - {self.penalty!r}D * degree * target_volume"
        max_score = F.expr(f"max(if(target != community, {score_expr}, NULL)) AS top")
        best_scores = (
            arcs.join(maybe_broadcast(state), "vertex")
            .groupBy(*state.columns)
            .agg(max_score)
        )
        return arcs.join(maybe_broadcast(best_scores), "vertex").filter(
            f"target = community OR {score_expr} = top"
        )

    def sweep(
        self, state: DataFrame, move_fraction: float, seed: int, alone: bool = False
    ) -> tuple[DataFrame, float, float]:
        """Move a random ``move_fraction`` of the vertices in ``(vertex, degree, community, volume)`` simultaneously.

        Returns the new labels, the modularity gain of the input labels over singleton communities, and the total
        potential gain of all possible moves, each evaluated in isolation.
        """
        may_move = (
            random_fraction(seed, "move", "vertex", "community", "volume")
            < move_fraction
        )
        links = self.links(state.withColumn("may_move", may_move), alone)
        new_labels = materialize_parquet(
            state.sparkSession.sql(_MOVES_SQL, {"penalty": self.penalty}, links=links)
        )
        score, potential_gain = (
            n or 0
            for n in new_labels.selectExpr("sum(fit_before)", "sum(promise)").first()
        )
        return new_labels, score / (2 * WEIGHT_SCALE), potential_gain / WEIGHT_SCALE


def louvain_communities(
    edges: DataFrame, resolution: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(vertex, community)`` for undirected edges ``(src, dst, weight)``, each listed once.

    At each level, vertices move to the neighbouring community with the largest modularity gain, in sweeps
    implemented as joins and aggregations. If modularity improves, each community is contracted into a vertex
    of the next level, however small the graph has become. Finally, the original vertices are swept again to
    refine the result (Rotta and Noack, 2011).

    Each community is identified by its minimum vertex ID, and the result does not depend on row order.
    ``edges`` is read several times, so it should be materialized.
    """

    def compute_labels() -> DataFrame:
        graph = _Graph.measure(_to_integer_arcs(edges), resolution)
        return _refine_communities(
            graph,
            materialize_with_cleanup(
                edges.sparkSession, lambda: _coarsen_graph(graph, resolution, seed)
            ),
            seed,
        )

    labels = materialize_with_cleanup(edges.sparkSession, compute_labels)
    community_ids = labels.groupBy("community").agg(F.expr("min(vertex) AS least"))
    return join_null_safe(labels, community_ids, ["community"]).selectExpr(
        "vertex", "least AS community"
    )


def _coarsen_graph(graph: _Graph, resolution: float, seed: int) -> DataFrame:
    """Coarsen until the gain is negligible, and return ``(vertex, degree, community)`` for the original vertices."""
    membership = graph.singletons().drop("volume")
    move_fractions = deque(MOVE_FRACTIONS)
    while move_fractions:
        new_labels, potential_gain = _run_local_moves(
            graph, move_fractions.popleft(), seed
        )
        labels = broadcast_if_small(new_labels, graph.vertex_count)
        grouped_arcs = _relabel(
            _relabel(graph.arcs, "src", labels), "dst", labels
        ).groupBy("src", "dst")
        contracted = _Graph.measure(
            materialize_parquet(grouped_arcs.agg(F.expr("sum(weight) AS weight"))),
            resolution,
        )
        if contracted.modularity > graph.modularity:
            membership = _relabel(membership, "community", labels)
            graph = contracted
            move_fractions = deque(MOVE_FRACTIONS)
        if potential_gain < TOLERANCE:
            break
    return membership


def _run_local_moves(
    graph: _Graph, move_fraction: float, seed: int
) -> tuple[DataFrame, float]:
    """Run one level's local-move phase, and return its labels and the potential gain of its first sweep.

    A level only needs to shrink the graph, since refinement later corrects misassigned vertices. It therefore stops
    once the gain so far reaches the remaining potential gain, or once a sweep's gain is negligible.
    """
    labels, total_gain, initial_potential_gain = graph.sweep(
        graph.singletons(), move_fraction, seed, alone=True
    )
    potential_gain = initial_potential_gain
    last_gain = TOLERANCE
    while potential_gain > max(total_gain, TOLERANCE) and last_gain >= TOLERANCE:
        labels, new_total_gain, potential_gain = graph.sweep(
            _with_community_volumes(labels), move_fraction, seed
        )
        total_gain, last_gain = new_total_gain, new_total_gain - total_gain
    return labels, initial_potential_gain


def _refine_communities(graph: _Graph, labels: DataFrame, seed: int) -> DataFrame:
    """Sweep while modularity improves. Each sweep also scores its input labels, so the result never regresses."""
    best_labels = labels
    best_gain = None
    move_fractions = deque(MOVE_FRACTIONS)
    while move_fractions:
        new_labels, gain, potential_gain = graph.sweep(
            _with_community_volumes(labels), move_fractions[0], seed
        )
        if labels is best_labels or gain > best_gain:
            best_labels = labels
            best_gain = gain
            labels = new_labels
            if potential_gain < TOLERANCE:
                break
        else:
            labels = best_labels
            move_fractions.popleft()
    return best_labels


def _to_integer_arcs(edges: DataFrame) -> DataFrame:
    total_weight = edges.selectExpr("sum(cast(weight as decimal(38,12)))").first()[0]
    scale_factor = WEIGHT_SCALE / float(total_weight or 1)
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)",
        f"greatest(bigint(weight * {scale_factor!r}D), 1) AS weight",
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.selectExpr(f"vertex AS {column}", "community AS _label"), column
    )
    return joined.drop(column).withColumnRenamed("_label", column)


def _with_community_volumes(labels: DataFrame) -> DataFrame:
    volumes = labels.groupBy("community").agg(F.expr("sum(degree) AS volume"))
    return join_null_safe(
        labels.select("vertex", "degree", "community"), volumes, ["community"]
    )
