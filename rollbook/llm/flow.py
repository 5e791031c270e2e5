"""Data mixture planning: compute each source's quota and allocate document pools to fill it.

A *pool* is the set of documents that belong to exactly the same sources. The plan has one value per
pool and source, so its size depends on the source configuration rather than the corpus size.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pool = tuple[Source, ...]


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), total * active_weights[source] / remaining_weight
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def min_cost_max_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pool, Counter]:
    """Compute a min-cost max-flow from the pools to the quotas of their sources.

    Each pool has one edge per pass, with capacity equal to the pool size, and each pass costs more
    than the previous one. All other edges have zero cost, so any augmenting path that starts on the
    earliest pass with residual capacity is cheapest. Successive shortest paths therefore saturate
    the passes in order, which is optimal for any convex repetition cost.
    """
    flow = {pool: Counter() for pool in pool_sizes}
    pools_by_source = defaultdict(list)
    for pool in pool_sizes:
        for source in pool:
            pools_by_source[source].append(pool)
    residual, demand = Counter(), dict(quotas)
    for _ in range(max_passes):
        residual.update(pool_sizes)
        for source in demand:
            while demand[source] and (
                path := _find_augmenting_path(source, pools_by_source, flow, residual)
            ):
                forward_edges, backward_edges = path
                origin = forward_edges[0][0]
                bottleneck = min(
                    demand[source],
                    residual[origin],
                    *(flow[p][s] for p, s in backward_edges),
                )
                for pool, receiver in forward_edges:
                    flow[pool][receiver] += bottleneck
                for pool, donor in backward_edges:
                    flow[pool][donor] -= bottleneck
                demand[source] -= bottleneck
                residual[origin] -= bottleneck
    return {pool: +allocation for pool, allocation in flow.items()}


def _find_augmenting_path(
    target: Source,
    pools_by_source: Mapping[Source, list[Pool]],
    flow: dict[Pool, Counter],
    residual: Counter,
) -> tuple[list[tuple[Pool, Source]], list[tuple[Pool, Source]]] | None:
    """Return the forward and backward edges of a shortest augmenting path to ``target``, or None.

    The path starts at a pool with residual capacity. A source can draw from a saturated pool if
    the same amount of another source's flow is rerouted to a different pool.
    """
    parents, queue = {target: None}, deque([target])
    while queue:
        source = queue.popleft()
        if origin := next(
            (pool for pool in pools_by_source[source] if residual[pool]), None
        ):
            forward_edges = [(origin, source)]
            backward_edges = []
            while edge := parents[source]:
                backward_edges.append((edge[0], source))
                forward_edges.append(edge)
                source = edge[1]
            return forward_edges, backward_edges
        for pool in pools_by_source[source]:
            for neighbor, amount in flow[pool].items():
                if amount and neighbor not in parents:
                    parents[neighbor] = (pool, source)
                    queue.append(neighbor)
    return None
