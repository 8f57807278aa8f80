"""Per-source token quotas and their minimum-cost allocation from shared pools.

A pool is keyed by the tuple of sources that can draw from it. State is per pool rather than per
document, so this runs on the driver.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pool = tuple[Source, ...]

_STEPS_PER_EPOCH = 8
_STEPS_PER_QUOTA = 100


def allocate_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, int], budget: int
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, capping targets at their limits and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    targets = dict.fromkeys(limits, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]), budget_left * active_weights[source] / weight_left
        )
        budget_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def route_tokens(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pool]]:
    """Allocate tokens from each pool to each source using minimum-cost maximum flow.

    A pool supplies up to ``max_epochs`` times its size, in steps of one eighth of an epoch, and each
    step costs more per token than the previous one. All other arcs have zero cost, so the shortest
    augmenting paths start at the cheapest unsaturated step. Filling the steps in order is therefore
    the successive shortest path algorithm, and is optimal for any such convex cost.

    When supply is short, competing sources all get about the same fraction of their quotas.
    """
    flows = _solve_min_cost_flow(pool_sizes, quotas, max_epochs)
    if any(flows[source].total() < quota for source, quota in quotas.items()):
        return _solve_min_cost_flow(
            pool_sizes, _compute_fair_quotas(pool_sizes, quotas, max_epochs), max_epochs
        )
    return flows


def _solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pool]]:
    network = _FlowNetwork()
    network.raise_quotas(quotas)
    for step in range(1, max_epochs * _STEPS_PER_EPOCH + 1):
        for pool, size in pool_sizes.items():
            network.offer(pool, size * step // _STEPS_PER_EPOCH)
    return {source: +network.drawn[source] for source in quotas}


def _compute_fair_quotas(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, int]:
    """Compute feasible quotas by progressive filling, raising all quotas together in 1% steps."""
    network = _FlowNetwork()
    for step in range(1, _STEPS_PER_QUOTA + 1):
        network.raise_quotas(
            {name: quotas[name] * step // _STEPS_PER_QUOTA for name in quotas}
        )
        for pool, size in pool_sizes.items():
            network.offer(pool, size * max_epochs)
    return {source: network.drawn[source].total() for source in quotas}


class _FlowNetwork:
    """Incremental flow state. A saturated source frees capacity by rerouting tokens to another."""

    def __init__(self):
        self.drawn: dict[Source, Counter[Pool]] = defaultdict(Counter)
        self._given: Counter[Pool] = Counter()
        self._wanted: dict[Source, int] = {}
        self._blocked: set[Source] = set()

    def raise_quotas(self, quotas: Mapping[Source, int]) -> None:
        """Raise each source's total token quota to the given value."""
        self._wanted = {
            name: quota - self.drawn[name].total() for name, quota in quotas.items()
        }
        self._blocked.clear()

    def offer(self, pool: Pool, capacity: int) -> None:
        """Augment the flow from ``pool`` up to ``capacity`` tokens in total, as quotas allow."""
        remaining = capacity - self._given[pool]
        while remaining and (path := self._path_to_open_quota(pool)):
            (_, _, final_recipient), transfers = path[0], path[:-1]
            bottleneck = min(
                remaining,
                self._wanted[final_recipient],
                *(
                    self.drawn[donor][shared_pool]
                    for donor, shared_pool, _ in transfers
                ),
            )
            for donor, shared_pool, _ in transfers:
                self.drawn[donor][shared_pool] -= bottleneck
            for _, shared_pool, recipient in path:
                self.drawn[recipient][shared_pool] += bottleneck
            self._wanted[final_recipient] -= bottleneck
            remaining -= bottleneck
        self._given[pool] = capacity - remaining

    def _path_to_open_quota(self, pool: Pool) -> list[tuple[Source, Pool, Source]]:
        """Find an augmenting path by BFS, as (donor, pool, recipient) edges back to ``pool``."""
        paths = {
            source: [(None, pool, source)]
            for source in pool
            if source not in self._blocked
        }
        queue = deque(paths)
        for source in queue:
            if self._wanted[source]:
                return paths[source]
        while queue:
            donor = queue.popleft()
            for shared_pool in (
                shared_pool
                for shared_pool, tokens in self.drawn[donor].items()
                if tokens
            ):
                for recipient in shared_pool:
                    if recipient not in paths and recipient not in self._blocked:
                        paths[recipient] = [
                            (donor, shared_pool, recipient),
                            *paths[donor],
                        ]
                        if self._wanted[recipient]:
                            return paths[recipient]
                        queue.append(recipient)
        # Prune the visited sources, since no later augmenting path can pass through them.
        self._blocked.update(paths)
        return []
