"""Compute per-source token targets and decide which documents' tokens count toward each source.

Operates on aggregates: one total per source and one per *pattern*, the set of sources that a document belongs to.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pattern = tuple[Source, ...]

# Number of times the cost of a pattern's tokens increases per epoch.
STEPS_PER_EPOCH = 8


def allocate_capped_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess to the others."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(limits, 0.0)
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        target = min(
            remaining_total * positive_weights[source] / remaining_weight,
            limits[source],
        )
        targets[source] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_token_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[Pattern, Source], int]:
    """Compute the min-cost max-flow of tokens from patterns to the quotas of their sources.

    Each pattern supplies up to ``max_epochs`` times its size, in steps of increasing cost. The cost is convex, so
    repetition is spread as evenly as source membership allows. Only these steps have a cost, so the successive
    shortest path algorithm reduces to adding each step's capacity in order and augmenting along any available path.
    """
    network = _ResidualNetwork(quotas)
    allocated = Counter()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH
            while allocated[pattern] < capacity and (
                pushed := network.augment(pattern, capacity - allocated[pattern])
            ):
                allocated[pattern] += pushed
    return {
        (pattern, source): tokens
        for source, flows in network.flows.items()
        for pattern, tokens in flows.items()
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
        self._unmet = Counter(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, origin: Pattern, available: int) -> int:
        """Push tokens along one shortest path to an unmet quota. Return the amount pushed, or 0 if no path exists."""
        # BFS predecessors: the pattern that reached each source, and the source (if any) its tokens are rerouted from.
        predecessors = {
            source: (origin, ()) for source in origin if source not in self._dead_ends
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if self._unmet[source] > 0:
                return self._send(predecessors, source, available)
            for pattern in self.flows[source]:
                unvisited = [
                    other
                    for other in pattern
                    if other not in predecessors and other not in self._dead_ends
                ]
                predecessors.update(dict.fromkeys(unvisited, (pattern, (source,))))
                queue.extend(unvisited)
        self._dead_ends.update(predecessors)
        return 0

    def _send(
        self, predecessors: Mapping[Source, tuple], path_end: Source, available: int
    ) -> int:
        edge_updates, sources = [], (path_end,)
        while sources:
            pattern, previous_sources = predecessors[sources[0]]
            edge_updates += [
                (sources[0], pattern, 1),
                *((source, pattern, -1) for source in previous_sources),
            ]
            sources = previous_sources
        reverse_capacities = (
            self.flows[source][pattern]
            for source, pattern, sign in edge_updates
            if sign < 0
        )
        tokens = min(available, self._unmet[path_end], *reverse_capacities)
        for source, pattern, sign in edge_updates:
            self.flows[source][pattern] += sign * tokens
            if not self.flows[source][pattern]:
                del self.flows[source][pattern]
        self._unmet[path_end] -= tokens
        return tokens
