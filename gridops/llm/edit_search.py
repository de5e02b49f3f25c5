"""Minimum-cost path search over a sequence of stages, using depth-first branch and bound.

Each stage defines moves between a small number of states, each with a cost and a label. Cost ties are broken by
the lexicographic order of the concatenated labels. Labels that leave the same state in the same stage must be
prefix-free, so that consecutive stages can be replaced by a single stage holding their optimal paths.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

# Search time can be quadratic in the number of stages, so longer sequences are merged in chunks of this size.
STAGES_PER_SEARCH = 128


class Move(NamedTuple):
    cost: int
    label: str
    source: int
    target: int


Stage = tuple[Move, ...]
# (number of completed stages, current state)
_Node = tuple[int, int]


class _Branch(NamedTuple):
    least_total: int
    label: str
    cost: int
    node: _Node


def find_min_cost_path(
    stages: Sequence[Stage], source: int, target: int
) -> Move | None:
    """Return the optimal path from `source` to `target` through all `stages` as one move, or None if there is none."""
    return _branch_and_bound(_reduce_stages(stages), source, target)


def merge_stages(stages: Sequence[Stage]) -> Stage:
    """Merge `stages` into one stage holding the optimal path between each pair of states, sorted by label."""
    stages = _reduce_stages(stages)
    sources = {move.source for move in stages[0]}
    targets = {move.target for move in stages[-1]}
    paths = (
        _branch_and_bound(stages, source, target)
        for source in sorted(sources)
        for target in sorted(targets)
    )
    return tuple(sorted(filter(None, paths), key=attrgetter("label")))


def _reduce_stages(stages: Sequence[Stage]) -> Sequence[Stage]:
    while len(stages) > STAGES_PER_SEARCH:
        stages = [
            merge_stages(stages[i : i + STAGES_PER_SEARCH])
            for i in range(0, len(stages), STAGES_PER_SEARCH)
        ]
    return stages


def _branch_and_bound(stages: Sequence[Stage], source: int, target: int) -> Move | None:
    """Run two depth-first passes: in lower-bound order to find the minimum cost, then in label order to break ties.

    A partial path is pruned if its cost plus the lower bound on the remainder exceeds the incumbent's cost, or if
    its node was already reached at the same or a lower cost.
    """
    goal, incumbent, prune_thresholds = (len(stages), target), (math.inf, ""), {}
    branches = _bounded_branches(stages, goal)
    for sort_key in (attrgetter("least_total", "label"), attrgetter("label")):
        for node_branches in branches.values():
            node_branches.sort(key=sort_key, reverse=True)
        stack = [(0, _Branch(0, "", 0, (0, source)))]
        labels = []
        while stack:
            path_cost, (lower_bound, label, move_cost, node) = stack.pop()
            if path_cost + lower_bound > incumbent[0] or (
                cost := path_cost + move_cost
            ) >= prune_thresholds.get(node, math.inf):
                continue
            prune_thresholds[node], labels[node[0] :] = cost, [label]
            if node == goal:
                incumbent = min(incumbent, (cost, "".join(labels)))
            stack += [(cost, branch) for branch in branches.get(node, ())]
        # Let the second pass revisit each node once at its minimum cost.
        prune_thresholds = {node: cost + 1 for node, cost in prune_thresholds.items()}
    return Move(*incumbent, source, target) if incumbent[0] < math.inf else None


def _bounded_branches(
    stages: Sequence[Stage], goal: _Node
) -> dict[_Node, list[_Branch]]:
    """Return each node's outgoing branches with a lower bound on their cost to `goal`.

    The bound is the move's own cost, plus the next node's cheapest move, plus the cheapest move of each later stage.
    """
    branches = defaultdict(list)
    lower_bounds = {goal: 0}
    min_remaining_cost = 0
    for depth, stage in reversed(list(enumerate(stages))):
        for cost, label, source, target in stage:
            node = (depth, source)
            next_node = (depth + 1, target)
            if next_node in lower_bounds:
                branches[node].append(
                    _Branch(cost + lower_bounds[next_node], label, cost, next_node)
                )
                lower_bounds[node] = min(
                    lower_bounds.get(node, math.inf), cost + min_remaining_cost
                )
        min_remaining_cost += min(stage).cost
    return branches
