"""Max-flow/min-cut solver for binary labelling of a page's blocks."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Compute a minimum s-t cut and return whether each node is on the source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. `edges` are undirected (node, node, capacity) tuples. Ties are
    broken in favour of the cut with the fewest source-side nodes.

    Flow is pushed along shortest augmenting paths from one node at a time. If a node has excess but
    no path to the sink, all nodes reachable from it are fixed on the source side and not searched again.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            queue = deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in predecessors:
                    on_source_side[node] = True
                break

            path, node = [], queue[0]
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start], -excess[queue[0]], *[residual[a][b] for a, b in path]
            )
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[start] -= flow
            excess[queue[0]] += flow
    return on_source_side
