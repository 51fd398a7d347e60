"""A Burkhard-Keller tree over 64-bit values under Hamming distance, stored in two arrays."""

from dataclasses import dataclass

import numpy as np

from driftload.llm.batches import expand_ranges

# Large enough that a distance plus or minus any radius never overlaps another parent's edge keys.
_STRIDE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """An array-backed BK-tree whose ``nodes`` hold the values in level order.

    ``edges[i]`` points to ``nodes[i + 1]`` and is encoded as ``parent_index * _STRIDE + distance_to_parent``.
    Edges are therefore sorted, and a parent's edges within a given radius are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build the tree level by level, equivalent to inserting the distinct ``values`` one at a time."""
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _STRIDE + hamming_distance(pending, nodes[parents])
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within Hamming distance ``radius``, as parallel arrays.

        By the triangle inequality, a query at distance d from a node can only match in subtrees whose
        edge distance is between d - radius and d + radius. All other subtrees are pruned.
        """
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        node_indices = np.zeros(len(queries), np.int64)
        while len(queries) and len(self.nodes):
            distances = hamming_distance(queries, self.nodes[node_indices])
            matched_queries.append(queries[distances <= radius])
            matched_nodes.append(self.nodes[node_indices[distances <= radius]])
            edge_keys = node_indices * _STRIDE + distances
            query_indices, edge_indices = expand_ranges(
                self.edges.searchsorted(edge_keys - radius),
                self.edges.searchsorted(edge_keys + radius, "right"),
            )
            queries = queries[query_indices]
            node_indices = edge_indices + 1
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
