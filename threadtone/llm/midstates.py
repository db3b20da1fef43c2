"""Merkle trees that cache the SHA-256 midstates of their parent nodes.

A parent is the hash of its children's concatenated hex digests. The hash state is saved before each
child is added. To replace a child, hashing resumes from its saved state with the new digest and the
right siblings, so the left siblings are never rehashed. A hex digest fills exactly one SHA-256
block, so each skipped sibling saves one call to the compression function.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256
from typing import Any, NamedTuple


class Slot(NamedTuple):
    """One step of a proof path: a child's left and right siblings, and the midstate before it."""

    left: bytes
    right: bytes
    state: Any

    @classmethod
    def between(cls, left: bytes, right: bytes) -> "Slot":
        """Rebuild a slot from its siblings, since hash states cannot be serialized across tasks."""
        return cls(left, right, sha256(left))


class MidstateTree:
    """A Merkle tree with ``levels`` parent levels above a sequence of nodes.

    The last group of each level gets a parent even if it has fewer than ``fanout`` nodes.
    """

    def __init__(self, nodes: Sequence[bytes], fanout: int, levels: int) -> None:
        self._fanout = fanout
        self._slots = []
        for _ in range(levels):
            parents = [
                _hash_parent_node(nodes[i : i + fanout])
                for i in range(0, len(nodes), fanout)
            ]
            self._slots.append([slot for _, slots in parents for slot in slots])
            nodes = [digest for digest, _ in parents]
        (self.top,) = nodes

    def paths(self, ancestor_path: list[Slot]) -> list[list[Slot]]:
        """Return each node's proof path to this tree's root, followed by ``ancestor_path``."""
        paths = [ancestor_path]
        for slots in reversed(self._slots):
            paths = [[slot, *paths[i // self._fanout]] for i, slot in enumerate(slots)]
        return paths


def fold(digest: bytes, path: Iterable[Slot]) -> bytes:
    """Recompute the hash at the end of ``path``, starting with ``digest`` in the first slot."""
    for _, right, state in path:
        hasher = state.copy()
        hasher.update(digest + right)
        digest = hasher.hexdigest().encode()
    return digest


def height(nodes: int, fanout: int) -> int:
    """Return the number of parent levels needed to reduce ``nodes`` nodes to a single root."""
    levels = 0
    while fanout**levels < nodes:
        levels += 1
    return levels


def _hash_parent_node(children: Sequence[bytes]) -> tuple[bytes, list[Slot]]:
    hasher, slots = sha256(), []
    for i, child in enumerate(children):
        slots.append(
            Slot(b"".join(children[:i]), b"".join(children[i + 1 :]), hasher.copy())
        )
        hasher.update(child)
    return hasher.hexdigest().encode(), slots
