"""Executor-side prefix trie logic: range-partition paths by the splitters, and build the nodes of one sorted shard.

A path is the concatenation of a conversation's turn digests. Sorting by path makes a node's conversations contiguous,
so a node that spans two shards lies on the path of the splitter between them. The nodes on splitter paths form the
skeleton. Every other node is contained in a single shard, along with its whole subtree.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

DIGEST_BYTES = 16
ROOT_ID = bytes(DIGEST_BYTES)


@dataclass(slots=True)
class PartialNode:
    """One shard's partial aggregate for a trie node. It is complete unless the node is ``in_skeleton``.

    Exactly one shard ``owns`` a node and counts the node itself, so partial counts can be summed across shards.
    ``parent_conv_id`` stays null for children of a skeleton node, whose minimum conversation id may be in any shard.
    """

    node_id: bytes
    parent_id: bytes | None
    depth: int
    n_tokens: int
    shard: int
    in_skeleton: bool
    owns: bool
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting_children: list[PartialNode] = field(default_factory=list)


class SplitterTrie(NamedTuple):
    """The trie of the splitter paths. Shard ``n`` starts at splitter ``n``, with splitters numbered from 1.

    A node is owned by the shard that starts at the last splitter passing through it. That shard contains one of the
    node's conversations and, if the node has children, at least one child, so it can tell whether the node is a leaf.
    """

    splitters: list[tuple[bytes, int]]
    owners: dict[bytes, int]

    @classmethod
    def of(cls, splitters: Iterable[tuple[bytes, int]]) -> SplitterTrie:
        """Build the trie from splitters, each an existing conversation's path (or a prefix of it) and its id."""
        sorted_splitters = sorted(splitters)
        owners = {
            node_id: shard
            for path, shard in {
                path: shard for shard, (path, _) in enumerate(sorted_splitters, start=1)
            }.items()
            for node_id in accumulate(
                _split_path_digests(path), _child_id, initial=ROOT_ID
            )
        }
        return cls(sorted_splitters, owners)

    @property
    def n_shards(self) -> int:
        """The number of shards, which is one more than the number of splitters."""
        return len(self.splitters) + 1

    def shard_of(self, path: bytes, conv_id: int) -> int:
        """Return a conversation's shard. Duplicate conversations are split across shards by id."""
        return bisect_right(self.splitters, (path, conv_id))

    def node_parts(
        self, shard: int, conversations: Iterable[tuple[int, bytes, Sequence[int]]]
    ) -> Iterator[PartialNode]:
        """Yield a shard's partial nodes from its ``(id, path, tokens per turn)`` rows, which must be sorted by path.

        Only the nodes on the current path are kept open.
        """
        open_nodes: list[PartialNode] = []
        previous_turns: list[bytes] = []
        for conv_id, path, token_counts in conversations:
            turns = _split_path_digests(path)
            yield from _close_nodes(
                open_nodes, keep=1 + _common_prefix_length(previous_turns, turns)
            )
            if not open_nodes:
                open_nodes.append(self._opened(ROOT_ID, None, 0, shard, conv_id))
            for i in range(len(open_nodes) - 1, len(turns)):
                parent = open_nodes[-1]
                open_nodes.append(
                    self._opened(
                        _child_id(parent.node_id, turns[i]),
                        parent,
                        token_counts[i],
                        shard,
                        conv_id,
                    )
                )
            open_nodes[-1].ends.append(conv_id)
            previous_turns = turns
        yield from _close_nodes(open_nodes, keep=0)

    def _opened(
        self,
        node_id: bytes,
        parent: PartialNode | None,
        n_tokens: int,
        shard: int,
        conv_id: int,
    ) -> PartialNode:
        parent_id, depth = (parent.node_id, parent.depth + 1) if parent else (None, 0)
        in_skeleton = node_id in self.owners
        is_owner = self.owners.get(node_id, shard) == shard
        return PartialNode(
            node_id, parent_id, depth, n_tokens, shard, in_skeleton, is_owner, conv_id
        )


def _close_nodes(open_nodes: list[PartialNode], keep: int) -> Iterator[PartialNode]:
    """Finalize all but the first ``keep`` open nodes, deepest first, rolling each one's counts up into its parent."""
    while len(open_nodes) > keep:
        node = open_nodes.pop()
        node.n_convs += len(node.ends)
        node.n_leaves += node.owns and not node.n_children
        node.saved_tokens += (node.n_convs - node.owns) * node.n_tokens
        while node.waiting_children:
            child = node.waiting_children.pop()
            child.parent_conv_id = node.conv_id
            yield child
        if open_nodes:
            _add_child(open_nodes[-1], node)
        if open_nodes and not open_nodes[-1].in_skeleton:
            open_nodes[-1].waiting_children.append(node)
        else:
            yield node


def _add_child(parent: PartialNode, child: PartialNode) -> None:
    parent.conv_id = min(parent.conv_id, child.conv_id)
    parent.n_convs += child.n_convs
    parent.n_children += child.owns
    parent.n_leaves += child.n_leaves
    parent.saved_tokens += child.saved_tokens


def _split_path_digests(path: bytes) -> list[bytes]:
    return [
        path[offset : offset + DIGEST_BYTES]
        for offset in range(0, len(path), DIGEST_BYTES)
    ]


def _child_id(parent_id: bytes, turn: bytes) -> bytes:
    return blake2b(parent_id + turn, digest_size=DIGEST_BYTES).digest()


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
