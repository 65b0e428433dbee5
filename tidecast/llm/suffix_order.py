"""Deep-shallow sorting of suffixes, for many independent groups at once.

The shallow part is a multikey sort whose characters are words of eight bytes: a bucket of suffixes is ordered by its
next word and falls apart where the word changes.  Buckets that still hold several suffixes at the shallow depth have
long common prefixes; each is ordered deeply, by a blind trie.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHALLOW = 48


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings by comparing each with one other string only.

    Inner nodes are ``[depth, {byte: child}]`` and know where their strings differ, not what they share.  A new string
    follows its own bytes down to any leaf, is compared with that leaf's string, and branches off where they part.
    Strings that end count as smaller than all that go on (byte -1).  Leaves are lists of equal strings' numbers.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.strings = strings
        self.root: list = [0]
        for i in range(1, len(strings)):
            self.insert(i)

    def insert(self, i: int) -> None:
        own = self.strings[i]
        node = self.root
        while type(node[-1]) is dict:
            depth, children = node
            node = children.get(own[depth] if depth < len(own) else -1) or next(iter(children.values()))
        other = self.strings[node[0]]
        shared = common_prefix(own, other)
        if shared == len(own) == len(other):
            node.append(i)
            return
        above, key, node = None, None, self.root
        while type(node[-1]) is dict and node[0] < shared:
            above, key = node, own[node[0]]
            node = node[1][key]
        mine = own[shared] if shared < len(own) else -1
        if type(node[-1]) is dict and node[0] == shared:
            node[1][mine] = [i]
            return
        branch = [shared, {other[shared] if shared < len(other) else -1: node, mine: [i]}]
        if above is None:
            self.root = branch
        else:
            above[1][key] = branch

    def in_order(self) -> tuple[list[int], list[int]]:
        """Numbers of the strings in order, and how many bytes each shares with the one before (the first: 0)."""
        order: list[int] = []
        shared: list[int] = []
        stack: list[tuple[list, int]] = [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            if type(node[-1]) is dict:
                depth, children = node
                keys = sorted(children, reverse=True)
                stack.extend((children[k], depth) for k in keys[:-1])
                stack.append((children[keys[-1]], before))
            else:
                order += node
                shared += [before] + [len(self.strings[node[0]])] * (len(node) - 1)
        return order, shared


def sort_suffixes(data: bytes, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings ``data[start:end]`` within their groups, the groups by number.

    Returns the order, and how many bytes each string in it shares with the one before; -1 for the first of a group.
    Equal strings keep the order in which they came.
    """
    n = len(starts)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    order = np.argsort(groups, kind="stable")
    bucket = np.cumsum(np.r_[0, np.diff(groups[order]) != 0])
    shared = np.where(np.r_[True, np.diff(bucket) != 0], -1, 0)[:n]
    active = np.arange(n)
    lengths = ends - starts
    for depth in range(0, SHALLOW, 8):
        # Places whose bucket holds another string; all of a bucket stay together.
        alone = np.r_[True, np.diff(bucket[active]) != 0] & np.r_[np.diff(bucket[active]) != 0, True] if len(active) else active
        active = active[~alone] if len(active) else active
        if not len(active):
            return order, shared
        own = order[active]
        at = np.minimum(starts[own] + depth, len(data))
        letters = padded[at[:, None] + np.arange(8)].astype(np.uint64)
        rest = np.clip(lengths[own] - depth, 0, 8)
        letters[np.arange(8) >= rest[:, None]] = 0  # past the end; lengths break the ties with real zero bytes
        word = (letters << np.arange(56, -1, -8, dtype=np.uint64)).sum(1, dtype=np.uint64)
        by = np.lexsort((rest, word, bucket[active]))
        order[active], word, rest = own[by], word[by], rest[by]
        same = bucket[active][1:] == bucket[active][:-1]
        differ = np.flatnonzero(same & ((word[1:] != word[:-1]) | (rest[1:] != rest[:-1]))) + 1
        bits = (word[differ] ^ word[differ - 1]).astype(np.float64)
        equal = 7 - np.where(bits > 0, np.log2(np.maximum(bits, 1)).astype(np.int64) // 8, -1)
        # Converting to double can round a word up to the next power of two; the bytes themselves decide then.
        exact = word[differ] >> (np.uint64(8) * (np.uint64(7) - np.minimum(equal, 7).astype(np.uint64)))
        before = word[differ - 1] >> (np.uint64(8) * (np.uint64(7) - np.minimum(equal, 7).astype(np.uint64)))
        equal = np.where((bits > 0) & (exact == before), equal + 1, equal)
        shared[active[differ]] = depth + np.minimum(equal, np.minimum(rest[differ], rest[differ - 1]))
        splits = np.zeros(len(active), np.int64)
        splits[differ] = 1
        # Bucket numbers only need to differ between neighbours and to grow.
        bucket = bucket * (n + 1)
        bucket[active] += np.cumsum(splits)
        bucket = np.cumsum(np.r_[0, np.diff(bucket) != 0])
    ties = np.flatnonzero(np.diff(bucket[active]) != 0) + 1
    for places in np.split(active, ties):
        if len(places) > 1:
            own = order[places]
            tie = [data[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
            found, depths = BlindTrie(tie).in_order()
            order[places] = own[found]
            shared[places[1:]] = depths[1:]
    return order, shared
