"""Byte-level BPE: texts to token ids and back.

A text is cut by a split pattern; the bytes of each match are merged pair by
pair, always the leftmost pair of the lowest rank. A segment tree over the
byte positions holds the rank of the pair that starts at each live position,
so finding the next pair and the three updates a merge needs are logarithmic
and a match of a million bytes is no harder per byte than a short word.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.llm.columns import once_per_process
from carelake.llm.words import by_size

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How the rank files' vocabularies expect texts to be cut before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Words whose ids a worker remembers; when full, the memory starts anew.
REMEMBERED_WORDS = 120_000

# A space before a visible character always starts a new match of the split
# pattern, so texts can be cut there first and each piece be looked up.
_WORD_START = re.compile(r"(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank (its id) per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _LeftmostMinimum:
    """Segment tree of wide nodes: point updates, and the smallest key of all.

    A node holds the smallest of ``WIDTH`` keys below it, so words need no
    inner node at all and the longest texts a few levels.
    """

    WIDTH = 64

    def __init__(self, keys: list[int]):
        self.levels = [keys]
        while len(keys) > self.WIDTH:
            keys = [min(keys[i:i + self.WIDTH]) for i in range(0, len(keys), self.WIDTH)]
            self.levels.append(keys)

    def put(self, position: int, key: int) -> None:
        self.levels[0][position] = key
        for below, level in zip(self.levels, self.levels[1:], strict=False):
            position //= self.WIDTH
            low = min(below[position * self.WIDTH:(position + 1) * self.WIDTH])
            if level[position] == low:
                break
            level[position] = low

    def smallest(self) -> int:
        return min(self.levels[-1])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    never = len(ranks) * n  # above every key; a key is rank * n + position
    rank_of = ranks.get
    keys = [never if (rank := rank_of(piece[i:i + 2])) is None else rank * n + i for i in range(n - 1)]
    tree = _LeftmostMinimum(keys)
    put = tree.put if len(tree.levels) > 1 else keys.__setitem__
    after = list(range(1, n + 1)) + [n]   # start of the token behind the one at i
    before = list(range(-1, n))           # start of the token in front of it

    while keys and (key := tree.smallest()) < never:
        left = key % n
        gone = after[left]
        end = after[left] = after[gone]
        before[end] = left
        if gone < n - 1:
            put(gone, never)
        rank = rank_of(piece[left:after[end]]) if end < n else None
        put(left, never if rank is None else rank * n + left)
        if left:
            front = before[left]
            rank = rank_of(piece[front:end])
            put(front, never if rank is None else rank * n + front)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class WordMerger:
    """Merges many short matches at once.

    Up to ``_LeftmostMinimum.WIDTH`` bytes the tree is one node, so a matrix
    with a row for each word holds all trees, and one array operation does
    the same step for every word that still has a pair to merge.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.never = np.int32(max(ranks.values()) + 1)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()] + [self.never], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``never`` where they don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, key)
        found = self.pairs[np.minimum(at, len(self.pairs) - 1)] == key
        return self.merged[np.where(found, at, -1)]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, and each word's place and count in it."""
        starts, counts = np.zeros((2, len(words)), np.int64)
        by_width: dict[int, list[int]] = {}
        for i, size in enumerate(map(len, words)):
            by_width.setdefault(-(-size // 4) * 4 if size <= _LeftmostMinimum.WIDTH else 0, []).append(i)
        done, parts = 0, []
        for width, own in by_width.items():
            group = [words[i] for i in own]
            if width:
                ids, sizes = self._merge(group, width)
            else:
                merged = [merge(word, self.ranks) for word in group]
                ids, sizes = np.array([i for one in merged for i in one], np.int32), [len(one) for one in merged]
            counts[own] = sizes
            starts[own] = done + np.cumsum(sizes) - sizes
            done += len(ids)
            parts.append(ids)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32), starts, counts

    def _merge(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        n, never, step = len(words), self.never, width + 1
        size = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(step, b"\0") for w in words), np.uint8).reshape(n, step)
        place = np.arange(step, dtype=np.int16)
        ids = self.single[raw]
        keys = np.full((n, step), never, np.int32)
        keys[:, :-1] = self.rank_of(ids[:, :-1], ids[:, 1:])
        keys[place >= size[:, None] - 1] = never
        live = place < size[:, None]
        after = np.tile(place + 1, (n, 1))
        before = np.tile(place - 1, (n, 1))
        row = np.arange(n)
        while len(row):
            left = keys[row].argmin(1)
            rank = keys[row, left]
            more = rank < never
            row, left, rank = row[more], left[more], rank[more]
            gone = after[row, left]
            end = after[row, gone]
            ids[row, left] = rank
            live[row, gone] = False
            keys[row, gone] = never
            after[row, left] = end
            inside = end < size[row]
            before[row[inside], end[inside]] = left[inside]
            keys[row, left] = np.where(inside, self.rank_of(rank, ids[row, end]), never)
            front = before[row, left]
            first = front >= 0
            keys[row[first], front[first]] = self.rank_of(ids[row[first], front[first]], rank[first])
        return ids[live], live.sum(1)


class Codec:
    """Encodes and decodes texts; ids are packed as 32-bit integers.

    Remembers the ids of words it has met, up to a fixed number of them.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern)
        self.merge_all = WordMerger(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}

    def _learn(self, runs: list[str]) -> None:
        """Work out the ids of runs of text that start with a space and a visible character."""
        matches = self.split.findall("".join(runs))
        number = {match: i for i, match in enumerate(dict.fromkeys(matches))}
        ids, starts, counts = self.merge_all([match.encode() for match in number])
        use = np.fromiter(map(number.__getitem__, matches), np.int64, len(matches))
        ends = np.cumsum(counts[use])
        places = np.repeat(starts[use] - ends + counts[use], counts[use]) + np.arange(ends[-1])
        packed = ids[places].tobytes()
        last = np.searchsorted(np.cumsum([*map(len, matches)]), np.cumsum([*map(len, runs)]))
        cuts = (ends[last] * 4).tolist()
        self.known.update(zip(runs, [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [ids for group in by_size([text or "" for text in texts]) for ids in self._encode(group)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        runs = [_WORD_START.split(text) for text in texts]
        first = [own.pop(0) for own in runs]
        wanted = set().union(*runs)
        if new := wanted.difference(self.known):
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known, new = {}, wanted
            self._learn(list(new))
        return [self._run(start) + b"".join(map(self.known.__getitem__, own))
                for start, own in zip(first, runs, strict=True)]

    def _run(self, text: str) -> bytes:
        """Ids of a text's start, up to its first space before a visible character."""
        return b"".join(array("i", merge(match.encode(), self.merge_all.ranks)).tobytes()
                        for match in self.split.findall(text))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def rank_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class ByteBpe:
    """Column functions of one vocabulary.

    The vocabulary (its size is fixed) is read where the job is built and
    broadcast. ``encode`` gives a text's ids (NULL and empty texts: no ids),
    ``decode`` the bytes of an array of ids (NULL: no bytes; an id outside
    the vocabulary fails the job).
    """

    def __init__(self, spark: SparkSession, path: str):
        model = spark.sparkContext.broadcast({"ranks": read_ranks(path)})

        def codec() -> Codec:
            return once_per_process(model, lambda state: Codec(state["ranks"]))

        def encode(texts: pa.Array) -> pa.Array:
            packed = codec().encode(texts.to_pylist())
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))

        def decode(rows: pa.Array) -> pa.Array:
            own, ids = codec(), rows.values.to_numpy()
            ends = rows.offsets.to_pylist()
            return pa.array([own.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())

        # Several columns are derived from the ids. Spark repeats a
        # deterministic function for each of them, this one it calls once.
        self._encode = F.arrow_udf(encode, "array<int>").asNondeterministic()
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)
