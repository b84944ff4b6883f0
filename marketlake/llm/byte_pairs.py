"""Byte-level BPE: texts to token ids by a public vocabulary, and back."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import small_batches

#: How text is split before its pieces are encoded, for the 50k vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same split for Python's faster standard expressions, where no character is classed differently.
_FAST_SPLIT = r""" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""

_NONE = np.int64(2**62)
#: Bytes from which a piece is merged by itself: arrays pay off only for many pieces side by side.
_LONG = 512
#: Pieces whose ids a task remembers; then it starts anew.
_REMEMBERED = 200_000


class Vocabulary:
    """Token ids by rank, from lines of a base64 token and its rank."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        found = [(self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks]
        keys, merged = np.array(found, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], merged[order]
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.byte_pairs = self.pair_ranks(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens together; ``_NONE`` if that is no token or one is missing."""
        keys = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece; a piece that is a token itself is that token."""
        out: list = [(self.ranks[p],) if p in self.ranks else None for p in pieces]
        widths: dict[int, list[int]] = {}
        for i, ids in enumerate(out):
            if ids is None and len(pieces[i]) >= _LONG:
                out[i] = self._merge_long(pieces[i])
            elif ids is None:
                widths.setdefault(1 << (len(pieces[i]) - 1).bit_length(), []).append(i)
        for width, members in widths.items():
            step = max(1, (1 << 16) // width)
            for start in range(0, len(members), step):
                part = members[start:start + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Merges the leftmost pair of least rank in every piece until none has a pair left.

        Each piece has a segment tree over its byte positions with the least
        pair rank of each range. A merge changes three positions, so it costs a
        few steps up the tree. All pieces take their steps together.
        """
        n, depth = len(pieces), width.bit_length() - 1
        sizes = np.array([len(p) for p in pieces])
        # Row r has its positions from r * wide on; the last of them means "no token".
        wide = width + 1
        data = np.zeros((n, wide), np.int64)
        inside = np.arange(wide) < sizes[:, None]
        data[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.where(inside, self.of_byte[data], -1).ravel()
        after = np.arange(1, n * wide + 1)
        before = np.arange(-1, n * wide - 1)
        before[::wide] = np.arange(width, n * wide, wide)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = np.where(inside[:, 1:], self.byte_pairs[data[:, :-1] << 8 | data[:, 1:]], _NONE)
        for level in range(depth - 1, -1, -1):
            low = 1 << level
            np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2], out=tree[:, low:2 * low])
        tree = tree.ravel()

        rows = np.flatnonzero(tree[1::2 * width] < _NONE)
        while len(rows):
            root = rows * (2 * width)
            least, node = tree[root + 1], np.ones(len(rows), np.int64)
            for _ in range(depth):
                node *= 2
                node += tree[root + node] != least
            place = rows * wide
            at = place + node - width
            gone = after[at]
            follows, led = after[gone], before[at]
            ids[at], ids[gone] = least, -1
            after[at], before[follows] = follows, np.where(follows == place + width, before[follows], at)
            ranks = self.pair_ranks(np.concatenate([least, ids[led]]), np.concatenate([ids[follows], least]))
            # The token before the first is "no token", whose leaf is the gone one's.
            led = np.where(led == place + width, gone, led)
            nodes = np.concatenate([at - place, led - place, gone - place]) + width
            roots = np.concatenate([root, root, root])
            tree[roots + nodes] = np.concatenate([ranks, np.full(len(rows), _NONE)])
            for _ in range(depth):
                side = roots + nodes
                nodes >>= 1
                tree[roots + nodes] = np.minimum(tree[side], tree[side ^ 1])
            rows = rows[tree[root + 1] < _NONE]
        kept = ids.reshape(n, wide) >= 0
        flat, ends = ids[kept.ravel()].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]


    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """As :meth:`_merge` for one long piece, with the same tree as a plain list."""
        n, rank, none = len(piece), self.ranks.get, int(_NONE)
        width = 1 << (n - 1).bit_length()
        tree = [none] * (2 * width)
        tree[width:width + n - 1] = [rank(piece[i:i + 2], none) for i in range(n - 1)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while (least := tree[1]) < none:
            node = 1
            while node < width:
                node *= 2
                if tree[node] != least:
                    node += 1
            at = node - width
            gone = after[at]
            follows = after[at] = after[gone]
            put(gone, none)
            put(at, rank(piece[at:after[follows]], none) if follows < n else none)
            if follows < n:
                before[follows] = at
            if at:
                put(before[at], rank(piece[before[at]:follows], none))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes that each row of ids stands for, ``counts`` ids a row."""
        starts = self.starts[ids]
        found, ends = _gathered(self.bytes, starts, starts + self.lengths[ids])
        joined, cuts = found.tobytes(), ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return pa.array([joined[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


@lru_cache(maxsize=1)
def _splitter():
    """A function from a text to its pieces."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    differing = set()
    for precise, fast in ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s")):
        differing |= set(regex.findall(precise, every)) ^ set(re.findall(fast, every))
    precise, fast = regex.compile(SPLIT).findall, re.compile(_FAST_SPLIT).findall
    differs = re.compile("[" + "".join(map(re.escape, sorted(differing))) + "]").search
    beyond = re.compile("[\U00010000-\U0010FFFF]").search
    return lambda text: precise(text) if differs(text) or beyond(text) else fast(text)


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def _gathered(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:end]`` for all pairs of bounds, one after the other, and where each ends."""
    lengths = ends - starts
    upto = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(upto[-1]) + np.repeat(starts - upto[:-1], lengths)], upto


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """Adds the token ids of each whole text as the array column ``ids``.

    With ``decoded``, also adds a column of that name with the bytes that the ids decode to, in
    the same step; a task then loads the vocabulary once.

    ``ranks_file`` holds one base64 token and its rank a line; the session's
    machine reads it and sends it to the tasks. Every match of ``SPLIT`` is
    encoded on its own; special tokens' strings are ordinary text. A missing or
    empty text has no ids. Columns named as new ones are replaced; others stay.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (ids, decoded) or c == text])

    def encoded(batches):
        vocabulary, split = _vocabulary(lines), _splitter()
        known: dict[str, int] = {}
        ids_of, ends_of = np.zeros(0, np.int32), np.zeros(1, np.int64)
        for batch in small_batches(batches, "_text"):
            pieces = [split(t) if t else [] for t in batch.column("_text").to_pylist()]
            new = set(chain.from_iterable(pieces)) - known.keys()
            if len(known) + len(new) > _REMEMBERED:
                new, known = set(chain.from_iterable(pieces)), {}
                ids_of, ends_of = ids_of[:0], ends_of[:1]
            found = vocabulary.encode([p.encode() for p in new])
            known.update(zip(new, range(len(known), len(known) + len(new))))
            ids_of = np.concatenate([ids_of, np.fromiter(chain.from_iterable(found), np.int32)])
            ends_of = np.concatenate([ends_of, ends_of[-1] + np.cumsum(np.fromiter(map(len, found), np.int64))])
            at = np.fromiter(map(known.__getitem__, chain.from_iterable(pieces)), np.int64)
            flat, ends = _gathered(ids_of, ends_of[at], ends_of[at + 1])
            offsets = ends[np.cumsum([0, *map(len, pieces)])].astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            if decoded:
                found = pa.StructArray.from_arrays([found, vocabulary.decode(flat, np.diff(offsets))], ["ids", "bytes"])
            yield pa.RecordBatch.from_arrays([batch.column("_row"), found], names=["_row", "_ids"])

    if not decoded:
        return _mapped(docs, text, encoded, "array<int>", ids)
    both = _mapped(docs, text, encoded, "struct<ids: array<int>, bytes: binary>", ids)
    return both.withColumns({decoded: F.col(f"`{ids}`.bytes"), ids: F.col(f"`{ids}`.ids")})


def decode_ids(docs: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for as the binary column ``decoded``.

    Any ids of the vocabulary decode, also to bytes that are no valid text. A
    missing array gives no bytes.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != decoded or c == ids])

    def bytes_of(batches):
        vocabulary = _vocabulary(lines)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                column = batch.column("_text")
                flat = column.flatten().to_numpy().astype(np.int64)
                counts = np.array([len(x) if x.is_valid else 0 for x in column])
                yield pa.RecordBatch.from_arrays([batch.column("_row"), vocabulary.decode(flat, counts)], names=["_row", "_ids"])

    return _mapped(docs, ids, bytes_of, "binary", decoded)


def _mapped(docs: DataFrame, column: str, function, kind: str, name: str) -> DataFrame:
    """Runs ``function`` over the column with the other columns carried along in one struct."""
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                          F.col(f"`{column}`").alias("_text"))
    row = carried.schema["_row"].dataType.simpleString()
    return (carried.mapInArrow(function, f"_row {row}, _ids {kind}")
            .select("_row.*", F.col("_ids").alias(name)))
