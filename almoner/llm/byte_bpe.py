"""Byte-level BPE: exact encoding by prefix dynamic programming, and decoding."""

from __future__ import annotations

import base64
import functools
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from almoner.llm.sampling import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000
FEW_PIECES = 128  # fewer than these are encoded faster one by one than side by side
BYTES_SIDE_BY_SIDE = 1 << 21


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` lines), each at the index that is its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairs:
    """A vocabulary, with the two halves that each token was merged from.

    ``ends`` maps every ending of a token to its own rank, or to -1 where it is no token itself;
    ``apart`` remembers answers of ``stay_apart``.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        self.ends = {t[i:]: self.rank.get(t[i:], -1) for t in tokens for i in range(len(t))}
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: list[tuple[int, int] | None] = []
        self.apart: dict[tuple[int, int], bool] = {}
        for i, token in enumerate(tokens):
            halves = None
            for cut in range(1, len(token)):
                a, b = self.rank.get(token[:cut], i), self.rank.get(token[cut:], i)
                if a < i and b < i and self.stay_apart(a, b):
                    halves = a, b
                    self.merged[halves] = i
                    break
            self.halves.append(halves)

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether two tokens next to each other are what their joined bytes encode to.

        Merges are undone from the latest to the earliest. Two neighbours at the border would have
        merged if their pair ranks before the merge that used one of them up; of equal ranks, the
        left one comes first.
        """
        before = len(self.tokens)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            left, right = self.halves[a], self.halves[b]
            if left and (not right or a > b):
                before, a = a, left[1]
            elif right:
                before, b = b + 1, right[0]
            else:
                return True


class PrefixEncoder:
    """The encoding of a growing or edited byte string.

    ``last[i]`` is the last token of the encoding of the first i + 1 bytes. Exactly one token fits:
    one that ends there and stays apart from the last token before it. Following ``last`` back from
    the end gives the whole encoding, so every prefix is encoded at once and appending is exact.
    """

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", []
        self.append(data)

    def _last_token(self, end: int) -> int:
        data, last, ends, apart = self.data, self.last, self.pairs.ends, self.pairs.apart
        candidates, start = [], end - 1
        while start >= 0 and (token := ends.get(data[start:end])) is not None:
            if token >= 0:
                candidates.append((start, token))
            start -= 1
        for start, token in reversed(candidates):
            if start == 0:
                return token
            pair = last[start - 1], token
            fits = apart.get(pair)
            if fits is None:
                if len(apart) > CACHED_PIECES:
                    apart.clear()
                fits = apart[pair] = self.pairs.stay_apart(*pair)
            if fits:
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def append(self, data: bytes) -> None:
        start = len(self.data)
        self.data += data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def change_to(self, data: bytes) -> None:
        """Encode another string, keeping what both begin with."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        self.data = data[:same]
        del self.last[same:]
        self.append(data[same:])

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``stop`` and encode again near there only.

        A prefix's last token depends on the bytes and last tokens of the longest token's length
        before it. Once that many in a row are as they were, all later ones are too.
        """
        old, same = self.last[stop:], 0
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            at = end - 1 - start - len(new)
            same = same + 1 if at >= 0 and self.last[-1] == old[at] else 0
            if same >= self.pairs.longest:
                self.last += old[at + 1:]
                return

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.pairs.tokens[found[-1]])
        return found[::-1]


class NumberMap:
    """Maps numbers from 0 up to other such numbers, many at a time; a hash table with linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = (4 * len(keys)).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, -1, np.int32)
        slots, left = slots_of(keys, self._bits), np.arange(len(keys))
        while left.size:
            free = left[self._keys[slots[left]] < 0]
            self._keys[slots[free]] = keys[free]
            left = left[self._keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) % len(self._keys)
        self._values[slots] = values

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = slots_of(keys, self._bits)
        found = self._keys[slots]
        left = np.flatnonzero((found != keys) & (found >= 0))
        while left.size:
            slots[left] = (slots[left] + 1) % len(self._keys)
            found[left] = self._keys[slots[left]]
            left = left[(found[left] != keys[left]) & (found[left] >= 0)]
        return np.where(found == keys, self._values[slots], -1)


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


class PiecesEncoder:
    """Finds the last token of every prefix as ``PrefixEncoder`` does, for many byte strings side by side."""

    def __init__(self, pairs: BytePairs):
        self._sizes = np.array([len(t) for t in pairs.tokens])
        # Endings of tokens form a tree: each leads to those that have one more byte in front.
        number = {ending: i for i, ending in enumerate(pairs.ends, 1)} | {b"": 0}
        self._longer = NumberMap(np.array([number[e[1:]] << 8 | e[0] for e in pairs.ends]), np.arange(1, len(number)))
        self._token = np.array([-1, *pairs.ends.values()])
        self._shorter = np.array([next((r for i in range(1, len(t)) if (r := pairs.rank.get(t[i:])) is not None), -1)
                                  for t in pairs.tokens])
        self._merged = NumberMap(np.array([a << 32 | b for a, b in pairs.merged] or [0]), np.array([*pairs.merged.values()] or [-1]))
        self._left, self._right = np.array([h or (-1, -1) for h in pairs.halves]).T.copy()
        self._answers = np.full(1 << 20, -1, np.int64)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``BytePairs.stay_apart`` for many pairs; the latest answers are remembered."""
        keys = a << 32 | b
        slots = slots_of(keys, 20)
        answers = self._answers[slots]
        new = np.flatnonzero(answers >> 1 != keys)
        if new.size:
            answers[new] = keys[new] << 1 | self._undo_merges(a[new], b[new])
            self._answers[slots[new]] = answers[new]
        return answers & 1 == 1

    def _undo_merges(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart, at, before = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), len(self._sizes))
        while at.size:
            merged = self._merged.get(a << 32 | b)
            clash = (merged >= 0) & (merged < before)
            apart[at[clash]] = False
            left, right = self._right[a], self._left[b]
            go_left = (left >= 0) & ((right < 0) | (a > b))
            more = ~clash & (go_left | (right >= 0))
            before, a, b = np.where(go_left, a, b + 1)[more], np.where(go_left, left, a)[more], np.where(go_left, b, right)[more]
            at = at[more]
        return apart

    def _longest_tokens(self, data: np.ndarray, room: np.ndarray) -> np.ndarray:
        """The longest token that ends at each byte, with at most ``room`` bytes before that one."""
        longest, at, ending, back = np.full(len(data), -1), np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while at.size:
            ending = self._longer.get(ending << 8 | data[at - back])
            token = self._token[ending]
            found = (ending >= 0) & (token >= 0)
            longest[at[found]] = token[found]
            back += 1
            more = (ending >= 0) & (room[at] >= back)
            at, ending = at[more], ending[more]
        return longest

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece; pieces come longest first and none is empty."""
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        sizes = np.array([len(p) for p in pieces])
        stops = np.cumsum(sizes)
        starts = stops - sizes
        last = self._longest_tokens(data, np.arange(len(data)) - np.repeat(starts, sizes))
        longer = np.searchsorted(-sizes, -np.arange(sizes[0]))  # how many pieces have a byte at each place
        for place, n in enumerate(longer.tolist()):
            at, first = starts[:n] + place, starts[:n]
            while at.size:
                token = last[at]
                if token.min() < 0:
                    raise ValueError(f"the vocabulary has no token for byte {data[at[token.argmin()]]}")
                before = at - self._sizes[token]
                inner = before >= first
                at, first, token, before = at[inner], first[inner], token[inner], before[inner]
                joins = ~self._stay_apart(last[before], token)
                at, first = at[joins], first[joins]
                last[at] = self._shorter[token[joins]]
        ends, at, first = np.zeros(len(data), bool), stops - 1, starts
        while at.size:
            ends[at] = True
            at = at - self._sizes[last[at]]
            at, first = at[at >= first], first[at >= first]
        packed = pack(last[ends])
        cuts = [0, *(4 * np.cumsum(ends)[stops - 1]).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class PieceSplitter:
    """Splits texts as ``SPLIT_PATTERN`` does, by the kinds of neighbouring characters of all texts at once."""

    def __init__(self):
        every = "".join(map(chr, range(0x110000)))
        self._kinds = np.zeros(len(every), np.uint8)
        for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
            for run in regex.finditer(pattern, every):
                self._kinds[run.start():run.end()] = kind

    def split(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        whole, bounds = "".join(texts), np.cumsum([0, *map(len, texts)])
        chars = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        kinds, size = self._kinds[chars], len(chars)
        first = np.zeros(size + 1, bool)  # of a text
        first[bounds] = True
        starts = first.copy()
        starts[1:size] |= kinds[1:] != kinds[:-1]
        # The last white space before other characters stands apart from the rest; a space belongs to what follows.
        after_space = np.flatnonzero(starts[1:size] & ~first[1:size] & (kinds[:-1] == 3)) + 1
        starts[after_space - 1] = True
        starts[after_space[chars[after_space - 1] == ord(" ")]] = False
        quotes = np.flatnonzero((chars == ord("'")) & starts[:size])
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            found = quotes[quotes + len(ending) < size]
            for i, char in enumerate(ending, 1):
                found = found[(chars[found + i] == ord(char)) & ~first[found + i]]
            starts[found + 1] = False
            starts[found + 1 + len(ending)] = True
        data = np.frombuffer(whole.encode(), np.uint8)
        in_bytes = np.zeros(len(data), bool)
        in_bytes[data & 0xC0 != 0x80] = starts[:size]
        offsets = np.append(np.flatnonzero(in_bytes), len(data))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pieces, np.searchsorted(np.flatnonzero(starts[:size]), bounds)


class PatternSplitter:
    """Splits texts by any pattern."""

    def __init__(self, pattern: str):
        self._find = regex.compile(pattern).findall

    def split(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        found = [self._find(text) for text in texts]
        return pa.array(chain.from_iterable(found), pa.large_string()).cast(pa.large_binary()), np.cumsum([0, *map(len, found)])


class TextCodec:
    """Encodes texts piece by piece of the split pattern; ids are packed as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pairs = BytePairs(tokens)
        self._splitter = PieceSplitter() if pattern == SPLIT_PATTERN else PatternSplitter(pattern)
        self._side_by_side = PiecesEncoder(self.pairs)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._known: dict[bytes, bytes] = {b"": b""}

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces: most side by side, the longest in sorted order, so that each goes on from the prefix it shares with the last."""
        pieces.sort(key=len, reverse=True)
        done = max(FEW_PIECES, sum(FEW_PIECES * len(piece) > BYTES_SIDE_BY_SIDE for piece in pieces))
        encoder = PrefixEncoder(self.pairs)
        for piece in sorted(pieces[:done]):
            encoder.change_to(piece)
            self._known[piece] = pack(encoder.tokens())
        while done < len(pieces):
            part = pieces[done:done + BYTES_SIDE_BY_SIDE // len(pieces[done])]
            self._known.update(zip(part, self._side_by_side.encode(part)))
            done += len(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if len(self._known) > CACHED_PIECES:
            self._known = {b"": b""}
        pieces, bounds = self._splitter.split(texts)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._known.get, distinct))
        self._learn([piece for piece, ids in zip(distinct, known) if ids is None])
        known = [self._known[piece] if ids is None else ids for piece, ids in zip(distinct, known)]
        return joined(pa.array(known, pa.large_binary()).take(pieces.indices), bounds)

    def decode(self, ids: bytes) -> bytes:
        numbers = unpack(ids)
        return joined(self._tokens.take(pa.array(numbers)), np.array([0, len(numbers)]))[0]


def joined(parts: pa.LargeBinaryArray, cuts: np.ndarray) -> list[bytes]:
    """The parts between every two neighbouring cuts, joined."""
    if not len(parts):
        return [b""] * (len(cuts) - 1)
    _, offsets, data = parts.buffers()
    ends, data = np.frombuffer(offsets, np.int64)[cuts + parts.offset].tolist(), memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def pack(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def unpack(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4").astype(np.uint32)


@functools.lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> TextCodec:
    """One codec per Python worker, kept between tasks."""
    return TextCodec(list(tokens), pattern)


class Tokenizer:
    """Column functions that encode and decode with one vocabulary, which is broadcast once."""

    def __init__(self, spark: SparkSession, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        small_batches(spark)
        shared = spark.sparkContext.broadcast(tuple(tokens))

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(shared.value, pattern)
            return pa.array(codec.encode([t or "" for t in texts.to_pylist()]), pa.binary())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(shared.value, pattern)
            return pa.array([codec.decode(x or b"") for x in ids.to_pylist()], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids of a whole text, packed as little-endian 32-bit integers; NULL counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that packed token ids stand for."""
        return self._decode(ids)
