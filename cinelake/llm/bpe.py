"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut into halves until the pieces are short, each piece is encoded on
its own, and neighbours are joined up the tree.  Encodings under "join" form a
monoid: whichever way the text was cut, the root holds the tokens of the whole.

Joining re-encodes only a window around the seam.  Two facts say when the tokens
outside it cannot change:

* The split pattern never matches across a change from a character that is no
  white space to one that is.  The tokens before and after such a place do not
  depend on each other.
* Inside one match, a token sequence is the encoding of its bytes if and only if
  every two neighbouring tokens are the encoding of their joint bytes.  So where
  a seam lies within one very long match, the window grows token by token until
  the pairs at both of its edges pass that test.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cinelake.llm.batches import small

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of one kind of character, in which the split pattern cannot stop.
ONE_RUN = regex.compile(r"\p{L}+|\p{N}+")
#: White space as the pattern's \s means it; str.isspace() also counts four separators.
WHITE_SPACE = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | set(map(chr, range(0x2000, 0x200B)))
SPACE_AFTER_WORD = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")

ADDED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType(), containsNull=False)),
    ]
)


class TreeCodec:
    """Encodes and decodes whole texts with a rank table (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf: int = 1024, reach: int = 256):
        """``leaf``: longest text, and longest list of ids, that is handled in one
        piece.  ``reach``: how far from a seam a change to white space is looked
        for before the seam is taken to lie in a very long match."""
        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.leaf, self.reach = leaf, reach
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.stable = lru_cache(1 << 16)(self._stable)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``, as if it were encoded in one piece."""
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self.join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its parts before and after ``middle``."""
        low, high = max(start, middle - self.reach), min(end, middle + self.reach)
        before = self._last_change(text, low, middle)
        after = SPACE_AFTER_WORD.search(text, middle, high)
        if (before is None and low > start) or (after is None and high < end):
            tokens = self._join_in_run(text, low, middle, high, left, right)
            if tokens is not None:
                return tokens
            before = self._last_change(text, start, middle)
            after = SPACE_AFTER_WORD.search(text, middle, end)
        first, last = start if before is None else before, end if after is None else after.start()
        keep = len(left) - self._tokens(reversed(left), len(text[first:middle].encode()))
        skip = self._tokens(right, len(text[middle:last].encode()))
        return left[:keep] + self.encoding.encode_ordinary(text[first:last]) + right[skip:]

    @staticmethod
    def _last_change(text: str, low: int, high: int) -> int | None:
        """The last place after ``low`` and up to ``high`` where white space follows a word."""
        for at in range(high if high < len(text) else high - 1, low, -1):
            if text[at] in WHITE_SPACE and text[at - 1] not in WHITE_SPACE:
                return at
        return None

    def _tokens(self, ids, n_bytes: int) -> int:
        """How many of the leading ``ids`` make up ``n_bytes``."""
        n = 0
        for i in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.bytes_of[i])
            n += 1
        return n

    def _join_in_run(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int] | None:
        """Joins inside a match that reaches beyond the window on both sides; None
        if the seam does not lie in such a match."""
        # The first characters of a run may belong to a contraction such as 'll.
        if middle - low < 8 or high - middle < 8 or not ONE_RUN.fullmatch(text, low, high):
            return None
        room_left, room_right = len(text[low + 4 : middle].encode()), len(text[middle:high].encode())
        n = 1
        while n < len(left) and n < len(right):
            around = [self.bytes_of[i] for i in left[-n:]], [self.bytes_of[i] for i in right[:n]]
            if sum(map(len, around[0])) > room_left or sum(map(len, around[1])) > room_right:
                return None
            window = self.merge(b"".join(around[0] + around[1]))
            if self.stable(left[-n - 1], window[0]) and self.stable(window[-1], right[n]):
                return left[:-n] + window + right[n:]
            n *= 2
        return None

    def _stable(self, a: int, b: int) -> bool:
        """Whether the tokens ``a`` and ``b`` are the encoding of their joint bytes."""
        return self.merge(self.bytes_of[a] + self.bytes_of[b]) == [a, b]

    def merge(self, piece: bytes) -> list[int]:
        """Encoding of a short piece inside one match: the pair of lowest rank is
        merged, the leftmost first, until no pair is a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of ``ids``: halves are decoded on their own and concatenated."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank table of a ``.tiktoken`` file: base64 of the token, a space, its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sha256_of_ids(ids: list[int]) -> str:
    """Lowercase hex digest of the ids as little-endian unsigned 32-bit integers."""
    return hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", ids: bool = True) -> DataFrame:
    """``docs`` with the tokens of every whole text, and proof of the round trip.

    Adds ``n_tokens``, ``token_ids`` (unless ``ids`` is false), ``ids_sha256`` and
    ``decoded_sha256``, the digest of the bytes that the ids decode to.  A NULL or
    empty text has no tokens.  Columns of ``docs`` with one of these names are
    replaced; all others are passed on.  Nothing is shuffled.

    ``vocabulary`` is the path of a rank file on the machine that runs the query;
    its table, a few megabytes whatever the input, is broadcast.
    """
    added = ADDED.fields if ids else ADDED.fields[:-1]
    docs = docs.drop(*ADDED.names)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kinds = {"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for batch in small(batches):
            out: dict[str, list] = {field.name: [] for field in added}
            for value in batch.column(text):
                tokens = codec.encode(value.as_py() or "")
                out["n_tokens"].append(len(tokens))
                out["ids_sha256"].append(sha256_of_ids(tokens))
                out["decoded_sha256"].append(hashlib.sha256(codec.decode(tokens)).hexdigest())
                if ids:
                    out["token_ids"].append(np.array(tokens, "int32"))
            columns = [pa.array(values, kinds.get(name, pa.string())) for name, values in out.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *out])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))
