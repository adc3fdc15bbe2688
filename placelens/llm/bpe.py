"""Byte-level BPE encoding by a lazily determinised transducer, and streaming
decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when every two
neighbours would stay apart if only they were merged.  That local rule makes
encoding a finite-state job.  While bytes arrive, a state holds every way in
which the text may go on: the last token before each possible border, with the
trie node of the token that began there.  Exactly one token can end at each
byte, so a transition yields that token, and tokens on which all open ways
agree are certain and leave after a bounded lookahead.  States and transitions
are built when a text first needs them and kept up to a bound; a piece of any
length takes one pass over its bytes.

The split pattern and the rank file belong together; both are parameters.
"""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters, numbers and white space among the first 256 characters.
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r\x20\x85\xa0"
# SPLIT_PATTERN for texts that hold only these; it takes a third of the time.
_LATIN_PATTERN = rf"""'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"""
_BEYOND_LATIN = re.compile(r"[^\x00-\xff]")

_NEVER = 1 << 60
_TOKEN_BITS = 20
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1


class Transducer:
    """Encodes byte strings with the given ranks (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 250_000, block: int = 4096):
        self.ranks = ranks
        self.max_states = max_states
        self.block = block
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._length = {rank: len(token) for token, rank in ranks.items()}
        # The trie: (node, byte) -> node; its depth, token (or -1) and whether it goes on.
        self._step: dict[int, int] = {}
        self._depth, self._token, self._goes_on = [0], [-1], bytearray(1)
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self._goes_on[node] = 1
                below = self._step.setdefault(node << 8 | byte, len(self._depth))
                if below == len(self._depth):
                    self._depth.append(self._depth[node] + 1)
                    self._token.append(-1)
                    self._goes_on.append(0)
                node = below
            self._token[node] = rank
        self._reset()

    def _reset(self) -> None:
        self._edges: dict[int, list[tuple[bytes, int]]] = {}
        self._apart: dict[int, bool] = {}
        # A way is (last token + 1) << 32 | trie node; before the first token, 0.
        self._states: list[tuple[int, ...]] = [(0,)]
        self._numbers = {self._states[0]: 0}
        # state << 8 | byte -> next state << 28 | token that ends with this byte
        self._moves: dict[int, int] = {}

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, as
        (part, rank of the merge that ends it)."""
        key = token << 1 | right
        if key not in self._edges:
            parts = [bytes([byte]) for byte in self._bytes[token]]
            edge = -1 if right else 0
            found = [(parts[edge], _NEVER)]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
                if rank == _NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if parts[edge] != found[-1][0]:
                    found[-1] = (found[-1][0], rank)
                    found.append((parts[edge], _NEVER))
            self._edges[key] = found
        return self._edges[key]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Would these neighbours never merge across their border?"""
        key = left << _TOKEN_BITS | right
        known = self._apart.get(key)
        if known is None:
            a, b = self._edge(left, True), self._edge(right, False)
            i = j = 0
            known = True
            while known:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                rank = self.ranks.get(x + y, _NEVER)
                # On equal ranks the leftmost pair merges first.
                if rank < x_ends and rank <= y_ends and rank != _NEVER:
                    known = False
                elif x_ends == y_ends == _NEVER:
                    break
                elif x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            self._apart[key] = known
        return known

    def _move(self, key: int) -> int:
        """Build the transition for state << 8 | byte."""
        byte, ways, whole = key & 255, [], -1
        for way in self._states[key >> 8]:
            last, node = (way >> 32) - 1, self._step.get((way & 0xFFFFFFFF) << 8 | byte)
            if node is None:
                continue
            token = self._token[node]
            if whole < 0 <= token and (last < 0 or self._stay_apart(last, token)):
                whole = token
            if self._goes_on[node]:
                ways.append(last + 1 << 32 | node)
        if whole < 0:
            raise ValueError("the ranks do not hold every single byte")
        state = (*ways, whole + 1 << 32)
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        move = self._moves[key] = number << 8 + _TOKEN_BITS | whole
        return move

    def _tokens(self, ending: list[int], at: int) -> list[int]:
        """The tokens up to position ``at``, read back from where they end."""
        out = []
        while at:
            token = ending[at - 1] & _TOKEN_MASK
            out.append(token)
            at -= self._length[token]
        return out[::-1]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of a short piece."""
        if len(piece) > self.block:
            return tuple(chain.from_iterable(self.stream(piece)))
        if len(self._states) > self.max_states:
            self._reset()
        known, key, ending = self._moves.get, 0, []
        for byte in piece:
            move = known(key | byte)
            if move is None:
                move = self._move(key | byte)
            ending.append(move)
            key = move >> _TOKEN_BITS
        return tuple(self._tokens(ending, len(ending)))

    def stream(self, piece: bytes) -> Iterator[list[int]]:
        """Token ids in order, released as soon as a block has made them certain."""
        key, ending = 0, []
        for start in range(0, len(piece), self.block):
            if len(self._states) > self.max_states:
                here = self._states[key >> 8]
                self._reset()
                key = self._numbers.setdefault(here, 1) << 8
                self._states += [here] * (key > 0)
            known = self._moves.get
            for byte in piece[start:start + self.block]:
                move = known(key | byte)
                if move is None:
                    move = self._move(key | byte)
                ending.append(move)
                key = move >> _TOKEN_BITS
            starts = {len(ending) - self._depth[way & 0xFFFFFFFF] for way in self._states[key >> 8]}
            certain = os.path.commonprefix([self._tokens(ending, at) for at in starts])
            yield certain
            del ending[:sum(map(self._length.__getitem__, certain))]
        yield self._tokens(ending, len(ending))


class _Pieces(dict):
    """Token ids by piece.  A missing piece is encoded and kept; when full,
    only pieces that are asked for again stay."""

    def __init__(self, transducer: Transducer, size: int):
        super().__init__()
        self.transducer = transducer
        self.size = size
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.transducer.encode(piece.encode("utf-8", "replace"))
        if len(piece) < 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Tokenizer:
    """Splits texts by the pattern and encodes each match on its own."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, max_pieces: int = 200_000, max_states: int = 250_000):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._digits = list(map(str, range(self.size)))
        self._split = regex.compile(pattern).findall
        self._split_latin = re.compile(_LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self._split
        self._pieces = _Pieces(Transducer(ranks, max_states), max_pieces)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens are ordinary text."""
        split = self._split if _BEYOND_LATIN.search(text) else self._split_latin
        return list(chain.from_iterable(map(self._pieces.__getitem__, split(text))))

    def joined(self, ids: Iterable[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self._digits.__getitem__, ids))

    def decode(self, ids: list[int], chunk: int = 4096) -> Iterator[str]:
        """Text of ``ids`` piece by piece.  A state machine holds back the
        bytes of a character whose tokens have not all arrived."""
        utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for start in range(0, len(ids), chunk):
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, ids[start:start + chunk])))
        yield utf8.decode(b"", final=True)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's lines; ``path`` names the file or its folder and
    defaults to the folder in TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANK_FILE) if os.path.isdir(path) else path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def tokenizer(rank_lines: bytes, pattern: str = SPLIT_PATTERN, **limits: int) -> Tokenizer:
    """One tokenizer per process, kept between tasks."""
    return Tokenizer(rank_lines, pattern, **limits)


def encode_texts(df: DataFrame, text: str = "text", into: str = "encoded", ranks_path: str | None = None, **limits: int) -> DataFrame:
    """Add a struct column ``into``: ids, n_tokens, ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256 (of the bytes the ids decode to).

    A NULL or empty text has no ids, and digests of nothing.  Rows are encoded
    one by one, so repeated rows and clashing column names (``into`` replaces
    one of its name) do not matter; an empty table stays empty.

    ``limits`` (``max_pieces``, ``max_states``) bound what each Python process
    remembers.  By default that is up to 250 MB; lower bounds take longer."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        own, rows = tokenizer(ranks.value, **limits), []
        for value in texts:
            ids = own.encode(value or "")
            decoded = hashlib.sha256()
            for part in own.decode(ids):
                decoded.update(part.encode())
            rows.append((np.array(ids, np.int32), len(ids), hashlib.sha256(own.joined(ids).encode()).hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return df.withColumn(into, encode(F.col(text)))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests.

    A Python worker holds the texts and ids of a batch several times over, so it
    gets small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(documents)
    return coded.select("doc_id", "encoded.n_tokens", "encoded.ids_sha256", "encoded.decoded_sha256")
