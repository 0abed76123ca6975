"""Encoding texts to word-level BPE ids by backtracking over longest matches, and decoding them.

BPE's result for a word is the only split into tokens in which every two neighbours are
compatible, that is, in which merging the two neighbours' characters by the merge rules gives
those two tokens again. So the encoder takes the longest token at each place, found by an
Aho-Corasick automaton, keeps it if the pair with the token before is compatible, and otherwise
tries the next shorter token or steps back. Each pair is judged once and kept in a table, and the
work is linear in the word's length.

Words recur, so each Python worker keeps the ids of the white-space-separated chunks it has met,
up to a fixed number. The texts never leave their Spark partition: there is no shuffle.

Null and empty texts give no ids and an empty decoded text. Rows are kept as they are, repeated
ones too; every input column can be carried along.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from trialguard.llm.memory import kept_between_tasks, released_after
from trialguard.llm.vocabulary import WORD_END, WORD_VOCABULARY, parse, token_bytes, vocabulary_text

#: Pieces of a normalised text, as the vocabulary's file gives them; white space is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: str.split() also splits at these four control characters, which are no white space in Unicode.
CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
UNICODE_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
#: Chunks whose ids a Python worker keeps at most during a task, about 200 bytes each.
KEPT_CHUNKS = 600_000
#: Bytes of ids and decoded text in an Arrow batch, about.
BATCH_BYTES = 8 << 20
#: The library's own composition of letters, which orders a few rare marks in another way than Python's.
NORMALISED = NFC().normalize_str
#: A word's end is written as a space, which no piece holds.
END = " "


class BacktrackingEncoder:
    """Exact BPE ids of single pieces of text.

    >>> encoder.encode_piece("thing")
    [1351]
    """

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        def plain(token: str) -> str:
            end = token.endswith(WORD_END) and token != WORD_END
            return token_bytes(token.removesuffix(WORD_END) if end else token).decode("latin-1") + END * end

        self._id = {plain(t): i for t, i in sorted(ids.items(), key=lambda x: -x[1])}
        ends = [(t[0], END) for t in self._id if len(t) == 2 and t[1] == END]  # words' ends join the last character first
        self._merged: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for left, right in [*ends, *((plain(a), plain(b)) for a, b in merges)]:
            pair = self._id[left], self._id[right]
            self._merged[pair] = self._id[left + right]
            self._parts[self._id[left + right]] = pair
        self._rank = {token: n for n, token in enumerate(self._parts)}
        self._text = {i: t for t, i in self._id.items()}
        self._length = {i: len(t) for t, i in self._id.items()}
        self._shorter: dict[int, int | None] = {}
        self._automaton = ahocorasick.Automaton()
        for text, i in self._id.items():
            self._automaton.add_word(text, i)
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}

    def _judge(self, left: int, right: int) -> bool:
        """Whether merging the characters of both tokens leaves the border between them.

        The merges inside each token are undone from the last one on; the border falls if at some
        moment the two tokens that touch it could merge before the next merge of either side.
        """
        rank, merged, parts = self._rank, self._merged, self._parts
        until = len(rank) + 1
        while True:
            joined = merged.get((left, right))
            if joined is not None and rank[joined] < until:
                return False
            of_left, of_right = rank.get(left, -1), rank.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                until, left = of_left, parts[left][1]
            else:  # of equal merges the one further left comes first, so the border's own ties win
                until, right = of_right + 1, parts[right][0]

    def _is_compatible(self, left: int, right: int) -> bool:
        if len(self._compatible) > 2_000_000:
            self._compatible.clear()
        known = self._compatible[left, right] = self._judge(left, right)
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest other token that this one begins with."""
        text = self._text[token]
        found = next((i for n in range(len(text) - 1, 0, -1) if (i := self._id.get(text[:n])) is not None), None)
        self._shorter[token] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece (without white space)."""
        text = (piece if piece.isascii() else piece.encode().decode("latin-1")) + END
        known, shorter, length, longest = self._compatible.get, self._shorter, self._length, self._automaton.iter_long
        found: list[int] = []
        dead: set[int] = set()  # places from which no compatible split goes on
        at, end, last = 0, len(text), None
        matches = longest(text)
        while at < end:
            token, stepped = next(matches)[1], False
            while True:
                if last is None:
                    fits = True
                else:
                    fits = known((last, token))
                    if fits is None:
                        fits = self._is_compatible(last, token)
                if fits and not (dead and at + length[token] in dead):
                    break
                stepped = True
                token = shorter[token] if token in shorter else self._next_shorter(token)
                while token is None:
                    dead.add(at)
                    token = found.pop()
                    at -= length[token]
                    last = found[-1] if found else None
                    token = shorter[token] if token in shorter else self._next_shorter(token)
            found.append(token)
            last = token
            at += length[token]
            if stepped:
                matches = longest(text, at)
        return found


class ChunkIds(dict):
    """Ids, as little-endian unsigned 32-bit integers, of chunks without white space."""

    def __init__(self, encoder: BacktrackingEncoder):
        self._encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        # below this letter nothing combines, and letters and words are the same for all libraries
        plain = chunk.isascii() or max(chunk) < "\u0250"
        text = chunk if plain else NORMALISED(chunk)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        pieces = [text] if plain and text.isalpha() else PIECES.findall(text) or [""]
        ids = self._of_piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self._of_piece, pieces))
        self[chunk] = ids
        return ids

    def _of_piece(self, piece: str) -> bytes:
        """A piece is a chunk, too, so other chunks with it, such as a word before a comma, share its ids."""
        ids = self.get(piece)
        if ids is None:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            ids = self[piece] = array("I", self._encoder.encode_piece(piece)).tobytes()
        return ids


class Decoder:
    """Text of ids, from one string of all tokens and the offset at which each begins.

    The vocabulary names no decoder, so tokens are written as they are, with a space between.
    """

    def __init__(self, tokens: dict[str, int]):
        by_id = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            by_id[i] = token.encode() + b" "
        self._start = np.concatenate([[0], np.cumsum([len(t) for t in by_id])]).astype(np.int32)
        self._letters = np.frombuffer(b"".join(by_id), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of little-endian unsigned 32-bit ids."""
        out = []
        every = np.frombuffer(ids, "<u4")
        for at in range(0, len(every), 1 << 16):
            some = every[at : at + (1 << 16)]
            start = self._start[some]
            length = self._start[some + 1] - start
            begins = np.cumsum(length, dtype=np.int32) - length
            out.append(self._letters[np.repeat(start - begins, length) + np.arange(length.sum(), dtype=np.int32)].tobytes())
        return b"".join(out)[:-1]


class WordTokenizer:
    """Whole texts to ids and back, as the vocabulary's file defines it."""

    def __init__(self, vocabulary: str):
        ids, merges, special = parse(vocabulary)
        self._chunks = ChunkIds(BacktrackingEncoder(ids, merges))
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.decode = Decoder(ids | special).decode

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens' strings give their id."""
        if not text:
            return b""
        if self._specials and any(t in text for t in self._special):
            return b"".join(self._special.get(part) or self._words(part) for part in self._specials.split(text))
        return self._words(text)

    def forget(self) -> None:
        """Drop the ids of the chunks met so far, to free their memory between tasks."""
        self._chunks.clear()

    def _words(self, text: str) -> bytes:
        chunks = [c for c in UNICODE_SPACES.split(text) if c] if any(c in text for c in CONTROLS) else text.split()
        return b"".join(map(self._chunks.__getitem__, chunks))


@kept_between_tasks
@lru_cache(1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def tokenizer_on_executors(docs: DataFrame, vocabulary_path: str | None) -> Callable[[], WordTokenizer]:
    """A function for tasks that gives the worker's tokenizer; the file is read once, on the driver."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path, WORD_VOCABULARY))
    return lambda: _tokenizer(sent.value)


def encode_and_decode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Each text's token ids, and the text that decoding these ids gives.

    Returns the id column, `ids` (binary: little-endian unsigned 32-bit integers) and `decoded`
    (string), one row per input row.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    tokenizer = tokenizer_on_executors(docs, vocabulary_path)
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer()
        for batch in batches:
            first, ids, decoded, size = 0, [], [], 0
            for n, text in enumerate(batch.column(1), 1):
                ids.append(own.encode(text.as_py()))
                decoded.append(own.decode(ids[-1]))
                size += len(ids[-1]) + len(decoded[-1])
                if size >= BATCH_BYTES or n == batch.num_rows:
                    columns = [batch.column(0).slice(first, n - first), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, [id_column, "ids", "decoded"])
                    first, ids, decoded, size = n, [], [], 0
        own.forget()

    return rows.mapInArrow(released_after(run, keep=_tokenizer), f"`{id_column}` {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the decoded text."""
    return encode_and_decode(docs, vocabulary_path=vocabulary_path).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
