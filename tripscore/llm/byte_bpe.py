"""Byte-level BPE: texts to token ids and back, for rank files of the tiktoken kind."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame

from tripscore.llm.words import Remembered, text_slices

#: The pattern that cuts a text into pieces for these rank files; merges never cross a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (= ids) from a file of ``base64 rank`` lines; read where the job is started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: White space next to a space: there a text can't be cut before the space.
_WIDE_SPACE = re.compile(r"\s | \s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder(Remembered):
    """Ids of texts as little-endian 32-bit integers; those of frequent words and pieces are remembered.

    No piece of the split pattern reaches over a single space between other characters except as its
    first character, so a text is cut there first, and the key of an entry is what follows the space.

    Bytes are handled as text in which each byte is the Latin-1 character of that number, as the
    automaton that finds the tokens wants them.

    The ids of a piece are those that merging the adjacent pair of lowest rank again and again would
    give, found without merging: a sequence of tokens is that result exactly if each two adjacent tokens
    are what their joined bytes encode to.  So the longest token that fits its left neighbour is tried
    first at each place, then shorter ones, and a place from which no token fits is never tried again,
    which keeps the work linear.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__(lambda word: self.encode_pieces(" " + word))
        self.pieces = regex.compile(pattern).findall
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.of_piece = Remembered(self.encode_piece, 300_000)
        self.fitting = Remembered(lambda pair: self.longest_fitting(*pair))
        self.apart = Remembered(lambda pair: self.stays_apart(*pair))
        self.halves = Remembered(self.split, len(ranks))
        self.found, self.most_bytes = ahocorasick.Automaton(), max(map(len, ranks), default=0)
        for token in self.ranks:
            self.found.add_word(token, True)

    def encode(self, text: str) -> bytes:
        first, *rest = _SINGLE_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return b"".join([self.encode_pieces(first), *map(self.__getitem__, rest)])

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.of_piece.__getitem__, self.pieces(text)))

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, self.tokens(piece if piece.isascii() else piece.encode().decode("latin-1"))))

    def tokens(self, piece: str) -> list[str]:
        if piece in self.ranks:
            return [piece]
        fitting, known, most = self.fitting, self.found.longest_prefix, self.most_bytes
        tokens, left, place, size, dead = [], "", 0, len(piece), set()
        start = piece[:known(piece[:most])]
        while True:
            token = fitting[left, start]
            end = place + len(token)
            if not token:
                dead.add(place)
                token = tokens.pop()
                place -= len(token)
                left, start = tokens[-1] if tokens else "", token[:-1]
            elif end in dead:
                start = token[:-1]
            else:
                tokens.append(token)
                if end == size:
                    return tokens
                ahead = piece[end:end + most]
                left, place, start = token, end, ahead[:known(ahead)]

    def longest_fitting(self, left: str, start: str) -> str:
        """The longest token that begins ``start`` and stays apart from ``left``; empty if none does."""
        tokens = (start[:n] for n in range(len(start), 0, -1) if start[:n] in self.ranks)
        return next((token for token in tokens if self.apart[left, token]), "")

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        Undo the merges of both tokens, latest first: no pair across the border may have had its turn earlier.

        Of pairs with the same rank the leftmost is merged first: one inside ``left`` comes before one
        across the border, and that before one inside ``right``.
        """
        if self.halves[right] is None or left and self.halves[left] is None:
            return False
        turn = len(self.ranks)
        while left and right:
            if self.ranks.get(left + right, turn) < turn:
                return False
            of_left = self.ranks[left] if len(left) > 1 else -1
            of_right = self.ranks[right] if len(right) > 1 else -1
            if of_left == of_right == -1:
                break
            if of_left > of_right:
                turn, left = of_left, self.halves[left][1]
            else:
                turn, right = of_right + 1, self.halves[right][0]
        return True

    def split(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes ``token``; None if merging its bytes never makes it."""
        if len(token) == 1:
            return token, ""
        parts = self.merged(token, self.ranks[token])
        return tuple(parts) if len(parts) == 2 else None

    def merged(self, piece: str, below: int) -> list[str]:
        """Merge the adjacent pair of lowest rank, the leftmost first, while that rank is ``below`` a limit."""
        parts = list(piece)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ``tokens``, the ids of the whole text without special tokens.

    A null text counts as empty; an empty text has no tokens.  One row comes out per row that goes in,
    also for repeated rows and a null doc_id.  The vocabulary is sent once to each executor: its size is
    that of the rank file, whatever the documents.
    """
    ranks = SparkContext.getOrCreate().broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value, pattern)
        for batch in text_slices(batches):
            found = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``bytes`` to rows with ``tokens``: the bytes that they stand for, UTF-8 text if whole texts were encoded.

    Null tokens count as none; an id outside the vocabulary is an error.
    """
    ranks = SparkContext.getOrCreate().broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [b"".join(map(token_of, row.values.to_numpy().tolist() if row.is_valid else ())) for row in part.column("tokens")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "bytes"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, bytes binary")
