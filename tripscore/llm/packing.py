"""Pack token sequences of documents into windows of one length with little padding."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tripscore.llm.groups import stored
from tripscore.llm.words import text_slices
from tripscore.llm.numbering import number_rows

WINDOW = 2048
#: The tokenizer's own split: contractions, runs of letters, single digits, runs of other signs.  Letters come first, as most pieces are words.
_PIECES = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+").findall
#: The same for lower-case ASCII, in half the time.
_ASCII_PIECES = re.compile(r"[a-z]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^ \t\n\r\f\va-z0-9]+").findall
#: Characters that Python may not put into lower case or normal form as the tokenizer does: a capital sigma, and scripts that still grow.
_UNSETTLED = re.compile("[^\0-\u03a2\u03a4-\u052f\u2000-\u206f\u3000-\u9fff\uac00-\ud7a3]").search
#: Closes each document; also the only id of a document without words.
END_ID = 1


class PieceIds(dict):
    """Little-endian 32-bit ids of the pieces (words, digits, signs) that the tokenizer splits texts into.

    Texts are normalised and split as the tokenizer does it.  The new pieces of many texts are then looked up in one
    call, so that each costs a fraction of a call of its own, and a piece seen before costs next to nothing.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 400_000):
        super().__init__()
        self.normal, self.limit = tokenizer.normalizer.normalize_str, limit
        self.pieces = Tokenizer(tokenizer.model)  # pieces are normalised already
        self.pieces.pre_tokenizer = tokenizer.pre_tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as the tokenizer gives them without special tokens."""
        split = list(map(self.split, texts))
        if len(self) > self.limit:
            self.clear()
        if new := list(set().union(*split).difference(self)):
            coded = self.pieces.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(coded.word_ids), np.arange(len(new)), side="right")
            self.update(zip(new, map(ids.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]

    def split(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_PIECES(text.lower())
        return _PIECES(self.normal(text) if _UNSETTLED(text) else normalize("NFC", text).lower())


@lru_cache(maxsize=1)
def _piece_ids(vocabulary: str) -> PieceIds:
    """Kept by a Python worker for its next tasks, with the pieces that it knows by then."""
    return PieceIds(Tokenizer.from_str(vocabulary))


def cut_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """Encode each whole text, close it with END_ID and cut it at every ``window`` ids.

    Returns per piece ``doc_id``, ``start`` (ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens`` and, with ``keep_ids``, the ``ids``.  A null or empty
    text is one piece with END_ID.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = SparkContext.getOrCreate().broadcast(file.read())
    schema = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _piece_ids(vocabulary.value), END_ID.to_bytes(4, "little")
        for batch in text_slices(batches, most_bytes=2_000_000):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), known.encode([text or "" for text in batch.column("text").to_pylist()])):
                ids += end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start:start + 4 * window]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            *columns, pieces = zip(*rows)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            if keep_ids:
                ends = np.cumsum([0, *columns[2]])
                arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(arrays)])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece a place: adds ``sequence_id`` and ``offset`` (gapless from 0 within a sequence).

    Minimum bin slack: the pieces of each length are counted, and from these counts, at most ``window``
    numbers whatever the corpus, fillings are planned (``plan_fillings``).  Pieces are numbered within
    their length, which tells each one its filling and its place there.
    """
    spark = pieces.sparkSession
    numbered = number_rows(pieces, ["length", "doc_id", "start"])
    counts = {r["length"]: (r["first"], r["n"]) for r in
              numbered.groupBy("length").agg(F.min("position").alias("first"), F.count("*").alias("n")).collect()}
    places, used, sequences = [], Counter(), 0
    for times, filling in plan_fillings({length: n for length, (_, n) in counts.items()}, window):
        offset = 0
        for length, copies in filling:
            first = counts[length][0] + used[length]
            places.append((length, first, first + times * copies, copies, sequences, offset))
            used[length] += times * copies
            offset += copies * length
        sequences += times
    places = spark.createDataFrame(places, "length int, first long, beyond long, copies int, sequence long, begin long")
    turn = F.col("position") - F.col("first")
    return (numbered.join(F.broadcast(places), "length").where("position >= first and position < beyond")
            .withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("copies")))
            .withColumn("offset", F.col("begin") + turn % F.col("copies") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def plan_fillings(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fillings (times, [(length, copies), ...]) that use up ``counts`` pieces of each length.

    Each filling holds the longest piece left and the other lengths whose sum comes closest to the
    window.  Which sums can be reached is kept as the bits of one number per length; the copies are
    found by going back from the best sum.  A filling is repeated while its pieces last, so the number
    of steps depends on the different lengths, not on how many pieces there are.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    fillings = []
    while left:
        longest = next(iter(left))
        room = window - longest
        reached, steps = 1, []
        for length, n in left.items():
            n = min(n - (length == longest), room // length)
            taken = 1
            while n > 0:  # copies in lots of 1, 2, 4, ...: each number of copies is a sum of lots
                lot = min(taken, n)
                steps.append((length, lot, reached))
                reached |= reached << lot * length & (1 << room + 1) - 1
                n, taken = n - lot, taken * 2
            if reached >> room:
                break
        total, filling = reached.bit_length() - 1, Counter({longest: 1})
        for length, lot, before in reversed(steps):
            if not before >> total & 1:
                filling[length] += lot
                total -= lot * length
        times = min(left[length] // copies for length, copies in filling.items())
        for length, copies in filling.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        fillings.append((times, sorted(filling.items(), reverse=True)))
    return fillings


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """All documents as pieces with their place in a sequence of at most ``window`` ids."""
    return pack(stored(cut_pieces(docs, tokenizer_path, window, keep_ids), "pieces"), window)
