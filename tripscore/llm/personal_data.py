"""Personal data in texts: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

from tripscore.llm.tagger import BiLstmCrf
from tripscore.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
#: The patterns besides e-mail addresses.  An IP address can only start where a run of digits does; said so, a long run is read once.
PATTERNS = {"ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
            "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
            "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
#: An e-mail address before its @, read from right to left, and from the @ on.
BEFORE_AT, FROM_AT = re.compile(r"[A-Za-z0-9._%+-]*"), re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Every kind of span holds a digit or an @; texts and stretches without one hold no span.
ANCHOR = re.compile(r"[0-9@]")
#: Characters in a window of the tagger, how far windows are apart, and how far from an anchor they reach.
WINDOW, STEP, REACH = 64, 32, 24
#: ASCII characters have a class each, all others share one.
CLASSES = 129
Span = tuple[str, int, int]


def passes(kind: str, text: str) -> bool:
    """The checks on a match: parts of an IP address up to 255, 12-19 digits with a Luhn sum, 9-15 digits."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(_up_to_255(part) for part in text.split("."))
    if kind == "card":
        if not 12 <= len(digits) <= 19:
            return False
        doubled = [int(d) * 2 for d in digits[-2::-2]]
        return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _up_to_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def email_places(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, found from each @, so that no stretch of text is read twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - BEFORE_AT.match(text[free:at][::-1]).end()
        rest = FROM_AT.match(text, at) if start < at else None
        if rest:
            yield start, rest.end()
        free = rest.end() if rest else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; a match that fails its check is dropped."""
    found = []
    if ANCHOR.search(text):
        found = [("email", *place) for place in email_places(text)]
        for kind, pattern in PATTERNS.items():
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if passes(kind, m.group())]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def example_windows(count: int = 3000, seed: int = 8) -> tuple[list[str], np.ndarray]:
    """Made-up windows with labelled spans, in spellings that the patterns know and others, and look-alikes.

    Tags: 0 outside, then for each kind one for a span's first character and one for the others.
    """
    rng = np.random.default_rng(seed)
    letters = lambda low, high: "".join(rng.choice(list("aaeeiionnrrsstthldcumgpbwfvyéüñ"), rng.integers(low, high)))
    number = lambda size: "".join(map(str, rng.integers(0, 10, size)))
    pick = lambda *options: options[rng.integers(len(options))]

    def email() -> str:
        return f"{pick(letters(3, 9), letters(3, 7) + '.' + number(2))}{pick('@', '@', ' @ ', '(at)@')}{pick('mail' + number(1), letters(3, 8))}{pick('.', '.', ' . ')}{pick('example.com', 'org', 'net', 'de')}"

    def card() -> str:
        gap = pick("", "", " ", "-", ".", "/")
        return gap.join([pick("4", "5", "3") + number(3), number(4), number(4), number(4)])

    def phone() -> str:
        area, first, last = pick("(%s)", "%s", "%s") % number(3), number(3), number(4)
        return pick("+1 ", "+1 ", "", "", "001 ", "+49 ") + pick(" ", "-", ".").join([area, first, last])

    makers = {"email": email, "card": card, "phone": phone,
              "ip": lambda: pick(".", ".", " . ", "[.]").join(str(rng.integers(1, 256)) for _ in range(4))}
    other = [lambda: f"version {number(1)}.{number(1)}.", lambda: f"password={number(3)}a{number(4)}bc{number(2)}", lambda: number(pick(1, 2, 4, 5)),
             lambda: f"AKIA{number(2)}BD{number(1)}EW", lambda: f"{pick('19', '20')}{number(2)}-{number(2)}-{number(2)}", lambda: f"@{letters(4, 9)}",
             lambda: f"{number(2)}:{number(2)}", lambda: f"{number(1)},{number(3)}.{number(2)}", lambda: f"token = \"{number(4)}f{number(2)}ab{number(3)}\""]
    texts, tags = [], np.zeros((count, WINDOW), dtype=np.int64)
    for row in range(count):
        text, spans = " ".join(letters(1, 9) for _ in range(14))[rng.integers(0, 12):], []
        for _ in range(pick(1, 1, 2)):
            kind = pick(*KINDS, None, None)
            piece, at = (makers[kind] if kind else pick(*other))(), rng.integers(0, 45)
            at = text.find(" ", at) + 1
            if all(at >= end or at + len(piece) <= start for _, start, end in spans) and not any(start >= at for _, start, _ in spans):
                text = text[:at] + piece + pick(" ", " ", ". ", ", ") + text[at:]
                if kind:
                    spans.append((kind, at, at + len(piece)))
        texts.append(text[:WINDOW])
        for kind, start, end in spans:
            tags[row, start:end] = 2 * KINDS.index(kind) + 2
            if start < WINDOW:
                tags[row, start] -= 1
    return texts, tags


def codes(texts: list[str]) -> np.ndarray:
    """Character classes in rows of WINDOW, filled up with spaces."""
    found = np.frombuffer("".join(t.ljust(WINDOW) for t in texts).encode("utf-32-le"), "<u4").reshape(-1, WINDOW)
    return np.minimum(found, CLASSES - 1).astype(np.intp)


@cache
def trained_tagger() -> BiLstmCrf:
    """The tagger, fitted to the made-up windows; the same in every process that fits it."""
    texts, tags = example_windows()
    return BiLstmCrf(CLASSES, 2 * len(KINDS) + 1).fit(codes(texts), tags)


def window_starts(text: str) -> list[int]:
    """Overlapping windows over every stretch of text within REACH characters of an anchor."""
    starts, covered = [], 0
    for match in ANCHOR.finditer(text):
        if not starts or match.end() + REACH > covered:
            begin = max(0, match.start() - REACH)
            starts.append(max(begin, starts[-1] + STEP) if starts and begin < covered else begin)
            covered = starts[-1] + WINDOW
    return starts


def tagged_spans(texts: list[str], tagger: BiLstmCrf, batch: int = 200) -> list[list[Span]]:
    """What the tagger finds in each text.

    Where windows overlap, a character takes the tag from the window in which it stands further from an
    edge; spans are then read from the tags of the whole text, so one that crosses windows is whole.
    """
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    tags = [np.zeros(len(text), dtype=np.int8) for text in texts]
    depth = [np.zeros(len(text), dtype=np.int8) for text in texts]
    inside = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.int8)
    for first in range(0, len(places), batch):
        part = places[first:first + batch]
        for (i, start), found in zip(part, tagger.decode(codes([texts[i][start:start + WINDOW] for i, start in part]))):
            own = slice(start, min(start + WINDOW, len(texts[i])))
            size = own.stop - own.start
            deeper = inside[:size] > depth[i][own]
            tags[i][own][deeper], depth[i][own][deeper] = found[:size][deeper], inside[:size][deeper]
    return [_read(text, own) for text, own in zip(texts, tags)]


def _read(text: str, tags: np.ndarray) -> list[Span]:
    kinds = (tags.astype(int) + 1) // 2
    cuts = np.flatnonzero(np.r_[True, (kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1), True])
    found = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start and len(tags) and kinds[start]:
            kind, piece = KINDS[kinds[start] - 1], text[start:end]
            start, end = start + len(piece) - len(piece.lstrip(" ,.;:")), end - len(piece) + len(piece.rstrip(" ,.;:"))
            if _plausible(kind, text[start:end]):
                found.append((kind, int(start), int(end)))
    return found


def _plausible(kind: str, text: str) -> bool:
    """Looser than the patterns in spelling, as strict in what a span must hold."""
    digits = re.findall(r"[0-9]+", text)
    if kind == "email":
        return re.search(r"\w\W*@\s?\w+\s?\.\s?\w", text) is not None
    if kind == "ip":
        return len(digits) == 4 and all(map(_up_to_255, digits))
    return not re.search(r"[^\W\d_]|[=@_]", text) and (passes("card", text) if kind == "card" else 10 <= len("".join(digits)) <= 15)


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of each whole text: arrays of (kind, start, end) in code points, end exclusive.

    ``base`` is what the patterns find; ``spans`` adds what the tagger finds elsewhere, such as other
    spellings of a number.  Both are in the order of start, then kind.  The tagger reads overlapping
    windows around every digit and @: no kind of span can do without one.  A null text counts as empty; each
    row that goes in gives one row.
    """
    tagger = SparkContext.getOrCreate().broadcast(trained_tagger())
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            base = [pattern_spans(text) for text in texts]
            every = [merge(own, more) for own, more in zip(base, tagged_spans(texts, tagger.value))]
            as_array = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_array(base), as_array(every)], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def merge(base: list[Span], more: list[Span]) -> list[Span]:
    """All of ``base`` and what of ``more`` overlaps none of it."""
    places = sorted((start, end) for _, start, end in base)
    starts, reached = [start for start, _ in places], [0, *accumulate((end for _, end in places), max)]
    added = [s for s in more if reached[bisect_left(starts, s[2])] <= s[1]]
    return sorted([*base, *added], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as [email]; other texts stay as they are."""
    tagger = SparkContext.getOrCreate().broadcast(trained_tagger())
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = tagged_spans([text or "" for text in texts], tagger.value)
            masked = [text and _masked(text, merge(pattern_spans(text), more)) for text, more in zip(texts, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def _masked(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
