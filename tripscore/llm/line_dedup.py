"""Repeated and nearly repeated lines, across all documents."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tripscore.llm.groups import connected_components, differing, in_meetings, leading, local_components, stored, whole_groups, with_slot_sizes
from tripscore.llm.words import Remembered, mixed, text_slices

#: Places in a line's sketch; each holds the first of its words in one random order, as 16 bits.
SKETCH = 32
_ORDERS = np.random.default_rng(7).integers(1, 2**32, SKETCH, dtype=np.uint32) | np.uint32(1)
#: Lines meet if they agree in the three places of one of these rows; no two rows share more than one place.
MEETINGS = np.array([(i, (i + step) % SKETCH, (i + 3 * step) % SKETCH) for step, starts in ((1, range(0, 32, 4)), (5, range(1, 29, 4))) for i in starts])
#: Lines that meet are compared as texts if the short forms of their sketches differ in this many places at most.
DIFFERING = 20
#: A word comes first twice as often for each letter more, up to this many times: short words are in most lines and tell little.
DOUBLINGS = 5


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """Keep one occurrence of each line, and of each group of lines that differ by small edits.

    Lines are compared in lower case with single spaces.  Equal lines always belong together.  Lines of
    ``min_words`` words or more are also linked if their edit similarity 1 - distance / length of the
    longer is at least ``similarity``.  Candidates are lines that share many words: of the lines with up to a fifth of their words edited, more than 9 in 10 are found.
    Of each connected group the occurrence with the smallest doc_id, then line number, stays.

    Returns the columns of ``docs`` with ``text`` made of the lines that stay, and adds ``n_lines``,
    the lines with text before, and ``dropped``, the numbers (from 0) of the lines that went; they replace columns of ``docs``
    with these names.  Lines without text stay as they are and a null text stays null.  Rows with a null doc_id are kept whole.
    Rows that repeat a doc_id count as one document: the same lines go from each.
    """
    lines = stored(_lines(docs, min_words), "lines")
    texts = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
                   .withColumn("id", F.monotonically_increasing_id()), "line-texts")
    groups = connected_components(_similar(docs, texts, _meeting(lines.where("sketch is not null"), similarity), similarity))
    grouped = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "first", F.coalesce("component", "id").alias("component"))
    joined = groups.join(texts, groups["node"] == texts["id"]).groupBy("component").agg(F.min("first").alias("stays"))
    stays = grouped.join(joined, "component", "left").select("key", F.coalesce("stays", "first").alias("stays"))
    # stored, so that Spark knows its size and moves the texts only if it is too large to broadcast
    gone = stored(lines.select("key", "doc_id", "line").join(stays, "key").groupBy("doc_id").agg(
        F.count_distinct("line").alias("_lines"),
        F.sort_array(F.collect_set(F.when(F.struct("doc_id", "line") != F.col("stays"), F.col("line")))).alias("_gone")), "dropped-lines")
    kept = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_gone, i)), '\\n')")
    return (docs.drop("n_lines", "dropped").join(gone, "doc_id", "left")
            .withColumn("text", F.when(F.size("_gone") > 0, kept).otherwise(F.col("text")))
            .select(*(c for c in docs.columns if c not in ("n_lines", "dropped")), F.coalesce("_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("_gone", F.array().cast("array<int>")).alias("dropped")))


def normalised(line: str) -> str:
    return " ".join(line.lower().split())


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line with text: where it is, and of its normalised form a 128-bit key, the length and, from ``min_words`` on, the sketch.

    A task leaves out the sketches of lines that it has lately seen, so that a very frequent line has few.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Remembered(lambda key: False)
        for batch in text_slices(batches, most_bytes=1_000_000):
            ids, places, keys, chars, new, found = [], [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for place, line in enumerate((text or "").split("\n")):
                    if parts := line.lower().split():
                        joined = " ".join(parts)
                        key = xxhash.xxh3_128_digest(joined)
                        ids.append(doc_id)
                        places.append(place)
                        keys.append(key)
                        chars.append(len(joined))
                        new.append(len(parts) >= min_words and not seen[key])
                        if new[-1]:
                            seen[key] = True
                            found.append(joined)
            rows = sketches(found)
            short, rows = iter(shortened(rows)), iter(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(keys, pa.binary()), pa.array(chars, pa.int32()),
                 pa.array([next(rows).tobytes() if x else None for x in new], pa.binary()),
                 pa.array([next(short).tobytes() if x else None for x in new], pa.binary())],
                ["doc_id", "line", "key", "chars", "sketch", "short"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        lines, "doc_id long, line int, key binary, chars int, sketch binary, short binary")


def word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hash and number of letters of each word of normalised lines, worked out from all their bytes at once."""
    letters = np.frombuffer(f"{' '.join(lines)} ".encode(), np.uint8)
    ends = np.flatnonzero(letters == ord(" ")) + 1
    starts = np.r_[0, ends[:-1]]
    factors = mixed(np.arange(1, (ends - starts).max() + 1, dtype=np.uint64))
    places = np.arange(len(letters)) - np.repeat(starts, ends - starts)
    hashes = mixed(np.add.reduceat(letters * factors[places], starts)) >> np.uint64(32)
    return hashes.astype(np.uint32), np.add.reduceat((letters & 0xC0) != 0x80, starts, dtype=np.int64) - 1


def sketches(lines: list[str], most_letters: int = 1_000_000) -> np.ndarray:
    """One row of SKETCH places per normalised line; two lines agree in a place with a chance equal to the weight of the words they have in common.

    Lines of about ``most_letters`` together are worked on at a time, as their words take many times the memory of the text.
    """
    places = np.empty((len(lines), SKETCH), dtype=np.uint16)
    part = np.cumsum([len(line) for line in lines]) // most_letters
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lines)] if lines else []
    for first, end in zip(bounds, bounds[1:]):
        hashes, letters = word_hashes(lines[first:end])
        doublings = np.minimum(letters - 1, DOUBLINGS).astype(np.uint32)
        starts = np.r_[0, np.cumsum([line.count(" ") + 1 for line in lines[first:end]])[:-1]]
        for i, order in enumerate(_ORDERS):
            places[first:end, i] = np.minimum.reduceat(hashes * order >> doublings, starts) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return places


def shortened(places: np.ndarray) -> np.ndarray:
    """The last four bits of each place: a quarter of the size, and still enough to tell similar lines from others."""
    halves = (places & 15).astype(np.uint8)
    return halves[:, ::2] << 4 | halves[:, 1::2]


def _meeting(lines: DataFrame, similarity: float, block_rows: int = 1000) -> DataFrame:
    """Sets of lines to compare as texts, as (node, among): the hashed key of a line and a number for each set that it is in.

    A set holds lines of one bucket that similar sketches and fitting lengths connect; lines that meet in several buckets
    mostly form the same set again, which counts once.  Only the lines that share a bucket fetch the short forms of their
    sketches.  Full buckets are compared in pairs of blocks, spread over tasks.
    """
    place = lambda i: F.substring("sketch", int(2 * i + 1), 2)
    buckets = F.array(*(F.xxhash64(F.lit(i), *map(place, places)) for i, places in enumerate(MEETINGS)))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["meeting"]):
            short, codes, chars = _words(frame["short"]), frame["code"].to_numpy(), frame["chars"].to_numpy()
            leader, sizes = np.arange(len(codes)), np.diff(bounds)
            twos = bounds[:-1][sizes == 2]
            near = (differing(short[twos], short[twos + 1], width=4) <= DIFFERING) & _fit(chars[twos], chars[twos + 1], similarity)
            leader[twos[near] + 1] = twos[near]
            for group in np.flatnonzero(sizes > 2):
                part = slice(bounds[group], bounds[group + 1])
                leader[part] = part.start + local_components(_alike(short[part], chars[part], similarity))
            sets = np.zeros(len(codes), np.uint64)
            np.add.at(sets, leader, mixed(codes.view(np.uint64)))  # the same for the same lines, in any order
            found = np.bincount(leader, minlength=len(codes))[leader] > 1
            yield pd.DataFrame({"node": codes, "among": sets[leader].view(np.int64)})[found]

    coded = lines.select(F.xxhash64("key").alias("code"), "sketch", "short", "chars")
    dealt = in_meetings(with_slot_sizes(coded.select(F.explode(buckets).alias("bucket"), "code"), "bucket", block_rows), "bucket", "code", block_rows)
    everyone = Window.partitionBy("meeting")
    shared = (dealt.withColumns({"least": F.min("code").over(everyone), "most": F.max("code").over(everyone)})
              .where("least < most").select("meeting", "code").distinct())
    # the lines that meet grow with the corpus, so none of them is broadcast
    rows = shared.join(coded.select("code", "short", "chars").dropDuplicates(["code"]).hint("merge"), "code")
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(compare, "node long, among long").distinct()


def _words(short) -> np.ndarray:
    return np.frombuffer(b"".join(short), np.uint64).reshape(len(short), -1)


def _fit(one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines of these lengths can have the edit similarity at all."""
    return np.minimum(one, other) >= similarity * np.maximum(one, other) - 1e-9


def _alike(short: np.ndarray, chars: np.ndarray, similarity: float) -> np.ndarray:
    """For each two lines, whether their sketches and lengths allow the edit similarity."""
    return (differing(short[:, None], short, width=4) <= DIFFERING) & _fit(chars[:, None], chars, similarity)


def _similar(docs: DataFrame, texts: DataFrame, near: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect the lines of each set of ``near`` whose edit similarity suffices."""
    members = near.groupBy("node").agg(F.collect_list("among").alias("among"))
    wanted = stored(members.join(texts.withColumn("node", F.xxhash64("key")), "node").groupBy(F.col("first.doc_id").alias("doc_id"))
                    .agg(F.collect_list(F.struct("first.line", "id", "among")).alias("wanted")), "wanted-lines")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                parts = (text or "").split("\n")
                rows += [{**place, "text": normalised(parts[place.pop("line")])} for place in places if place["line"] < len(parts)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("among", pa.list_(pa.int64())), ("text", pa.string())]))

    # documents without such lines drop out before the texts move, if the list of the others is small enough for a broadcast
    rows = (docs.select("doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi").join(wanted, "doc_id").select("text", "wanted")
            .mapInArrow(pick, "id long, among array<long>, text string"))

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["meeting"]):
            ids, lines = frame["id"].to_numpy(), frame["text"].tolist()
            ones, others = _candidates(lines, [frozenset(sets) for sets in frame["before"]], bounds, similarity)
            leaders = ids[_linked_lines(lines, ones, others, similarity)]
            yield pd.DataFrame({"a": ids, "b": leaders})[ids != leaders]

    # two lines are compared in the first of the sets that hold both; a document that is there twice brings its lines twice
    return (rows.select("id", "text", "among", F.explode("among").alias("meeting"))
            .select("id", "text", "meeting", F.filter("among", lambda other: other < F.col("meeting")).alias("before")).repartition("meeting")
            .dropDuplicates(["meeting", "id"]).sortWithinPartitions("meeting")
            .mapInPandas(verify, "a long, b long"))


def _candidates(lines: list[str], before: list[frozenset], bounds: np.ndarray, similarity: float, most_pairs: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines of the same set whose sketches and lengths allow the edit similarity and that have no set ``before`` in common."""
    chars = np.fromiter(map(len, lines), np.int64, len(lines))
    short = _words(shortened(sketches(lines)))
    later = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(lines)) - 1  # lines that follow in the set
    part, found = np.cumsum(later) // most_pairs, [np.zeros((2, 0), int)]
    for rows in np.split(np.arange(len(lines)), np.flatnonzero(np.diff(part)) + 1):
        ones = np.repeat(rows, later[rows])
        others = ones + 1 + np.arange(len(ones)) - np.repeat(np.cumsum(later[rows]) - later[rows], later[rows])
        near = (differing(short[ones], short[others], width=4) <= DIFFERING) & _fit(chars[ones], chars[others], similarity)
        ones, others = ones[near], others[near]
        new = np.array([before[i].isdisjoint(before[j]) for i, j in zip(ones.tolist(), others.tolist())], bool)
        found.append(np.stack([ones[new], others[new]]))
    return tuple(np.concatenate(found, axis=1))


def _linked_lines(lines: list[str], ones: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """The smallest line each line is connected to by similar pairs among ``ones`` and ``others``, which are sorted.

    Each line is compared with one other first, then with two, four and so on; pairs already connected drop out.
    """
    leaders, links, share = np.arange(len(lines)), [np.zeros((2, 0), int)], 1
    words, chars = [line.split(" ") for line in lines], np.array([len(line) for line in lines])
    while len(ones):
        starts = np.flatnonzero(np.r_[True, ones[1:] != ones[:-1]])
        now = np.arange(len(ones)) - np.repeat(starts, np.diff(np.r_[starts, len(ones)])) < share
        one, other = ones[now], others[now]
        most = (1 - similarity) * np.maximum(chars[one], chars[other]) + 1e-9
        near = np.array([edits_by_word(words[i], words[j], limit) <= limit for i, j, limit in zip(one.tolist(), other.tolist(), most.tolist())], bool)
        far = np.flatnonzero(~near)
        near[far] = edit_distances([lines[i] for i in one[far]], [lines[j] for j in other[far]], most[far]) <= most[far]
        links.append(np.stack([one[near], other[near]]))
        leaders = leading(len(lines), *np.concatenate(links, axis=1))
        left = ~now & (leaders[ones] != leaders[others])
        ones, others, share = ones[left], others[left], 2 * share
    return leaders


def edits_by_word(a: list[str], b: list[str], most: float) -> int:
    """Letters to edit if whole words are replaced, left out or put in: never fewer than the edit distance, and quick to count.

    Stops counting above ``most``.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b) and edits <= most:
        if a[i] != b[j]:
            if a[i + 1:i + 2] == [b[j]]:
                edits += len(a[i]) + 1
                i += 1
                continue
            if b[j + 1:j + 2] == [a[i]]:
                edits += len(b[j]) + 1
                j += 1
                continue
            edits += max(len(a[i]), len(b[j]))
        i += 1
        j += 1
    return edits + sum(len(word) + 1 for word in a[i:] + b[j:])


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """1 - Levenshtein distance / length of the longer; 0 if that is less than ``least``."""
    longest = max(len(a), len(b), 1)
    most = (1 - least) * longest + 1e-9
    distance = edit_distances([a], [b], np.array([most]))[0]
    return 1 - distance / longest if distance <= most else 0.0


def edit_distances(ones: list[str], others: list[str], most: np.ndarray, cells: int = 60_000) -> np.ndarray:
    """Levenshtein distance of each pair of texts, or any larger number than its ``most`` if it is above that.

    Pairs of about the same length are worked on together, as many as have about ``cells`` cells of the distance table in one step.
    """
    distances = np.empty(len(ones))
    pairs = [_differing_parts(a, b) for a, b in zip(ones, others)]
    chars = np.array([(len(a), len(b)) for a, b in pairs]).reshape(-1, 2)
    # edits that leave the middle of the table for more cells than this can't come back in time
    off = np.abs(chars[:, 0] - chars[:, 1])
    reach = (np.minimum(most, chars.max(axis=1)) + off) // 2 + 1
    distances[off > most] = np.inf
    order = np.lexsort((reach, chars.sum(axis=1)))
    order = order[off[order] <= most[order]]
    while len(order):
        widths = np.maximum.accumulate(reach[order])
        count = max(1, int(np.count_nonzero((widths + 1) * np.arange(1, len(order) + 1) <= cells)))
        part, order = order[:count], order[count:]
        distances[part] = _table_ends([pairs[i] for i in part], chars[part], most[part], int(widths[count - 1]))
    return distances


def _differing_parts(a: str, b: str) -> tuple[str, str]:
    """Both texts without their common start and end."""
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    return a[:len(a) - end], b[:len(b) - end]


def _table_ends(pairs: list[tuple[str, str]], chars: np.ndarray, most: np.ndarray, width: int) -> np.ndarray:
    """The last cell of each pair's distance table, worked out along its diagonals i + j, up to ``width`` cells off the middle i = j."""
    width += width % 2
    half, last = width // 2, int(chars.sum(axis=1).max())
    rows = max((last + width) // 2, int(chars.max())) + half + 3
    letters = np.zeros((2, len(pairs), rows), np.uint32)
    letters[1] = 1  # no letter of a text, and another one than in the first texts
    for place, (a, b) in enumerate(pairs):
        letters[0, place, half + 1:half + 1 + len(a)] = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), np.uint32) + 2
        letters[1, place, half + 1:half + 1 + len(b)] = np.frombuffer(b.encode("utf-32-le", "surrogatepass"), np.uint32) + 2
    kind = np.uint16 if last < 30_000 and letters.max() < 2**16 else np.uint32
    letters, far = letters.astype(kind), np.iinfo(kind).max // 2
    down, back = np.ascontiguousarray(letters[0].T), np.ascontiguousarray(letters[1].T[::-1])
    # cells of even diagonals, and of odd ones with a border on both sides
    even, odd = np.full((width + 1, len(pairs)), far, kind), np.full((width + 2, len(pairs)), far, kind)
    even[half] = 0
    spare, one = np.empty_like(even), np.ones_like(even)  # whole arrays, as numpy is slower with single numbers
    ends, found, places = chars.sum(axis=1), np.full(len(pairs), float(far)), np.arange(len(pairs))
    found[ends == 0] = 0
    done = np.count_nonzero(ends == 0)  # pairs come in the order of their ends
    for step in range(1, last + 1):
        cells, beside, unlike = (odd[1:-1], even, spare[1:]) if step % 2 else (even, odd, spare)
        i, j = (step - width + step % 2) // 2, (step + width - step % 2) // 2
        np.bitwise_xor(down[i + half:i + half + len(cells)], back[rows - 1 - j - half:rows - 1 - j - half + len(cells)], out=unlike)
        np.minimum(unlike, one[:len(cells)], out=unlike)
        cells += unlike
        np.minimum(beside[:-1], beside[1:], out=unlike)
        unlike += one[:len(cells)]
        np.minimum(cells, unlike, out=cells)
        while done < len(ends) and ends[done] == step:
            found[places[done]] = cells[(chars[done, 0] - chars[done, 1] + width - step % 2) // 2, done]
            done += 1
        if step % 64 == 0:
            open_ = (ends > step) & (np.minimum(even.min(axis=0), odd.min(axis=0)) <= most)
            if not open_.any():
                break
            if 2 * np.count_nonzero(open_) < len(open_):
                down, back, even, odd, spare, one = (np.ascontiguousarray(each[:, open_]) for each in (down, back, even, odd, spare, one))
                ends, chars, most, places, done = ends[open_], chars[open_], most[open_], places[open_], 0
    return found
