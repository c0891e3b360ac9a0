"""Language of a text by a small convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripscore.llm.groups import sample_by_hash, stored
from tripscore.llm.words import text_slices

#: Bytes in a window, and how many windows make a batch.
WINDOW, BATCH = 256, 64
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Classes of bytes: a-z, one for all other ASCII, one for each byte of a longer UTF-8 character.
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """Byte classes of the whole lower-case text in rows of WINDOW; the last row is filled up with class 0."""
    codes = _CLASS[np.frombuffer(text.lower().encode(), np.uint8)]
    rows = np.zeros((-(-len(codes) // WINDOW), WINDOW), dtype=np.uint8)
    rows.ravel()[:len(codes)] = codes
    return rows


class ByteNetwork:
    """Filters of several widths over a window, their maxima over all places, and a softmax over languages.

    A filter of width w adds one number for each of its w bytes, looked up by place and byte class;
    that is a convolution over one-hot bytes.
    """

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (width, CLASSES, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def maxima(self, rows: np.ndarray, places_too: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Of each window: the highest value of each filter (and a 1) and, if asked for, the places where they are."""
        best, places = [], []
        for table in self.tables:
            count = WINDOW - len(table) + 1
            values = table[0][rows[:, :count]]
            for place in range(1, len(table)):
                values += table[place][rows[:, place:place + count]]
            if places_too:
                places.append(values.argmax(axis=1))
            best.append(values.max(axis=1))
        return np.maximum(np.concatenate([*best, np.ones((len(rows), 1), np.float32)], axis=1), 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([_softmax(self.maxima(rows[i:i + BATCH])[0] @ self.out) for i in range(0, len(rows), BATCH)])

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 700, rate: float = 0.01, seed: int = 4) -> "ByteNetwork":
        """Adam on the cross-entropy; the gradient reaches a filter only at the place of its maximum."""
        rng = np.random.default_rng(seed)
        parts = [*self.tables, self.out]
        means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        while step < steps:
            order = rng.permutation(len(rows))
            for start in range(0, min(len(rows), (steps - step) * BATCH), BATCH):
                chosen = order[start:start + BATCH]
                hidden, places = self.maxima(rows[chosen], places_too=True)
                error = _softmax(hidden @ self.out)
                error[np.arange(len(chosen)), labels[chosen]] -= 1
                error /= len(chosen)
                back = (error @ self.out.T) * (hidden > 0)
                gradients = []
                for i, (table, place) in enumerate(zip(self.tables, places)):
                    gradient, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                    for offset in range(len(table)):
                        codes = np.take_along_axis(rows[chosen], place + offset, axis=1)
                        np.add.at(gradient[offset], (codes, np.arange(FILTERS)), own)
                    gradients.append(gradient)
                step += 1
                for part, gradient, mean, square in zip(parts, [*gradients, hidden.T @ error], means, squares):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, most: int = 1500) -> ByteNetwork | None:
    """Fit a network to rows (text, lang), None if there are none.

    For each language it learns from up to ``most`` windows, taken from as many different texts picked by hash; that bound
    is all that reaches the driver.  Rows whose text or lang is null don't count.
    """
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - WINDOW) * (F.pmod(F.xxhash64("text"), F.lit(100)) / 100)).cast("int"))
    usable = labelled.where("text is not null and lang is not null").select("lang", F.substring("text", middle, F.lit(WINDOW)).alias("text"))
    usable = stored(usable.distinct(), "windows")
    texts = [(lang, text) for lang, count in usable.groupBy("lang").count().orderBy("lang").collect()
             for (text,) in sample_by_hash(usable.where(F.col("lang") == lang).select("text"), "text", most, count).collect()]
    texts = [(lang, windows(text)[:1]) for lang, text in texts if any(map(str.isalpha, text))]
    if not texts:
        return None
    languages = sorted({lang for lang, _ in texts})
    return ByteNetwork(languages).fit(np.concatenate([rows for _, rows in texts]), np.array([languages.index(lang) for lang, _ in texts]))


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score: the language with the highest mean probability over all windows of the text.

    A text that is null or has no letter gets 'und' and score 0, and so does every text without a network.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=1_000_000):
            names, scores = _languages(batch.column("text").to_pylist(), network)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_recognised(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with a score of ``least`` or more; no row is moved for it.

    Without a network no language can be told, and all documents with letters are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most_bytes=1_000_000):
            texts = batch.column("text").to_pylist()
            if network:
                yield batch.filter(pa.array(_languages(texts, network)[1] >= least))
            else:
                yield batch.filter(pa.array([any(map(str.isalpha, text or "")) for text in texts]))

    return docs.mapInArrow(run, docs.schema)


def _languages(texts: list[str | None], network: ByteNetwork | None) -> tuple[list[str], np.ndarray]:
    known = [i for i, text in enumerate(texts) if network and text and any(map(str.isalpha, text))]
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if known:
        rows = [windows(texts[i]) for i in known]
        starts = np.cumsum([0, *map(len, rows)])
        means = np.add.reduceat(network.probabilities(np.concatenate(rows)), starts[:-1]) / np.diff(starts)[:, None]
        scores[known] = np.minimum(means.max(axis=1), 1)
        for i, best in zip(known, means.argmax(axis=1)):
            names[i] = network.languages[best]
    return names, scores
