"""I-Match fingerprints: hashes of a document's distinct terms that are neither common nor rare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tripscore.llm.groups import stored

#: Each randomised lexicon keeps 1 / 2**power of the terms.  A thin lexicon still agrees after many edits, the
#: full one after none.
LEXICONS = [0, 1, 2, 3, 4, 5] + 6 * [6] + 12 * [7] + 8 * [8]


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word)))


def lexicon(docs: DataFrame, rarest: float = 0.002, commonest: float = 0.2) -> DataFrame:
    """One row with the terms that occur in a share of ``rarest`` to ``commonest`` of all different documents, sorted.

    Every document is read, but those whose five terms with the smallest hashes are the same count once: copies
    and most near copies.  Otherwise the terms of a text with very many copies would all be too common.  At most (mean terms of a document) / ``rarest`` terms can be that
    common, whatever the size of the corpus, so the row stays small.  A term must be in two documents at least.
    """
    own = docs.where("text is not null").select(terms(F.col("text")).alias("terms"))
    different = own.groupBy(F.xxhash64(F.slice(F.array_sort("terms"), 1, 5))).agg(F.min("terms").alias("terms"))
    # the null that each document adds counts the documents
    counted = stored(different.select(F.explode(F.array_append("terms", F.lit(None))).alias("term")).groupBy("term").count(), "terms")
    total = counted.where("term is null").select("count")
    share = F.col("count") / total.scalar()
    return counted.where(F.col("term").isNotNull() & (F.col("count") >= 2) & (share >= rarest) & (share <= commonest)).agg(
        F.sort_array(F.collect_list("term")).alias("terms"))


def add_fingerprint(docs: DataFrame, known: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add a text's fingerprint: one 32-bit hash in hex for each randomised lexicon, joined by '-'.

    A hash covers the document's distinct terms of that lexicon in sorted order; it is '0' where there are
    none.  A text without any term of the whole lexicon, also an empty one, gets the hash of the text
    itself in each place.  A null text has a null fingerprint.
    """
    def of_lexicon(number: int, power: int) -> Column:
        chosen = F.filter("_kept", lambda term: F.pmod(F.xxhash64(term, F.lit(number)), F.lit(2**power)) == 0) if power else F.col("_kept")
        return F.when(F.size(chosen) == 0, F.lit("0")).otherwise(F.hex(F.shiftrightunsigned(F.xxhash64(chosen), 32)))

    alone = F.array_join(F.array_repeat(F.hex(F.xxhash64(text)), len(LEXICONS)), "-")
    hashes = F.concat_ws("-", *[of_lexicon(number, power) for number, power in enumerate(LEXICONS)])
    return (docs.withColumn("_kept", F.array_intersect(known.scalar(), terms(F.col(text))))  # in the lexicon's order
            .withColumn(name, F.when(F.size("_kept") == 0, alone).when(F.col(text).isNotNull(), hashes)).drop("_kept"))


def likeness(one: str, other: str) -> Column:
    """Share of the lexicons of which either document has terms where both have the same; from 0 to 1."""
    pairs = F.arrays_zip(F.split(one, "-").alias("a"), F.split(other, "-").alias("b"))
    filled = F.filter(pairs, lambda p: (p["a"] != "0") | (p["b"] != "0"))
    return F.size(F.filter(filled, lambda p: p["a"] == p["b"])) / F.size(filled)


def with_next(docs: DataFrame, blocks: int, *columns: str) -> DataFrame:
    """Add ``next_`` and its name for each of ``columns``: its value in the document with the next smaller doc_id.

    The last document gets the first one's.

    Documents are dealt by doc_id into ``blocks`` ranges of about equal size, and the largest of each range
    also goes along with the range above, so that every row finds its successor within its own task and
    each text is moved once.  Rows without doc_id come last.
    """
    shares = [F.lit((i + 1) / blocks) for i in range(blocks)]
    bounds = docs.agg(F.array_distinct(F.percentile_approx("doc_id", F.array(*shares), 100 * blocks)).alias("ends")).first()["ends"] or []
    ends = F.array(*[F.lit(end) for end in bounds]).cast("array<bigint>")
    # range i holds the ids above ends[i - 1] up to ends[i]; ends[i] is therefore the first that its range lists
    own = F.coalesce(F.size(F.filter(ends, lambda end: end < F.col("doc_id"))), F.lit(0))
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(own)
    guest_of = F.when(F.array_contains(ends, F.col("doc_id")), (own + 1) % max(1, len(bounds)))
    places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                                     F.when(guest_of.isNotNull(), F.struct(guest_of.alias("range"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc_nulls_last("doc_id"))
    return (docs.withColumn("_place", F.explode(places)).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not _place.guest").drop("_place"))
