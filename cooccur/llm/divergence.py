"""How the vocabulary of each source differs from that of the others in its language.

Equal texts of a language are collapsed to one with its number of copies in every
source.  Each is split into terms once, and its counts are added as often as it has
copies.  That leaves a sparse table of terms by sources.

Every source gives every term a share of a billion, smoothed so that none is zero.
Two sources differ by the sum of ``(p - q)² / q`` over all terms.  Most terms are missing
in most sources, and all that are missing share one ``p``.  So the sum starts as if both
sources lacked every term, and is corrected for the terms that they have.

All arithmetic is in whole numbers, so the results do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooccur.session import store_table

WHOLE = 1_000_000_000
SHARE_BITS = 30  # a share is WHOLE + 1 at most
CHARS_AT_ONCE = 1 << 24
PAIRS_AT_ONCE = 1_000_000
#: Terms are runs of letters and of anything outside ASCII; A-Z count as a-z.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def coded_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the term number of every term, and all different terms."""
    folded = pa.array([text.encode().translate(FOLDED) for text in texts], pa.large_binary())
    words = pc.ascii_split_whitespace(folded.cast(pa.large_string()))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    term, terms = coded.indices.to_numpy(), coded.dictionary
    filled = term != terms.index("").as_py()  # white space at the ends leaves empty strings
    return text[filled], term[filled].astype(np.int64), terms


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies``, its number of rows per source, of all different texts.

    Texts are told apart by 128 bits of hashes.  Copies are counted and dropped before
    the shuffle, so a text that fills a third of all rows reaches no task in bulk.
    """
    key = ("lang", "first_hash", "second_hash")
    rows = documents.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text"))
    ).withColumns({"first_hash": F.xxhash64("text"), "second_hash": F.xxhash64(F.lit(1), "text")})
    copies = rows.groupBy(*key, "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy(*key).agg(F.collect_list(F.struct("source", "copies")).alias("copies"))
    return rows.groupBy(*key).agg(F.any_value("text").alias("text")).join(copies, list(key)).select("lang", "text", "copies")


class Numbers(dict):
    """Numbers of values in the order in which they are first asked for."""

    def __missing__(self, value):
        self[value] = number = len(self)
        return number


def firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``term``, how many documents have it, and how often it occurs in which sources."""
    langs, sources = Numbers(), Numbers()
    texts: list[str] = []
    copies: list[tuple[int, int, int, int]] = []  # text, language, source, copies

    def rows() -> pa.RecordBatch:
        # A key for every term of a text, then one for every term, language and source.
        text, term, terms = coded_terms(texts)
        key = np.sort(text * len(terms) + term)
        start = firsts(key)
        text, term = np.divmod(key[start], max(len(terms), 1))
        times = np.diff(np.append(start, len(key)))
        of, lang, source, copied = np.array(copies, np.int64).T
        begin = np.searchsorted(of, text)
        owners = np.searchsorted(of, text, side="right") - begin
        at = np.repeat(np.arange(len(text)), owners)
        owner = np.arange(len(at)) - np.repeat(np.cumsum(owners) - owners, owners) + begin[at]
        key = (lang[owner] * len(terms) + term[at]) * len(sources) + source[owner]
        order = np.argsort(key)
        key, copied = key[order], copied[owner[order]]
        entry = firsts(key)
        row = firsts(key[entry] // len(sources))
        lang, term = np.divmod(key[entry[row]] // len(sources), max(len(terms), 1))
        offsets = pa.array(np.append(row, len(entry)), pa.int32())
        names = pa.array(list(sources), pa.string()).take(pa.array(key[entry] % len(sources)))
        counts = pa.array(np.add.reduceat(times[at[order]] * copied, entry) if len(entry) else entry)
        table = {
            "lang": pa.array(list(langs), pa.string()).take(pa.array(lang)),
            "term": terms.take(pa.array(term)).cast(pa.string()),
            "documents": pa.array(np.add.reduceat(copied, entry[row]) if len(row) else row),
            "sources": pa.ListArray.from_arrays(offsets, names),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
        for used in (langs, sources, texts, copies):
            used.clear()
        return pa.RecordBatch.from_pydict(table)

    waiting = 0
    for batch in batches:
        for row in batch.to_pylist():
            lang = langs[row["lang"]]
            copies += ((len(texts), lang, sources[own["source"]], own["copies"]) for own in row["copies"])
            texts.append(row["text"])
            waiting += len(row["text"])
            if waiting >= CHARS_AT_ONCE:
                yield rows()
                waiting = 0
    if texts:
        yield rows()


def kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang``, ``term``, ``sources`` and ``counts`` of the terms in enough documents of a language."""
    schema = "lang string, term string, documents long, sources array<string>, counts array<long>"
    counted = distinct_texts(documents).mapInArrow(counted_terms, schema).repartition("lang", "term")
    # A row's number of documents goes with its first source, so that it counts once.
    entries = counted.select(
        "lang", "term", "documents", F.posexplode(F.arrays_zip("sources", "counts")).alias("at", "own")
    ).select("lang", "term", "own.*", F.when(F.col("at") == 0, F.col("documents")).otherwise(0).alias("documents"))
    entries = entries.groupBy("lang", "term", "sources").agg(
        F.sum("counts").alias("count"), F.sum("documents").alias("documents")
    )
    rows = entries.groupBy("lang", "term").agg(
        F.collect_list(F.struct("sources", "count")).alias("own"), F.sum("documents").alias("documents")
    )
    return rows.filter(F.col("documents") >= min_documents).select(
        "lang", "term", F.col("own.sources").alias("sources"), F.col("own.count").alias("counts")
    )


@dataclass
class Vocabulary:
    """A language's sources, the occurrences of kept terms in each, and the number of those terms."""

    sources: pd.Index
    totals: np.ndarray
    terms: int


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(WHOLE * (count + 1) / (total + terms))``, by long division with three digits at a time."""
    rest, whole = count + 1, total + terms
    share = rest // whole
    for _ in range(3):
        rest = rest % whole * 1000
        share = share * 1000 + rest // whole
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def source_differences(vocabulary: Vocabulary, row: np.ndarray, source: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The differences of all sources from all others, summed over the terms of some rows.

    The arrays hold the row, source and count of every entry that is not zero, by row.
    """
    missing = shares(np.zeros_like(vocabulary.totals), vocabulary.totals, vocabulary.terms)
    neither = difference(missing[:, None], missing)
    share = shares(count, vocabulary.totals[source], vocabulary.terms)
    sums = neither * len(np.unique(row))
    # Entries with the same source and share are corrected together.
    alike, times = np.unique(source << SHARE_BITS | share, return_counts=True)
    own, p = alike >> SHARE_BITS, alike & (1 << SHARE_BITS) - 1
    np.add.at(sums, own, times[:, None] * (difference(p[:, None], missing) - neither[own]))
    np.add.at(sums.T, own, times[:, None] * (difference(missing, p[:, None]) - neither[:, own].T))
    # Both corrections are wrong where both sources have the term.
    first = np.searchsorted(row, row)
    length = np.searchsorted(row, row, side="right") - first
    ends = np.cumsum(length)
    start = 0
    while start < len(row):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - length[start] + PAIRS_AT_ONCE)))
        part = slice(start, stop)
        a = np.repeat(np.arange(start, stop), length[part])
        b = np.arange(len(a)) - np.repeat(ends[part] - length[part] - ends[start] + length[start], length[part])
        b += np.repeat(first[part], length[part])
        s, t = source[a], source[b]
        both = difference(share[a], share[b]) - difference(share[a], missing[t])
        both += neither[s, t] - difference(missing[s], share[b])
        np.add.at(sums, (s, t), both)
        start = stop
    return sums


def source_divergences(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    Rows of the part ``pair`` give the difference from every other source (``item``) of the
    language.  Those of the part ``term`` give the ``top_terms`` terms that the source uses
    more than its language as a whole.  Only terms in ``min_documents`` documents of the
    language count.

    Nulls in ``text``, ``lang`` and ``source`` count as empty strings, and repeated rows as
    documents of their own.  A source without terms is still compared; without any kept
    term, all sources of a language differ by 0.  An empty table gives no rows.
    """
    kept = store_table(kept_terms(documents, min_documents), "source-terms")
    groups = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    entries = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("own"))
    totals = entries.groupBy("lang", F.col("own.sources").alias("source")).agg(F.sum("own.counts").alias("total"))
    groups = store_table(groups.join(totals, ["lang", "source"], "left").fillna(0, "total"), "source-totals")
    terms = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}
    # The result has a row for every two sources, so the sources alone are few enough to share.
    vocabularies = {
        lang: Vocabulary(pd.Index(own["source"]), own["total"].to_numpy(np.int64), terms.get(lang, 0))
        for lang, own in groups.orderBy("lang", "source").toPandas().groupby("lang")
    }
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)

    def parts(batch: pd.DataFrame) -> Iterator[tuple[str, Vocabulary, pd.Series, tuple[np.ndarray, ...]]]:
        for lang, rows in batch.groupby("lang"):
            vocabulary = shared.value[lang]
            row = np.repeat(np.arange(len(rows)), rows["counts"].map(len))
            source = vocabulary.sources.get_indexer(np.concatenate(rows["sources"].to_numpy()))
            yield lang, vocabulary, rows["term"], (row, source, np.concatenate(rows["counts"].to_numpy()))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, vocabulary, _, entries in parts(batch):
                sums[lang] = sums.get(lang, 0) + source_differences(vocabulary, *entries)
        for lang, values in sums.items():
            names = shared.value[lang].sources
            source, item = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pd.DataFrame(
                {"lang": lang, "source": names[source], "item": names[item], "value": values[source, item]}
            )

    def stand_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, vocabulary, terms, (row, source, count) in parts(batch):
                everywhere = np.zeros(len(terms), np.int64)
                np.add.at(everywhere, row, count)
                p = shares(count, vocabulary.totals[source], vocabulary.terms)
                q = shares(everywhere, vocabulary.totals.sum(), vocabulary.terms)[row]
                more = p > q
                yield pd.DataFrame(
                    {
                        "lang": lang,
                        "source": vocabulary.sources[source[more]],
                        "item": terms.to_numpy()[row[more]],
                        "value": difference(p[more], q[more]),
                    }
                )

    schema = "lang string, source string, item string, value long"
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    sums = kept.mapInPandas(compare, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.filter("source != item").join(sums, ["lang", "source", "item"], "left").fillna(0, "value")
    ranked_terms = kept.mapInPandas(stand_out, schema).withColumn("rank", F.row_number().over(order))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .withColumn("part", F.lit("pair"))
        .select(*columns)
        .union(ranked_terms.filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )
