"""Source differences against sums over every term and source, worked out one by one."""

from __future__ import annotations

import random
import re

from cooccur.llm.divergence import source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def expected(rows, min_documents=3, top_terms=200):
    documents = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, text, lang, source, _ in rows]
    documents = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]) for lang, source, terms in documents]
    found = []
    for lang in {lang for lang, *_ in documents}:
        own = [(source, terms) for of, source, terms in documents if of == lang]
        sources = sorted({source for source, _ in own})
        every = {term for _, terms in own for term in terms}
        kept = [term for term in every if sum(term in terms for _, terms in own) >= min_documents]
        counts = {s: {k: sum(terms.count(k) for source, terms in own if source == s) for k in kept} for s in sources}
        counts[None] = {k: sum(counts[s][k] for s in sources) for k in kept}
        share = {
            s: {k: 1 + 10**9 * (n + 1) // (sum(of.values()) + len(kept)) for k, n in of.items()} for s, of in counts.items()
        }
        for s in sources:
            pairs = [(t, sum((share[s][k] - share[t][k]) ** 2 // share[t][k] for k in kept)) for t in sources if t != s]
            more = [k for k in kept if counts[s][k] and share[s][k] > share[None][k]]
            terms = [(k, (share[s][k] - share[None][k]) ** 2 // share[None][k]) for k in more]
            for part, values in (("pair", pairs), ("term", terms)):
                values.sort(key=lambda row: (-row[1], row[0].encode()))
                found += [(lang, s, part, *row, rank) for rank, row in enumerate(values, 1) if part == "pair" or rank <= top_terms]
    return sorted(found)


def test_matches_sums_over_all_terms(spark):
    rng = random.Random(5)
    words = ["The", "the", "ÉTÉ", "été", "x1y", "don't", "日本", "a"] + [f"{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90)]
    rows = []
    for k in range(300):
        text = " ".join(rng.choices(words, [1 / (n + 1) for n in range(len(words))], k=rng.randrange(30)))
        rows += [(k, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "c", None]), "own")] * rng.choice([1, 1, 1, 4])
    rows += [(900, "the same text", "en", "a", "own")] * 200
    rows += [(1000, None, "en", "silent", "own"), (1001, "once only", "fr", "a", "own"), (1002, "", "fr", "b", "own")]
    found = source_divergences(spark.createDataFrame(rows, SCHEMA), top_terms=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows, top_terms=20)


def test_long_text_and_empty_table(spark):
    rows = [(k, "ab cd ef " * 100_000 + source, "en", source, None) for k, source in enumerate("aab")]
    assert sorted(map(tuple, source_divergences(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    assert source_divergences(spark.createDataFrame([], SCHEMA)).isEmpty()
