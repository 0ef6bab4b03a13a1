"""Command-line jobs: text files in, text files out.

    spark-submit -m cooccur.apps recommend-friends IN OUT [-n 10] [--all-users] [--partitions P]
    spark-submit -m cooccur.apps association-rules IN OUT --support 100 [--top 15]
    spark-submit -m cooccur.apps word-count IN OUT [--fold-case] [--skip FILE ...]

(or ``python -m cooccur.apps ...`` with a local Spark).  Each job replaces
any previous output at OUT and prints a one-line JSON report.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import graph
from cooccur.operators import itemsets as I
from cooccur.operators import text
from cooccur.plans.basket_jobs import association_rules_from_baskets
from cooccur.session import cut_lineage
from cooccur.sources import textio


def recommend_friends(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = 10,
    partitions: int | None = None,
    all_users: bool = False,
) -> dict:
    """Write ``user<TAB>c1,c2,...`` lines for every user with a candidate; report dropped lines.

    With ``all_users``, every other user with a line of its own gets ``user<TAB>``.
    Malformed lines (a bad user id or friend id) are left out and counted.
    """
    lines = cut_lineage(textio.read_lines(spark, input_path, partitions))
    malformed = graph.adjacency_quarantine(lines).count()
    parsed = graph.parse_adjacency_lines(lines)
    recs = graph.recommend_from_edges(cut_lineage(graph.friend_edges(parsed)), n)
    if all_users:
        recs = graph.with_all_users(recs, parsed)
    textio.write_recommendations(recs, output_path, mode="overwrite")
    return {"malformed_lines": malformed}


def rule_lines(rules: DataFrame) -> DataFrame:
    """Formatted rules of :func:`association_rules_from_baskets`, pair rules first, in rank order."""
    ordered = rules.withColumn("antecedent", F.array_join("antecedent", ", ")).orderBy("size", "rank")
    return textio.format_rules(ordered)


def association_rules(
    spark: SparkSession, input_path: str, output_path: str, support: int, top: int = 15
) -> dict:
    """Write the ``top`` pair rules and then the ``top`` triple rules as text lines."""
    I.check_support(support)
    baskets = textio.read_baskets(spark, input_path)
    rules = cut_lineage(association_rules_from_baskets(baskets, support, top))
    textio.write_lines(rule_lines(rules).coalesce(1), output_path, mode="overwrite")
    counts = {r["size"]: r["count"] for r in rules.groupBy("size").count().collect()}
    return {"pair_rules": counts.get(2, 0), "triple_rules": counts.get(3, 0)}


def word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    case_sensitive: bool = True,
    pattern_files: list[str] | tuple[str, ...] = (),
) -> dict:
    """Write ``word<TAB>count`` lines ordered by word; report the number of tokens counted.

    Pattern files are read once on the driver and travel with the plan; an
    unreadable file or invalid pattern stops the job, naming the file and line.
    """
    lines = textio.read_lines(spark, input_path, with_offsets=False)
    patterns = text.read_pattern_files(spark, list(pattern_files))
    cleaned = text.clean_lines(lines, case_sensitive=case_sensitive, patterns=patterns)
    # Counted as a side metric of the stage that feeds the shuffle, which
    # runs once however often later stages read its output.
    totals = Observation("totals")
    words = text.tokenize(cleaned).observe(totals, F.count(F.lit(1)).alias("input_words"))
    textio.write_word_counts(text.count_tokens(words), output_path, mode="overwrite")
    return {"input_words": int(totals.get["input_words"])}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cooccur.apps")
    jobs = parser.add_subparsers(dest="job", required=True)

    rf = jobs.add_parser("recommend-friends", help="top-N non-friends by mutual friends")
    rf.add_argument("input")
    rf.add_argument("output")
    rf.add_argument("-n", type=int, default=10)
    rf.add_argument("--partitions", type=int, default=None)
    rf.add_argument("--all-users", action="store_true", help="also write users without candidates")

    ar = jobs.add_parser("association-rules", help="top pair and triple rules of session baskets")
    ar.add_argument("input")
    ar.add_argument("output")
    ar.add_argument("--support", type=int, required=True)
    ar.add_argument("--top", type=int, default=15)

    wc = jobs.add_parser("word-count", help="word frequencies of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--fold-case", action="store_true")
    wc.add_argument("--skip", action="append", default=[])

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cooccur-{args.job}").getOrCreate()
    if args.job == "recommend-friends":
        report = recommend_friends(spark, args.input, args.output, args.n, args.partitions, args.all_users)
    elif args.job == "association-rules":
        report = association_rules(spark, args.input, args.output, args.support, args.top)
    else:
        report = word_count(spark, args.input, args.output, not args.fold_case, args.skip)
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())
