"""The operators of this subpackage applied to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.bpe import default_tokenizer_path, load_vocabulary, with_tokenized_text
from cooccur.llm.divergence import source_divergences
from cooccur.llm.inner_products import largest_products, scaled_integers
from cooccur.llm.jaccard import Similarity, similar_documents
from cooccur.llm.language import fit_languages, with_language
from cooccur.llm.lines import without_repeated_lines
from cooccur.llm.mixing import with_copies
from cooccur.llm.pages import with_main_text
from cooccur.llm.periods import with_periodic_runs
from cooccur.llm.permutations import nearest_neighbours, permutation_index
from cooccur.llm.quality import fit_quality, with_quality
from cooccur.llm.sharding import with_shards
from cooccur.llm.toxicity import fit_toxicity, with_toxicity
from cooccur.llm.vectors import finite
from cooccur.session import store_table
from cooccur.sources.tables import table_path

PREDICTED_FROM = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the last fifth is held out."""
    documents = _table(spark, sf_dir, "documents")
    model = fit_languages(documents.filter(_fold(5) != 0))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is good text, learnt from four fifths of the labels."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, _table(spark, sf_dir, "labels").filter(_fold(5) != 0))
    return with_quality(documents, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, sf_dir, "labels").filter(_fold(4) != 2))
    return with_toxicity(documents, model).select(
        "doc_id",
        (_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight 3, 1, 2 takes."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return with_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page."""
    return with_main_text(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def largest_integer_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others, in whole numbers."""
    vectors = _table(spark, sf_dir, "embeddings").filter(finite(F.col("embedding")))
    return largest_products(
        vectors.select("vec_id", scaled_integers(F.col("embedding")).alias("embedding")), F.col("vec_id") % 50 == 0
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours by cosine of every fiftieth vector among all others."""
    index = store_table(permutation_index(_table(spark, sf_dir, "embeddings")), "permutation-index")
    return nearest_neighbours(index, index.filter(F.col("vec_id") % 50 == 0))


def token_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token ids and decoded again, with digests of both to compare copies by."""
    vocabulary = load_vocabulary(tokenizer or default_tokenizer_path())
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_tokenized_text(documents, vocabulary).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_table(spark, sf_dir, "documents"), Similarity(words=3, percent=90))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document after all but the first of its lines' occurrences in the corpus are gone."""
    return without_repeated_lines(_table(spark, sf_dir, "documents")).select("doc_id", "text")


def shard_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffle over 16 shards, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return with_shards(_table(spark, sf_dir, "documents"), shards=16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and by which terms."""
    return source_divergences(_table(spark, sf_dir, "documents"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document's most repetitive passage, and digests of all of them and of the text without repeats."""
    found = with_periodic_runs(documents.select("doc_id", "text"))
    # Exponents are compared as fractions; runs come by start and period, so the first of equal ones stays.
    most = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
