"""The training-data operators applied to whole tables of a folder, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.domain_score import score_domain
from farelake.llm.host_trust import UrlRule, judge_urls
from farelake.llm.licences import find_licences, known_licences
from farelake.llm.near_duplicates import duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.passages import remove_repeated_passages
from farelake.llm.quality import fit_quality, is_held_out, score_quality
from farelake.llm.repetition import judge_repetition
from farelake.llm.vector_search import nearest_neighbours
from farelake.llm.whitening import fit_whitening, whiten
from farelake.llm.word_encoding import decode_corpus, encode_corpus, token_count
from farelake.plans.tables import read_table

SHARDS = 24
URL_RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL_RULES and its host's standing."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document holds or names."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; checksums of ids and text stand for both."""
    coded = decode_corpus(encode_corpus(read_table(spark, tables_dir, "documents")))
    return coded.select(
        "doc_id", token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to the benchmark's texts than to the corpus at large."""
    return score_domain(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~is_held_out()))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that links between similar texts connect."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by how much of it repeats."""
    return judge_repetition(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences; one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened value on each principal component, one row per value."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    model = fit_whitening(vectors)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    values = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return values.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.array(*map(F.lit, model.explained))[F.col("place")].alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def first_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has; a checksum stands for what is left."""
    stripped = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
