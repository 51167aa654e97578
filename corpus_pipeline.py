"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, tables_dir).  Its result is written as
Parquet and read again as the next stage's documents, so a lost executor or a
restart never goes back further than one stage.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.near_duplicates import duplicate_groups
from farelake.llm.packing import pack_documents
from farelake.llm.quality import fit_quality, score_quality
from farelake.llm.repetition import judge_repetition
from farelake.sources.checkpoints import materialize


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """The rows of ``docs`` that pass ``verdict`` after ``judge``, whose result columns clash with none of theirs."""
    apart = [name if name == "text" else f"_column_{i}" for i, name in enumerate(docs.columns)]
    return judge(docs.toDF(*apart)).where(verdict).select(*apart).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects.

    Every row is judged by its text alone, so repeated rows and missing ids make no difference.  Null and empty
    texts get the model's base score.
    """
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _judged(docs, lambda rows: score_quality(rows, model), "predicted = 1")


def drop_repetitive_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, null and empty ones included, or mostly repeat themselves."""
    return _judged(docs, judge_repetition, "kept")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest doc_id, rows without an id last.

    Rows are told apart by id and text together, so rows that share an id are judged on their own, and of fully
    equal ones a single one stays.  Rows without words are in no group and all stay.
    """
    key = F.xxhash64("doc_id", "text").alias("_row_key")
    groups = duplicate_groups(docs.select(key.alias("doc_id"), "text")).where("n_shingles > 0")
    groups = materialize(groups.groupBy(F.col("doc_id").alias("_row_key"), "component_id").count())
    named = docs.select(key, "doc_id").distinct().join(groups, "_row_key")
    first = F.min_by("_row_key", F.struct(F.isnull("doc_id"), "doc_id", "_row_key"))
    first = named.groupBy("component_id").agg(first.alias("first"))
    later = groups.join(first, "component_id").where("_row_key <> first").select("_row_key")
    kept = docs.select(key, "*").join(later, "_row_key", "left_anti")
    repeated = materialize(groups.where("count > 1").select("_row_key"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])
        kept = kept.join(repeated, "_row_key", "left_anti").union(once)
    return kept.drop("_row_key")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; a null text is its end marker alone."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", drop_repetitive_texts),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept under the shared checkpoint folder."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
