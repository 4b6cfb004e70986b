"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir), where `docs` is all that the stage
before it kept, and returns the documents it keeps with the same columns; the
last one adds `copies`, how often a document is in the mix. Between stages
the documents are written as Parquet to the cluster's shared folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm.decontaminate import leaked_passages
from vaultlens.llm.language_id import predict_language, train_language_model
from vaultlens.llm.mixing import balanced_mix
from vaultlens.llm.names import free_name
from vaultlens.llm.pii import redact
from vaultlens.llm.simhash import near_duplicates
from vaultlens.session import materialize, shared_dir


def _named(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a new column, and its name, which tells rows with equal or null ids apart by their text."""
    row = free_name(docs, "_row")
    return docs.withColumn(row, F.md5(F.concat_ws(":", "doc_id", F.coalesce("text", F.lit(""))).cast("binary"))), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and those no known language fits."""
    return docs.where(~predict_language(F.col("text"), train_language_model(docs))["rejected"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first row of each group of near copies."""
    # Rows may repeat as a whole, so here each one gets a number, stored with it.
    row = free_name(docs, "_row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    first = near_duplicates(rows, shingle=3, distance=2, key=row).where(F.col(row) == F.col("component_id")).select(row)
    return rows.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    rows, row = _named(docs)
    leaked = leaked_passages(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key=row)
    return rows.join(leaked.select(row).distinct(), row, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts, and brings `n_chars` up to date."""
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents, some more than once, so that forms, languages and sources get their weights.

    `copies` replaces a column of that name.
    """
    rows, row = _named(docs.drop("copies"))
    mix = balanced_mix(rows, key=row).select(row, "copies").dropDuplicates([row])
    return rows.join(mix, row).drop(row)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
