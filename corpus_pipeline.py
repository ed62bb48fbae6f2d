"""A document pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)``, where ``docs`` is what the stage before it
kept and ``base`` the table folder, and returns the documents that go on, with the
columns of ``documents``. From the first stage on, a last column numbers the rows, since
``doc_id`` may be null or repeated. It is called ``row_key``, followed by underscores if
``documents`` has that name. Any other columns go along. The last stage returns packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import exact_dedup, near_text, packing, personal_data, quality
from keelson.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~quality.held_out())
    model = quality.fit_quality(docs.where(~quality.held_out()), labels)
    scored = quality.score_quality(docs.select("doc_id", "text", F.struct("*").alias("whole")), model, carry="whole")
    return scored.where(F.col("score") >= quality.ACCEPTED).select(
        "row.*", F.monotonically_increasing_id().alias(key))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text."""
    key = docs.columns[-1]
    kept = exact_dedup.exact_groups(docs, key).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    key = docs.columns[-1]
    kept = near_text.near_duplicates(docs, key).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = personal_data.find_personal_data(docs.select("doc_id", "text", F.struct("*").alias("whole")), carry="whole")
    changed = F.size("spans") > 0  # other documents keep their values, nulls too
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return found.select(*((F.when(changed, new[name]).otherwise(F.col("row")[name]) if name in new else F.col("row")[name])
                          .alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into windows of 4096 tokens."""
    return packing.pack(docs, packing.default_tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
