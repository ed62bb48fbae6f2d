"""Find licence texts and notices by digest.

Texts are brought to one canonical form (case, punctuation, copyright lines and
equivalent spellings), so that a known licence has one digest however it was
typeset. Whole texts, and their lines each taken whole, are then hash-joined to the digests of
known licences. Built-in functions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.licence_texts import LICENCES

# Spellings that licence texts use for the same word, as (variant, canonical).
EQUIVALENT_SPELLINGS = (
    ("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"), ("organisation", "organization"), ("authorisation", "authorization"),
    ("authorised", "authorized"), ("favour", "favor"), ("fulfilment", "fulfillment"), ("copyright holder", "copyright owner"),
    ("https:", "http:"), ("&", " and "),
)


# A line that names the holder of the rights, which differs between copies of a licence, or leaves room for the name.
COPYRIGHT_LINE = r"^(?:c )?copyright (?:c |\d{4}\b|yyyy\b)|^c \d{4}\b|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower-case words one space apart, no copyright or empty lines."""
    text = F.lower(text)
    for variant, canonical in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    lines = F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~F.regexp_like(line, F.lit(COPYRIGHT_LINE)))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_digests(licences: DataFrame) -> DataFrame:
    """Distinct ``digest`` and ``licence`` of a table (``licence``, ``text``); a shared digest takes the first name."""
    return (licences.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("text"))
            .where("text != ''").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence")))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every whole text: the id, ``text_digest``, ``licence`` and ``notices``.

    ``known`` comes from ``known_digests``. ``licence`` names the known licence that the
    entire text is, else null. ``notices`` lists, by name, the known licences that entire
    lines state (empty if none). Texts without words have a null digest and match nothing.
    One row comes back per input row, also where ids are null or repeated. Other columns are
    not carried. Only lines that match are regrouped by row, as distinct names, so neither long
    texts nor common notices gather in a task.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        canonical_lines(F.coalesce(F.col(text_col), F.lit(""))).alias("lines"))
    whole = F.when(F.size("lines") > 0, digest(F.array_join("lines", " ")))
    parts = texts.select("row", "id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), whole.alias("digest"))),
        F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest"))))).alias("part"))
    found = parts.select("row", "id", "part.*").join(known, "digest", "left").where("whole or licence is not null")
    return found.groupBy("row", "id").agg(
        F.min(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")).drop("row") \
        .withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Known licences that documents are or state, for every document."""
    licences = spark.createDataFrame(list(LICENCES), "licence string, text string")
    # One row per entry of a fixed list, so it may go to every task.
    return find_licences(spark.read.parquet(f"{base}/documents.parquet"), F.broadcast(known_digests(licences)))
