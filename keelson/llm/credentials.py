"""Find credentials, and tell live-looking ones from examples by who else has them.

Patterns find candidates. Digests of the candidates are then counted over the whole corpus:
a value that many owners share was copied from some manual or sample, while one that a
single owner has, and that looks random, may open a door. Built-in functions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.hot_keys import join_totals
from keelson.session import cut_lineage

# Per kind: a pattern, the group that holds the secret itself, and the fewest characters of a secret.
# Assigned values, cloud access keys, and long hexadecimal strings.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, "live")
RANDOM_CHARACTERS = 8  # different characters that a random value has at least; placeholders have fewer
OWNERS = 1  # a value that more owners have is taken for an example


def matches(text: Column, kind: str) -> Column:
    """An array with a struct for each match of a kind: its number, the characters before and in it, and its secret."""
    pattern, group, shortest = PATTERNS[kind]
    # A text is the pieces between the matches and the matches in turn. The piece after the last match has no partner.
    parts = F.arrays_zip(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))

    def describe(part: Column, i: Column) -> Column:
        before, whole, secret = (part[str(at)] for at in range(3))
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(before).alias("gap"), F.length(whole).alias("size"),
            F.length(secret).alias("secret"), (F.length(secret) >= shortest).alias("valid"),
            (F.size(F.array_distinct(F.split(secret, ""))) >= RANDOM_CHARACTERS).alias("random"),
            F.sha2(secret.cast("binary"), 256).alias("digest"))

    found = F.transform(F.filter(parts, lambda part: part["1"].isNotNull()), describe)
    return F.when(F.regexp_like(text, F.lit(pattern)), found)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                     repository_col: str = "doc_id") -> DataFrame:
    """Credentials in every whole text: the id and ``spans`` (array of start, end, kind, owners, repositories).

    Positions count characters, end exclusive. Next to the kinds of ``PATTERNS``, matched
    from the left without overlap, a ``live`` span marks each secret that looks random and
    that one owner alone has. ``owners`` and ``repositories`` say how many different ones have
    the secret; unknown ones count as one.

    One row comes back per input row, repeated rows included; a null text counts as empty and
    has no spans. Other columns are not carried. Only candidates are shuffled, as digests, and
    a value found everywhere doesn't gather in a task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<kind:string,i:int,gap:int,size:int,secret:int,valid:boolean,random:boolean,digest:string>>")
    found = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        F.concat(*(F.coalesce(matches(text, kind), none) for kind in PATTERNS)).alias("found")))

    order = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(order).cast("int")
    secrets = cut_lineage(found.select("row", "id", "owner", "repository", F.explode("found").alias("match"))
                          .select("row", "id", "owner", "repository", "match.*").withColumn("end", end).where("valid"))
    shared = cut_lineage(secrets.groupBy("digest", "owner", "repository").agg(F.count("*").alias("uses"))
                         .groupBy("digest", "owner").agg(F.count("*").alias("repositories"), F.sum("uses").alias("uses"))
                         .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                                F.sum("uses").alias("uses")))

    def span(kind: Column, size: str) -> Column:
        return F.struct((F.col("end") - F.col(size)).alias("start"), F.array_position(F.lit(list(KINDS)), kind).alias("place"),
                        "end", kind.alias("kind"), "owners", "repositories")

    live = F.when(F.col("random") & (F.col("owners") <= OWNERS), span(F.lit("live"), "secret"))
    spans = join_totals(secrets, shared, "digest", "uses").select(
        "row", "id", F.explode(F.array_compact(F.array(span(F.col("kind"), "size"), live))).alias("span"))
    listed = F.transform(F.array_sort(F.collect_set("span")), lambda s: s.dropFields("place"))
    with_spans = spans.groupBy("row", "id").agg(listed.alias("spans"))
    without = found.where(~F.exists("found", lambda match: match["valid"])).select(
        "row", "id", F.array().cast(with_spans.schema["spans"].dataType).alias("spans"))
    return with_spans.unionByName(without).select(F.col("id").alias(id_col), "spans")


def document_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Credentials per document: a count per kind, a digest of the spans of patterns, and all spans as text."""
    found = find_credentials(spark.read.parquet(f"{base}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(of_kinds(*PATTERNS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(of_kinds("live")).cast("long").alias("n_live"))
