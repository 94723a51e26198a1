"""Exact duplicates among documents, found by comparing lists of chunk identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize, read_documents

#: Cuts a text after 1024 characters or more, where a certain rare letter pattern ends, and after
#: 16384 characters at the latest. Cuts depend on the content near them alone, so texts that share
#: a passage share the chunks inside it.
CHUNK = r"(?s).{1024,16381}?(?:[a-d][^a-z][a-h]|\z)|.{1,16384}"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id, recipe, checks, text_sha256`` of every document.

    The recipe lists the SHA-256 identifiers of the text's chunks in order; ``checks`` holds the
    length and a second hash of each. Null texts count as empty and have an empty recipe.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chunks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"),
        F.sha2("text", 256).alias("text_sha256"))
    return chunks.select(
        "doc_id", F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("recipe"),
        F.transform("chunks", lambda c: F.struct(F.length(c).alias("length"), F.xxhash64(c).alias("hash"))).alias("checks"),
        "text_sha256")


def verify_identifiers(recipes: DataFrame) -> None:
    """Raise an error if one identifier stands for two different chunks."""
    chunks = recipes.select(F.explode(F.arrays_zip("recipe", "checks")).alias("c"))
    clashes = (chunks.groupBy(F.col("c.recipe").alias("chunk"))
               .agg(F.min("c.checks.length").alias("l0"), F.max("c.checks.length").alias("l1"),
                    F.min("c.checks.hash").alias("h0"), F.max("c.checks.hash").alias("h1"))
               .where("l0 <> l1 or h0 <> h1"))
    if clashes.limit(1).count():
        raise ValueError("different chunks share one SHA-256 identifier")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row for each row of ``docs``.

    Texts are read and cut once; after that only identifiers move. Two documents are equal if
    their ordered identifier lists are equal. Of equal texts the largest ``doc_id`` is kept; if
    that row itself is repeated, each copy says so. Null and empty texts form one group.
    A row without a ``doc_id`` is kept only if no row with one has its text.
    Groups are counted before the shuffle, and only groups of two or more take part in the join.
    """
    recipes = materialize(chunk_recipes(docs), "recipes")
    verify_identifiers(recipes)
    groups = materialize(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"), "copies")
    return (recipes.drop("checks").join(groups, "recipe", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which copy stays."""
    return exact_duplicate_groups(read_documents(spark, data_dir))
