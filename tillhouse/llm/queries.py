"""Queries that run each operator with production settings on a folder of ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

import logging
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.mixing import Mixture, fit_rates
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.recipe import read_table
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.url_filter import filter_urls
from tillhouse.operators.grids import literal_table

log = logging.getLogger(__name__)

PSEUDONYM_KEY_OPTION = "spark.tillhouse.pseudonyms.secret"
DEMO_KEY = "public, for trial runs only"


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that match the target domain weights while preserving corpus size."""
    documents = read_table(spark, folder, "documents")
    classifier = recipe.build_domain_classifier(
        documents, read_table(spark, folder, "labels")
    )
    return fit_rates(documents, classifier, Mixture(recipe.DOMAIN_WEIGHTS))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust and distrust scores."""
    rules = literal_table(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(
        read_table(spark, folder, "pages"), rules, recipe.BLOCKED_HOST_TERMS
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, folder, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token ids replaced by a checksum."""
    pieces = recipe.pack_training_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key set under ``PSEUDONYM_KEY_OPTION`` in the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_OPTION, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_OPTION
        )
    pseudonymized_df = pseudonymize(
        read_table(spark, folder, "documents"), key.encode()
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("pii_spans").alias("pii_count"), "pii_spans"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "family",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts in a fixed number of byte-balanced shards."""
    manifest = assign_shards(read_table(spark, folder, "documents"), recipe.SHARDS)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the labels out of training for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted_label = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted_label
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's DuckDB SQL equivalent over views named after its tables, or None if SQL can't express it."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
