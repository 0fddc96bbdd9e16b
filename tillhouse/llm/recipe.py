"""Production settings for the corpus operators, shared by the standalone queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.mixing import DomainClassifier, train_domain_classifier
from tillhouse.llm.packing import pack_documents, tokenizer_file

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SHARDS = 16

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.05}

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Hosts with one of these words in their name form the seed set for distrust scores.
BLOCKED_HOST_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_domain_classifier(
    documents: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Train a classifier for ``DOMAIN_WEIGHTS``: one domain per language for high-quality text, and one for low quality."""
    labelled_df = documents.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    domain_expr = (
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN '{LOW_QUALITY}' END AS domain"
    )
    return train_domain_classifier(
        documents, labelled_df.selectExpr("doc_id", domain_expr)
    )


def pack_training_documents(documents: DataFrame) -> DataFrame:
    return pack_documents(
        documents, tokenizer_file(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
