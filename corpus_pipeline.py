"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the previous stage's output and the directory containing the ``labels`` table. Each result is
materialized as Parquet, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import Mixture, mix_documents
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic_documents, train_toxicity_model
from tillhouse.session import materialize, session_builder

# Upsampling would reintroduce duplicates, so the target weights are met by downsampling only.
MIXTURE = Mixture(recipe.DOMAIN_WEIGHTS, token_share=0.65, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop any it flags. Null and empty texts are kept."""
    return drop_toxic_documents(
        docs, train_toxicity_model(docs, recipe.read_table(spark, sf_dir, "labels"))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the documents to each domain's target token share. Texts with no words are dropped."""
    return mix_documents(
        docs,
        recipe.build_domain_classifier(
            docs, recipe.read_table(spark, sf_dir, "labels")
        ),
        MIXTURE,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per piece with its token ids and their CRC32."""
    return recipe.pack_training_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out", help="a new folder for the pieces of the training sequences"
    )
    options = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), options.corpus).write.parquet(
        options.out
    )
