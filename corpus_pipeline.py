"""From raw documents to packed training sequences, in five stages.

Each stage's output is written to Parquet and read back by the next, so an executor failure requires
recomputing at most part of one stage. All stages except the last preserve the ``documents`` schema.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from erario.llm import mixing, pii
from erario.llm.jobs import END_OF_DOCUMENT_ID
from erario.llm.language_id import LanguageIdentifier
from erario.llm.near_duplicates import drop_near_duplicates
from erario.llm.packing import SequencePacker
from erario.llm.tables import read_documents
from erario.session import build_session, new_scratch_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labels, drop unidentified documents, and relabel the rest."""
    return LanguageIdentifier.train(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so per-source word counts match cyclically assigned weights of 1, 2 and 3."""
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.resample_documents(
        docs, mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents, including upsampled copies, and pack them into 2,048-token sequences."""
    return SequencePacker(END_OF_DOCUMENT_ID).pack(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Stage outputs are written under ``output_dir``, which should be a new directory and defaults to
    one in the shared scratch space.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        stage_df = stage_fn(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the stages")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source_dir, options.output_dir)
