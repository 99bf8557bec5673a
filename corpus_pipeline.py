"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All but the last preserve the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.language import fit_language_model
from holdfast.llm.packing import pack_documents
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.tokens import Vocabulary
from holdfast.session import build_session
from holdfast.sources.workspace import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in a language from the labelled corpus."""
    return fit_language_model(
        read_corpus_table(spark, data_dir, "documents")
    ).keep_identified(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token IDs and their checksum."""
    return pack_documents(docs, Vocabulary.load()).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on ``documents``.

    Each stage's output is written under ``tables`` in ``workspace_dir``, which defaults to a new shared directory.
    """
    workspace = (
        Workspace(spark, workspace_dir)
        if workspace_dir
        else Workspace.fresh(spark, "corpus")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = workspace.write_table(name, stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for the tables of the stages"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.workspace)
