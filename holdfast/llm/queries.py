"""Run each corpus operator on its full table with production settings. Queries take a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from holdfast.llm.corpus import assign_fold, read_corpus_table
from holdfast.llm.decontamination import find_contaminated_pairs
from holdfast.llm.jaccard import cluster_near_duplicates
from holdfast.llm.language import fit_language_model
from holdfast.llm.packing import pack_documents
from holdfast.llm.repeats import remove_repeated_substrings
from holdfast.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from holdfast.llm.token_counts import CONTACT_PATTERN, count_tokens, build_regex_edits
from holdfast.llm.tokens import Vocabulary
from holdfast.llm.toxicity import fit_toxicity_model
from holdfast.llm.vector_search import quantize_vector, top_k_neighbors
from holdfast.llm.warc import WarcArchive, extract_page_id
from holdfast.sources.workspace import Workspace

QUERY_SAMPLE_INTERVAL = 50


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 75% of its five-word shingles."""
    return find_contaminated_pairs(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_k_neighbors(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for one fifth of the documents are held out from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = assign_fold("doc_id", 5) == 0
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the 1,024-token training sequences and a checksum of its token IDs."""
    chunks_df = pack_documents(
        read_corpus_table(spark, sf_dir, "documents"), Vocabulary.load()
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = assign_fold("doc_id", 4) == 2
    predictions = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``archive_dir`` (default: a new shared workspace) and return the records read back."""
    archive = WarcArchive(spark, archive_dir or Workspace.fresh(spark, "archive").root)
    archive.write(read_corpus_table(spark, sf_dir, "pages"))
    return archive.read().select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        when(col("refers_to").isNull(), "response")
        .otherwise("revisit")
        .alias("record_type"),
        extract_page_id("refers_to").alias("refers_to"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document before and after masking email addresses, IP addresses and phone numbers."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return count_tokens(
        docs, Vocabulary.load(), edits=build_regex_edits(CONTACT_PATTERN, "[CONTACT]")
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, counts by kind, and a hash of the regex spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return scan_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(ENTROPY_KIND),
    )
