"""End-to-end queries that run the corpus operators on a dataset folder and return reports.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``embeddings`` (vec_id, embedding), each stored
as ``<name>.parquet``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.llm.embedding_dedup import group_similar_embeddings
from harborspark.llm.expressions import text_or_empty
from harborspark.llm.fingerprints import fingerprint_documents
from harborspark.llm.jaccard_join import group_near_duplicates
from harborspark.llm.kneser_ney import train_language_model
from harborspark.llm.mixing import plan_mix
from harborspark.llm.packing import tokenize_and_chunk, pack_chunks
from harborspark.llm.quality import classify_quality
from harborspark.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from harborspark.llm.sharding import ShardTree, assign_shards
from harborspark.llm.steps import keep, filter_by_ids
from harborspark.llm.token_counts import count_tokens
from harborspark.llm.toxicity import score_toxicity, train_toxicity_model
from harborspark.scaling.ordered import Ordered, row_number
from harborspark.sources.scratch import ScratchSpace

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels that are not held out."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    sources = keep(
        docs.select("source", F.isnull("source").alias("is_null")).distinct()
    )
    ordered = Ordered.by(
        sources.withColumn("all", F.lit(0)), ["all"], ["is_null", "source"]
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = ordered.with_columns(rank=row_number()).rows
    return ranked.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's placement. A checksum replaces its token ids to avoid shuffling them."""
    return pack_chunks(
        tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the training labels and score every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the known-pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document so it can be compared later without its text."""
    docs = read_table(spark, folder, "documents")
    return fingerprint_documents(docs).select("doc_id", "fingerprint")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Reweight sources with the corpus size as the budget, and count sampled words per document."""
    docs = read_table(spark, folder, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_mix(docs, assign_round_robin_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents")).drop(
        "identity"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard documents across two full regions, and again after adding one shard in a third."""
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_scale_out = ShardTree.regular(SHARDS + 1).shard_of(F.col("doc_id"))
    return assign_shards(doc_metadata, ShardTree.regular(SHARDS)).withColumn(
        "grown_shard", shard_after_scale_out
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on documents labelled good, then classify all by perplexity."""
    docs = read_table(spark, folder, "documents")
    trusted_docs = filter_by_ids(
        docs, read_training_labels(spark, folder).where("quality = 1")
    )
    with ScratchSpace(spark) as scratch:
        return classify_quality(docs, train_language_model(trusted_docs, scratch))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to its near-duplicate group."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's placement."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def cross_check_sql(name: str) -> str:
    """Load the DuckDB reference SQL for the query function called ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
