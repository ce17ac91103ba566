"""Queries that run the corpus operators on a data directory's full tables, with compact results.

Texts, payloads and token ids are reported as counts and SHA-256 digests, so that two runs or two
systems can be compared row by row.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.llm import bpe, mixing, quality, secrets, vocabularies
from crowdgauge.llm.labels import in_fold
from crowdgauge.llm.language_model import score_documents
from crowdgauge.llm.near_duplicates import Similarity, find_near_duplicates
from crowdgauge.llm.neighbours import nearest_neighbours
from crowdgauge.llm.repeats import remove_repeats
from crowdgauge.llm.toxicity import ToxicityModel
from crowdgauge.llm.warc import Archive
from crowdgauge.sources.scratch import materialize, scratch_path
from crowdgauge.sources.tables import read_table

TOXIC_FROM = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BPE_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread=True)


def warc_round_trip(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Archive `pages` in `target` or a scratch directory, and read all records back by index."""
    archive = Archive(spark, target or scratch_path(spark, "archive"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive.write(read_table(spark, sf_dir, "pages"), captured_at=now)
    return archive.read().select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    labels = read_table(spark, sf_dir, "labels")
    results = quality.assess_quality(_read_documents(spark, sf_dir), labels)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, and count the matches per fixed pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = secrets.PATTERN_KINDS
    return secrets.find_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("clauses").cast("bigint").alias("n_clauses"),
    )


def lattice_scores(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    pieces = vocabularies.read_piece_probabilities(
        vocabularies.resolve_vocabulary_path(PIECES_FILE, tokenizer_dir)
    )
    scores = score_documents(
        _read_documents(spark, sf_dir), pieces, training=~in_fold(2, 7)
    )
    metric_columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), *metric_columns
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE tokens and decode them again."""
    ranks = vocabularies.read_ranks(
        vocabularies.resolve_vocabulary_path(BPE_FILE, tokenizer_dir)
    )
    return bpe.encode(_read_documents(spark, sf_dir), ranks, with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the 20-word sequences that occur earlier in the corpus."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(
        _read_documents(spark, sf_dir).select("doc_id", "text"), window=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, and report the words sampled per document."""
    doc_sizes = materialize(
        _read_documents(spark, sf_dir)
        .select("doc_id", "source", mixing.word_count().alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    sources = mixing.assign_weights_round_robin(
        mixing.source_sizes(doc_sizes, F.col("size")), SOURCE_WEIGHTS
    )
    copy_counts = mixing.sample_copy_counts(
        doc_sizes, mixing.allocate_budget(materialize(sources), MAX_REPEATS)
    )
    sampled_sizes = (
        mixing.explode_copies(copy_counts)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    return copy_counts.join(sampled_sizes, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours in `embeddings` for each vector with id divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, is_query=F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), Similarity(width=4, percent=80)
    )
