"""Five-stage pipeline from raw documents to training tokens; each stage feeds the next.

Every stage takes (spark, docs, sf_dir). All but the last return the `documents` columns and drop
any others. Null text is treated as empty but stays null in the output, rows with nulls in other
columns are kept, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.llm import bpe, vocabularies
from crowdgauge.llm.labels import in_fold
from crowdgauge.llm.mixing import mix_sources
from crowdgauge.llm.near_duplicates import Similarity, drop_near_duplicates
from crowdgauge.llm.queries import BPE_FILE, MAX_REPEATS, SOURCE_WEIGHTS, TOXIC_FROM
from crowdgauge.llm.secrets import redact_secrets
from crowdgauge.llm.tasks import text_or_empty
from crowdgauge.llm.toxicity import ToxicityModel
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; duplicate rows are kept or dropped together.

    A third of the labels is held out for evaluating the filter.
    """
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(1, 3))
    )
    return (
        model.score(docs).filter(F.col("score") < TOXIC_FROM).select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are kept once. Documents with no words or a null id never count as duplicates.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Similarity(width=5, percent=80)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every row and recompute `n_chars` where the text changed."""
    masked = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("before"))
    )
    is_changed = F.xxhash64("text") != F.col("before")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop("before")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights; copies keep their `doc_id`."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS, MAX_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row as `token_ids`; `round_trip` is true if they decode to the input text."""
    ranks = vocabularies.read_ranks(vocabularies.resolve_vocabulary_path(BPE_FILE))
    hashed_docs = docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256))
    return bpe.encode(hashed_docs, ranks, with_decoded=True).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
