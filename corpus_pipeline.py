"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the corpus directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
handles null values, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import curriculum, packing, queries, secret_scan, simhash
from gridhouse.llm.corpus import checkpoint, read_table
from gridhouse.runtime.scratch import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    scored_df = queries.toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    is_toxic = (F.col("score") >= queries.TOXICITY_THRESHOLD) & (
        F.col("toxic_words") > 0
    )
    return scored_df.filter(~is_toxic).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    scanned_df = secret_scan.scan_versions(docs, secret_scan.BlobLedger(spark))
    redacted_df = scanned_df.withColumn(
        "text", secret_scan.redact_findings(F.col("doc.text"), F.col("findings"))
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order rows according to the curriculum. Texts with no words are dropped."""
    return curriculum.build_training_order(queries.curriculum_plan(docs)).select(
        "doc.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each chunk a sequence and an offset.

    A document sampled twice is packed twice. A null text produces only the end token.
    """
    return packing.pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing after each one.

    Each intermediate checkpoint is roughly the size of the corpus and is deleted when the run ends.
    """
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint_store:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), checkpoint_store)
        return checkpoint(final_stage(spark, docs, sf_dir))
