"""Queries that run each corpus operator with its production settings on the tables in a folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import (
    chat,
    context_mixing,
    curriculum,
    packing,
    passages,
    quality,
    search,
    secret_scan,
    simhash,
    toxicity,
    unigram,
)
from gridhouse.llm.corpus import checkpoint, in_fold, read_table

# Weights at the start, middle and end of training. Their means are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4
TOXICITY_THRESHOLD = 0.3

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS line,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.line, q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY line ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def curriculum_plan(docs: DataFrame, carried: Sequence[str] = ("*",)) -> DataFrame:
    """Plan a mix with round-robin ``SCHEDULES``, a 150% word budget and up to 2 epochs per source."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    return curriculum.plan_curriculum(
        docs, schedules, budget=1.5, max_epochs=2, carried=carried
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    plan = curriculum_plan(read_table(spark, folder, "documents"), carried=["doc_id"])
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    report = plan.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then parse the output and hash its turns and loss text.

    Each digest covers a whole conversation, so this query aggregates its segments into one row.
    """
    visitor = chat.PartVisitor()
    parts = F.array(chat.build_content_part("text", text=F.col("text")))
    segments = chat.format_chats(conversations.withColumn("parts", parts), visitor)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = segments.withColumn("turns", visitor.template.parse(F.col("formatted")))
    digest_inputs = parsed.withColumns(
        {
            "lines": F.array_join(lines, ""),
            "loss": chat.extract_loss_text(visitor.template),
        }
    )
    order_clause = "WITHIN GROUP (ORDER BY segment NULLS LAST)"
    return digest_inputs.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.expr(f"listagg(lines) {order_clause}"), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(F.expr(f"listagg(loss) {order_clause}"), 256).alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus spans for all rules."""
    docs = read_table(spark, folder, "documents")
    scanned = secret_scan.scan_versions(docs, secret_scan.BlobLedger(spark))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split the ids into pieces that fit a sequence, with checksums."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packing.tokenize_and_split(docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = token_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result under its language's cutoffs."""
    signals = checkpoint(
        quality.compute_text_signals(read_table(spark, folder, "documents"))
    )
    calibration = quality.calibrate(signals, read_table(spark, folder, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.apply_rules(signals, calibration)
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram and context-mixing log10 probability, holding out one fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    train_docs = docs.filter(~held_out)
    scored = context_mixing.train_context_mixer(train_docs).with_scores(docs)
    # Run the models sequentially so each task needs only one Python worker. Duplicate rows have
    # identical scores, so deduplicating on the join key is safe.
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    mixer_scores = checkpoint(scored.select(row_key, "mixed")).dropDuplicates(["row"])
    passthrough = F.struct(row_key, held_out.alias("held_out"))
    unigram_scores = unigram.score_by_word_counts(docs, train_docs, passthrough)
    return unigram_scores.join(
        mixer_scores, F.col("carried.row") == F.col("row")
    ).select(
        "row.doc_id",
        "carried.held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "mixed.*",
    )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the documents with a model trained without the held-out fold's labels."""
    train_labels = labels.filter(~in_fold(HELD_OUT_FOLD, TOXICITY_FOLDS))
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, train_labels))


def tag_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = toxicity_scores(docs, labels).withColumn("doc_id", F.col("doc.doc_id"))
    return scored.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_words",
        "spans",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming radius 4."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.group_near_duplicates(docs, shingle_words=4, radius=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that a document duplicates from another document."""
    return passages.remove_passages(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matches for every 20th id among all vectors, quantized to steps of 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 64).alias("vector")
    )
    return search.top_k_join(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
