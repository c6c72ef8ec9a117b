"""A unigram model with add-one smoothing, used as a baseline for other language models.

Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint
from gridhouse.llm.words import Words, lengths_to_bounds
from gridhouse.llm.workers import (
    Columns,
    map_partitions,
    measure_texts,
    arrow_safe_text,
    iter_batch_slices,
)

_COUNT_BATCH_BYTES = 2**23
_BROADCAST_WORD_BYTES = 24
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<string>"
)


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _COUNT_BATCH_BYTES):
                word_counts = Words(
                    pc.ascii_lower(batch["text"][row_slice])
                ).flat.value_counts()
                yield {
                    "word": word_counts.field("values"),
                    "count": word_counts.field("counts"),
                }

    texts = docs.select(arrow_safe_text().alias("text"))
    partial_counts = map_partitions(texts, count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def score_by_word_counts(
    docs: DataFrame,
    train_docs: DataFrame,
    passthrough_col: Column,
    broadcast_words: int = 2**22,
) -> DataFrame:
    """Score the ``text`` of each row in ``docs`` using exact word counts from ``train_docs``.

    Returns ``carried`` (the value of ``passthrough_col``), ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens`` and ``base_score`` (the log10 probability). A null or empty text
    has only the end token. Duplicate rows are each counted and scored. With no training data, all
    scores are 0.

    Short words with a relative frequency of at least ``1 / broadcast_words`` are broadcast for a
    map-side lookup, so at most ``broadcast_words`` words are broadcast. Only the remaining words
    are joined to their counts, which avoids hot keys in the join.
    """
    spark = docs.sparkSession
    word_counts = checkpoint(count_words(train_docs))
    num_train_docs = train_docs.count()
    total_words, num_distinct = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    total_tokens = total_words + num_train_docs
    vocab_size = num_distinct + (num_train_docs > 0)
    frequent_words = spark.sparkContext.broadcast(
        word_counts.filter(F.col("count") >= total_words / broadcast_words)
        .filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
        .toArrow()
    )
    # Use large batches to amortize rehashing the frequent words for each batch.
    partial_score_col = measure_texts(
        spark,
        lambda texts: _look_up(texts, frequent_words.value, num_train_docs),
        _PARTIAL_SCORE_SCHEMA,
        _COUNT_BATCH_BYTES,
    )
    partial_scores = checkpoint(
        docs.select(
            passthrough_col.alias("carried"), partial_score_col.alias("partial")
        ).select(F.monotonically_increasing_id().alias("row"), "carried", "partial.*")
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "carried",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens") * F.log10(F.lit(total_tokens + vocab_size + 1))
        ).alias("base_score"),
    )


def _look_up(texts: pa.Array, frequent_words: pa.Table, num_train_docs: int) -> Columns:
    words = Words(pc.ascii_lower(texts))
    indices = pc.index_in(words.flat, frequent_words["word"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(frequent_words["count"].to_numpy() + 1.0), 0.0)
    n_rare = words.totals(indices < 0)
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare + (num_train_docs > 0),
        "log_counts": words.totals(log_counts[indices])
        + np.log10(num_train_docs + 1.0),
        "rare": pa.ListArray.from_arrays(
            lengths_to_bounds(n_rare), words.flat.filter(indices < 0)
        ),
    }
