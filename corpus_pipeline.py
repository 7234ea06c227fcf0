"""Pipeline that builds a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema, including extra columns. Filter results are joined on `doc_id`: rows
with a null ID pass every filter, and rows that share an ID are kept or dropped together. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from gaugecast.llm.dedup import find_exact_duplicates
from gaugecast.llm.jaccard import jaccard_groups
from gaugecast.llm.mixing import assign_round_robin_weights, mix_sources
from gaugecast.llm.pieces import load_piece_model
from gaugecast.llm.quality import score_quality
from gaugecast.llm.queries import SOURCE_WEIGHTS
from gaugecast.llm.selection import replicate_documents, without_repeats
from gaugecast.llm.tokenization import encode_texts
from gaugecast.sinks.scratch import materialize, scratch_tables
from gaugecast.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on `labels`."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return replicate_documents(docs, scores, col("keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID."""
    return replicate_documents(
        without_repeats(docs), find_exact_duplicates(docs), col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Documents with null text or no words never match, so they are kept.
    """
    clusters = jaccard_groups(docs, width=5, threshold=0.8)
    return replicate_documents(
        without_repeats(docs), clusters, col("doc_id") == col("component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3 epochs) to match the target source weights.

    The total word count is roughly preserved. Documents with null text or no words are excluded.
    """
    mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )
    return replicate_documents(docs, mix.documents, col("copies"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `token_ids` (null for null text) and `n_tokens` per row."""
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encode_texts(docs, load_piece_model()).withColumn("n_tokens", n_tokens)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results to Parquet."""
    *selection_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as store:
        for _, stage in selection_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
