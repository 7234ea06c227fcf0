"""Predefined queries over the `documents`, `labels` and `pages` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, coalesce, col, inline, lit, struct

from gaugecast.llm.dedup import find_exact_duplicates
from gaugecast.llm.jaccard import jaccard_join
from gaugecast.llm.mixing import assign_round_robin_weights, mix_sources
from gaugecast.llm.pieces import load_piece_model
from gaugecast.llm.quality import score_quality
from gaugecast.llm.sharding import assign_shards
from gaugecast.llm.tokenization import decode_ids, encode_texts
from gaugecast.llm.urls import apply_url_rules
from gaugecast.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, token count and decoded text."""
    model = load_piece_model()
    decoded = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), model), model
    )
    return decoded.select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        col("text").alias("decoded_text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of high quality."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a corpus-sized mixture, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    columns = ("host", "path", "verdict")
    rules = (
        struct(*(lit(v).alias(n) for n, v in zip(columns, rule))) for rule in URL_RULES
    )
    rules_df = spark.range(1, numPartitions=1).select(inline(array(*rules)))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of `SHARDS` shards with balanced row counts.

    `size` includes a separator byte after each text. `law` names the balancing criterion, and
    `grown_shard` is null because adding a shard reassigns all rows.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (col("n_bytes") + 1).alias("size"),
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


# Brute-force reference implementations in DuckDB SQL.

EXACT_DUPLICATE_GROUPS_SQL = """
WITH normal AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(w[i:i + 3], ' ')
                          FOR i IN range(1, greatest(len(w) - 3, least(len(w), 1)) + 1)]) AS s
    FROM words
), shingles AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(s) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
