"""Exact deduplication using content-defined chunking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    get,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gaugecast.functions.evaluation import bind, evaluate_once
from gaugecast.llm.partitioning import broadcast_if_small
from gaugecast.llm.texts import lower_ascii, null_to_empty
from gaugecast.sinks.scratch import materialize

# Match up to and including the next period or newline, capped at 1,024 characters.
_SEGMENT_PATTERN = r"[^.\n]{0,1023}+(?s:.)?"


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    chunk_bytes: int = 2048,
    hash_bits: int = 64,
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) by identical text and mark each group's largest id as kept.

    With `fold_case`, ASCII letters are lowercased first. Texts are split into chunks of about
    `chunk_bytes`, each identified by `hash_bits` bits of its hash. Hash collisions are detected and
    resolved by comparing chunk contents, so the result never depends on the hash. Two texts are
    equal when their recipes (ordered lists of chunk ids) match. Documents are never shuffled: each
    task sends its distinct chunks once for the collision check, and only recipes are shuffled after
    that. Groups of any size are counted with partial aggregation.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256`
    of the normalised text. Null text is treated as empty. Duplicate rows each count towards
    `group_size` and get the same result. A row with a null id is kept only if every id in its
    group is null.
    """
    if chunk_bytes < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("Chunks need at least one byte, and hashes 1 to 64 bits")

    def hash_chunk(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - hash_bits)

    text = lower_ascii(null_to_empty("text")) if fold_case else null_to_empty("text")
    chunked = docs.select("doc_id", evaluate_once(normal=text)).select(
        "doc_id",
        sha2("normal", 256).alias("text_sha256"),
        content_defined_chunks(col("normal"), chunk_bytes).alias("chunks"),
    )
    chunks = chunked.select(
        "text_sha256", posexplode_outer("chunks").alias("position", "chunk")
    ).withColumn("hash", hash_chunk(col("chunk")))
    hashed = chunked.select(
        "doc_id", "text_sha256", transform("chunks", hash_chunk).alias("ids")
    )
    recipes = materialize(_resolve_hash_collisions(hashed, chunks))

    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return recipes.join(
        materialize(groups.filter("group_size > 1")), "recipe", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def content_defined_chunks(text: Column, chunk_bytes: int) -> Column:
    """Split text into chunks that concatenate to the original. Empty text gives one empty chunk.

    The hash of each sentence or line determines whether it ends a chunk, with probability
    proportional to its length. Boundaries therefore move with the content, and an edit changes
    only the chunks it touches.
    """

    def chunk_segments(segments: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            segment = element_at(segments, position)
            selected = pmod(xxhash64(segment), lit(chunk_bytes)) < octet_length(segment)
            return selected | (position == size(segments))

        def build_chunks(boundaries: Column) -> Column:
            def concat_segments(end: Column, index: Column) -> Column:
                start = coalesce(get(boundaries, index - 1), lit(0))
                return concat_ws("", F.slice(segments, start + 1, end - start))

            return transform(boundaries, concat_segments)

        return bind(
            F.filter(sequence(lit(1), size(segments)), is_boundary), build_chunks
        )

    return bind(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), chunk_segments)


def _resolve_hash_collisions(hashed: DataFrame, chunks: DataFrame) -> DataFrame:
    """Convert chunk hash lists into recipes that distinguish chunks with colliding hashes."""
    contents = chunks.select("hash", "chunk").distinct()
    collisions = materialize(
        contents.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if collisions.isEmpty():
        return hashed.withColumnRenamed("ids", "recipe")
    colliding_chunks = materialize(
        chunks.join(broadcast_if_small(collisions), "hash", "left_semi")
    )
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants = materialize(
        colliding_chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    variants_by_text = materialize(
        colliding_chunks.join(variants, ["hash", "chunk"])
        .groupBy("text_sha256")
        .agg(sort_array(collect_set(struct("position", "variant"))).alias("variants"))
    )
    return hashed.join(variants_by_text, "text_sha256", "left").select(
        "doc_id", "text_sha256", struct("ids", "variants").alias("recipe")
    )
