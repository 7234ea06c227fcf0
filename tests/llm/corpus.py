"""Builders for small test corpora. All texts and addresses are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size count key value node tokens copies kept keep label content chunks hash recipe salt range "
    "stack host path rule position rank shard slot queue turn target payload document id _id"
).split()


def table(spark, schema: pa.Schema, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing fields with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    return table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def pages(spark, rows) -> DataFrame:
    """Create a pages DataFrame with extra columns that collide with operator column names."""
    return table(spark, PAGES_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def generate_prose(seed, num_words: int) -> str:
    """Generate sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa té vo wi zü an el or ith".split()
    endings = [""] * 12 + [",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    """Replace randomly chosen words in the text with numbers."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.randrange(20))
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = generate_prose(seed, num_words).split()
    variants = (
        [f"{w.upper()}!!" for w in words],
        [f"{w}###" for w in words],
        words[:1] * num_words,
    )
    return " ".join(variants[seed % 3])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by `repr` to handle nulls."""
    return sorted(map(tuple, df.collect()), key=repr)
