"""Helpers for building small test corpora. All text is synthetic."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = ["th", "er", "on", "an", "tion", "ble", "ing", "sch", "ñ", "é", "ü", "a"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two  words\n",
    "no break   İstanbul ΟΔΟΣ ß \x00 nul\x1f",
    "😀 beyond 𝐀 the plane 日本語のテキスト é ́",
    "<s> special </s> <unk> <|endoftext|> a<|startoftext|>b <0x41> it's",
    "x" * 3000,
]


def make_random_text(rng, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def mutate_text(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"changed{rng.getrandbits(30)}"
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_documents_df(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return table(
        spark, doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def add_dirty_data(df, *conflicting_names, key="doc_id"):
    """Add duplicate rows, rows with null ids, and extra columns with conflicting or hard-to-resolve names."""
    duplicates_df = df.filter(F.col(key) % 3 == 0)
    dirty_df = df.unionByName(duplicates_df).unionByName(
        duplicates_df.withColumn(key, F.lit(None).cast("bigint"))
    )
    extra_cols = [
        F.lit("extra").alias(name)
        for name in ("others", "count", "row", "dotted.name", *conflicting_names)
    ]
    return dirty_df.select(
        "*", *extra_cols, F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
