"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql.types import StructType

from drawsight.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "x",
    "One two",
    "  It's 12,345.6 km.\n\nİzmir, ΟΔΟΣ.  é ́x　 中文没有空格 \U0001f9ea\x00\x1c \x85 end  ",
    "a <|endoftext|> b</s> <unk> ▁ ▁▁x ▁",
    "1234 5678 !!!",
    "a" * 700,
    " " * 700 + "x",
    "ab " * 300,
]


def generate_text(
    seed,
    n_words,
    syllables=("th", "er", "on", "an", "ing", "st", "ou", "ble", "wh", "é"),
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words)


def make_mixed_texts():
    """Return edge-case texts, ordinary texts, one duplicate and one very long text."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 * seed) for seed in range(1, 12)),
        generate_text(5, 100),
        generate_text(99, 30_000),
    ]


def table(spark, rows, schema="doc_id bigint, text string"):
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def documents(spark, texts, clashing=()):
    """Create a documents DataFrame with IDs from 0, adding ``clashing`` string columns to test name collisions."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"{name} string" for name in clashing)]
    )
    return table(
        spark, [(doc_id, text, *clashing) for doc_id, text in enumerate(texts)], schema
    )


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
