"""Synthetic text and small DataFrames for the corpus tests."""

import random
import string

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Possible user column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = "count row size start end bucket salt content digest node label key token rank copies weight toxic a.b".split()


def prose(seed, words):
    """Generate random words from a large vocabulary that includes non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra si to vu wé ßa ñu 語 zy fe go".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(partitions)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_documents():
    """Return rows covering nulls, blanks, duplicate rows, a duplicate ID, extreme IDs and a very long text."""
    return [
        (-(2**63), prose("first", 30)),
        (2**63 - 1, prose("first", 30)),
        (None, prose("nameless", 30)),
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, prose("twice", 40)),
        (9004, prose("twice", 40)),
        (9005, "a lesser text under a repeated id"),
        (9005, "the greater text under a repeated id"),
        (9006, prose("long", 60_000)),
        (9007, "\x00😀"),
    ]


def get_texts_by_id(rows):
    """Map each non-null document ID to its text, keeping the lexicographically greatest for duplicate IDs."""
    texts_by_id = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts_by_id[doc_id] = max(texts_by_id.get(doc_id, ""), text or "")
    return texts_by_id


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
