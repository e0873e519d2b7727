"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id hash stays rows value content digest salt member kept node score shard_ _slot label "
    "length spans text_hash group a.b"
).split()


def make_documents_df(spark, rows, clashing=False):
    """Create a DataFrame from (doc_id, text) pairs, or from texts assigned IDs starting at 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(pairs), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns))


def generate_text(seed, num_words=200):
    rng = random.Random(seed)
    word_lengths = [rng.randint(2, 7) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=length)) for length in word_lengths
    )


def replace_words(text, *positions, mark="x"):
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
