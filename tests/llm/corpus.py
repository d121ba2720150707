"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "row_key",
    "draw",
    "slice",
    "hash",
    "word",
    "count",
    "node",
    "scan",
    "new",
    "_salt",
    "a.b",
]


def documents(spark, rows, num_partitions=3):
    """Build a corpus from `(doc_id, text)` or `(doc_id, text, source)` rows, adding columns with conflicting names."""
    ids, texts, sources = ([(*row, "web")[i] for row in rows] for i in range(3))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def records(rows):
    return rows.toArrow().to_pylist()


def passed_through(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed, num_words):
    """Generate lowercase text from random pseudo-words, with almost no repeated n-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "klmnprstv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def has_no_python_udfs(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
