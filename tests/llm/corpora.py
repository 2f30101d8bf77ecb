"""Small synthetic corpora and naive reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "ö", "sha", "vin", "ob", "e", "dra", "qui"]
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ["", *SYLLABLES]]
# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "place",
    "before",
    "rank",
    "identity",
    "copies",
    "block",
    "node",
    "turn",
    "a.b",
)
CONFLICTING_COLUMN_NAMES += (
    "score",
    "size",
    "shard",
    "slot",
    "toxic",
    "clean",
    "piece",
    "origin",
    "perplexity",
)


def generate_text(num_words: int, seed: Hashable) -> str:
    """Generate multiline text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))
    words = rng.choices(
        VOCABULARY, [1 / (rank + 3) for rank in range(len(VOCABULARY))], k=num_words
    )
    return "".join(word + rng.choice("      \n") for word in words).strip()


def replace_random_words(text: str, num_edits: int, seed: Hashable) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nTHREE",
    "Ünï 😀 漢字\u00a0kept\u2003together \x00 nul\u3000 end\u0085 here",
    "w" * 70_000,
    generate_text(60_000, "long"),
]
# Includes null IDs, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id here"),
    (None, None),
    (3, "one"),
    (4, "other text"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in missing_columns))


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def build_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
