"""Synthetic test documents, including the edge cases that every operator must handle."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñö".split()

# These names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "size key range document row_key copies chunk item spans findings score kept seed taken".split()

type Document = tuple[int | None, str | None]


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows(long_words: int = 30_000) -> list[Document]:
    """Return rows covering null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    duplicate_row = (9005, generate_text(60, 9005))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, "One"),
        (9004, generate_text(long_words, 9004)),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(70, 9006)),
        (9006, generate_text(80, 9007)),
        (9008, "nul\x00 \U0001f600 no\xa0break\u2028line"),
        (None, generate_text(90, 9009)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> frozenset[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())
