"""Small test corpora and pure-Python reference implementations. All texts defined here are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id group row doc count score rate copies kept n_words n_tokens text_hash place numbers lines window
    shingle start component node rejected features tie part domain fold language held_out _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "a\x00b",
    "a\xa0b\x0bc\x85d",
    "w" * 5000,
]
EDGE_CASE_TEXTS += ["İSTANBUL ǅ ß", "日本語のテキスト 😀 𐐀𐐨"]


def make_corpus(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame in up to three partitions, with extra columns that collide with the operators' internal ones."""
    df = frame(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split(" ")))


def _lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower_ascii(text))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _lower_ascii(text))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input with fewer than ``n`` words yields a single shorter n-gram."""
    return (
        [tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))]
        if words
        else []
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
