"""Synthetic documents and embeddings for the corpus tests. Contains no real text."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Covers whitespace variants, combining marks, length-changing case mappings and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ ß ǅ",
    "no\u00a0break \u2003 em\u3000 \u0085x \u2028y \x1c z\x00z",
    "it's IT'S we'll !'s ''re 3.14 ½ x²",
    "数据 工程 🙂🙂 مرحبا",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> </w>",
    "ab" * 400,
    "a" * 301,
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    row key line lines leaf size bucket draw position positions target count item group leader
    found rejected fingerprint part index coded settled dropped _salt _metadata a.b
""".split()

_SYLLABLES = "ka lo mi ne su ta ri vo be du fa gi ho ju ze pe".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words, a few of which occur frequently."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (n, t, "xx", rest[0] if rest else "web", t and len(t) or 0)
        for n, t, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in full_rows], DOCUMENT
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(document_table(list(rows)))


def embeddings(
    spark: SparkSession, rows, element_type: pa.DataType = pa.float64()
) -> DataFrame:
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the minimum node in its connected component, using naive set merging."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
