"""Synthetic documents and helpers for the corpus tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from forgelake.llm.queries import TABLE_SCHEMAS
from forgelake.session import create_small_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ci ón la do que ar mi ñe os ta".split(),
    "east": "ко ра ни ло ве ст по да ми ру".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!!",
    "a\x00b \x1c c d  e　 \u0085f",
    "İstanbul ǅ ß 𝒳 😀😀 é 日本語のテキスト。",
    "it's  they'll   I'M\n\n\n trailing  ",
    "<|endoftext|>",
    "a" * 30_000,
    "7" * 30_000,
    " " * 30_000 + "end",
    "one more word. " * 20_000,
]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def mutate_words(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts, langs=None, sources=None) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    rows = [
        (
            doc_id,
            text,
            langs and langs[doc_id],
            sources and sources[doc_id],
            text and len(text) or 0,
        )
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["documents"])


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels
