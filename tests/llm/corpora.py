"""Small test corpora. All texts, toxic content and malformed bytes are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import BIGINT, INT, TEXT, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "Two\tWORDS",
    "it's we'll I'M  x   y \n z\r\n\n\nend. ",
    "naïve ÉCOLE Straße İstanbul 東京タワー 👩‍👩‍👧 é",
    "no break   space line　 wide\u0085 next\x1c sep\x0b\x0c",
    "nul\0byte \\ back\\\\slash # $5 & 100% <b>|</b> 12,345.6",
    "before <|endoftext|> after.<|endoftext|>",
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row key place line lines no words spans items found fingerprint component first slot shard "
    "score part digest block ids toxic kept n_words stratum good others _tile _salt a.b"
).split()


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Return the text after ``n_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def corpus(
    spark: SparkSession, docs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents from ``(doc_id, text)`` pairs."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    return make_df(spark, {"doc_id": BIGINT, "text": TEXT}, rows).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def make_label_table(
    spark: SparkSession, label_col: str, labels: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, label)`` pairs, with the label in ``label_col``."""
    rows = [{"doc_id": doc_id, label_col: label} for doc_id, label in labels]
    return make_df(spark, {"doc_id": BIGINT, label_col: INT}, rows)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rng = random.Random(1)
    duplicate_doc = (-1, generate_random_text(rng, 30))
    extra_docs = [
        (-2, generate_random_text(rng, 70_000)),
        duplicate_doc,
        duplicate_doc,
        (-1, generate_random_text(rng, 9)),
        (None, generate_random_text(rng, 7)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, start=9000), *extra_docs]
