"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
MAX_DOC_ID = 2**63 - 1

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n\nblank lines\n\n",
    "no\xa0break spaces\x85stay\x1cinside",
    "ÉCOLE école 🙂 日本語 İı ǅ \x00 nul",
    "again " * 40,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "rank digest owner positions spans _spans _computed _key _salt _lines _removed _keeper key "
    "copies size target score predicted kept n_words fingerprint row piece length blob path a.b"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouö"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_doc_rank(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def prose(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` random words, with shorter words repeating more often."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words in `text`."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = prose(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    return make_dataframe(spark, records, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty and very long texts, null and reused IDs, and duplicates."""
    rng = random.Random(7)
    shared_text = prose(rng, 60)
    long_text = "\n".join(prose(rng, 2000) for _ in range(120))
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, long_text),
        (-5, f"{prose(rng, 5)} {shared_text}"),
        *[(1101, f"{shared_text}\n{prose(rng, 20)}")] * 2,
        (1102, prose(rng, 90) + "\n" + shared_text),
        (1102, prose(rng, 14)),
        (None, shared_text),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def least_of_groups(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
