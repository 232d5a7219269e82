"""Small test corpora and reference implementations of logic shared by several operators. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node bucket hash digest size row key order first line line_no tokens words trusted score kept shard slot part "
    "position positions document copies payload head original offset place count group lot rank item_ids overlap"
).split()


class TextGenerator(random.Random):
    def __init__(self, seed: int = 0):
        super().__init__(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"
        ]
        self.vocabulary = [
            "".join(self.choices(syllables, k=1 + rank.bit_length() // 5))
            for rank in range(5000)
        ]
        self.weights = [1 / (rank + 3) for rank in range(5000)]

    def words(self, n_words: int) -> list[str]:
        return self.choices(self.vocabulary, self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)


EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "É",
        "é",
        "1 2 3",
        "a\xa0b c d\x85e\x1f",
        "nul\x00 byte",
    ],
    *[
        "日本語のテキスト" * 9,
        "😀 a 😀 b 😀 c",
        "x" * 70_000,
        "x" * 69_999 + "y",
        "a b c d e",
        "A  b\tc\nd e\n",
    ],
    *[
        "a b c d e f",
        "go " * 300,
        "<|endoftext|> it's #1 & <b>50%</b> | $5*",
        "same\r\nsame\r\nsame",
    ],
    TextGenerator(9).text(30_000),
]


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows for `texts` and the edge-case texts, plus a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (None, rows[0][1])]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    sets: Mapping[Hashable, set], min_jaccard_percent: int
) -> dict:
    """Map each key to the smallest key in its connected component, linking sets by all-pairs Jaccard similarity."""
    roots = {key: key for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and roots[a] != roots[b]
            and 100 * overlap
            >= min_jaccard_percent * (len(set_a) + len(set_b) - overlap)
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                key: new_root if root == old_root else root
                for key, root in roots.items()
            }
    return roots
