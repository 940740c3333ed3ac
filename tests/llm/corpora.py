"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.landing import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "two  WORDS\r\n",
    "nul\0inside \x1c and\x0bcontrols\x85",
    "Ünïcode ÉÈ straße İi no-break 漢字かな 🏒🥅 é",
    "it's they'LL 12,345.6 <|endoftext|>   spaced   ",
    "a" * 3000,
    "ab" * 700,
    "la " * 500,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds share no long n-grams."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "pu",
        "ré",
        "so",
        "ti",
        "vu",
        "zä",
        "bo",
        "da",
        "fe",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, duplicates, id conflicts and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]))
    duplicates = [(100, generate_text(2, 40))] * 2 + [
        (101, generate_text(3, 40)),
        (101, generate_text(4, 40)),
        (0, None),
    ]
    return [
        *rows,
        *duplicates,
        (None, generate_text(2, 40)),
        (None, None),
        (-(2**62), generate_text(5, 40)),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus one with a dotted name."""
    return df.withColumns({name: lit("mine") for name in (*names, "doc", "odd.name")})


def read_sample_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def find_component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each node's connected component. ``edges`` index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
