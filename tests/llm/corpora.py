"""Helpers for building test corpora. All documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugelake.sources.literals import arrow_schema, literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    row rank variant digest salt content others parts total best kept keep_id group_size spans cut
    anchor fingerprint root repetition signals stratum symbols label toxic quality n_words score
    held_out words line keywords found sums word count ids piece length offset sequence_id a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "12 345 ... ??? 6",
    "\0\x1c\x1f\x7f\x85 no break　 here﻿",
    "İSTANBUL ǅ ẞ K MİT License ÉCOLE école",
    "高原の朝は寒い。🙂👩‍👩‍👧 é́ ١٢٣ ½",
    "it's  they're   we'll 'd ''s  's I'M\n\n\n x\t\ty  ",
    "<|endoftext|> before<|endoftext|><|endoftext|>'s after  <|endoftext|",
    "line\nline\n\n\n \n \nline\r\nline\r\n#*$%&|<>",
    "MIT license, mit-LICENSE; admit license; mit licenses; émit license. General\nPublic_License",
    "a" * 3000,
    "ab " * 400,
]


def prose(seed: int, n_words: int) -> str:
    """Generate text of random words. Different seeds rarely produce the same word."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[dict]:
    """Return each edge-case text twice, increasing prefixes of one text, and two very long texts."""
    long_text = prose(0, 40_000)
    prefixes = [prose(9, n_words) for n_words in range(300, 312)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *prefixes,
        long_text,
        f"{long_text} under the Apache License",
    ]
    ids = [-(2**63), *range(1000, 1000 + len(texts) - 2), 2**63 - 1]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, texts)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return create_text_df(spark, enumerate(texts))


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return literal_table(spark, rows, "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values (tuples for multiple columns) ordered by ``doc_id``, nulls last."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables, with documents sorted by ID and labels keyed by ID."""

    folder: str
    documents: list[dict]
    labels: dict[int, dict]

    @classmethod
    def read(cls, folder: str) -> Corpus:
        rows = (
            pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
        )
        labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
        return cls(folder, rows, {label["doc_id"]: label for label in labels})

    def column(self, name: str) -> list:
        return [document[name] for document in self.documents]

    def label(self, name: str) -> list[int | None]:
        return [
            self.labels.get(doc_id, {}).get(name) for doc_id in self.column("doc_id")
        ]


def write_corpus(
    folder: Path, rows: list[dict], labels: list[dict], schema: str = DOCUMENT_SCHEMA
) -> Corpus:
    """Write documents and labels as Parquet tables in ``folder``."""
    for name, records, ddl in (
        ("documents", rows, schema),
        ("labels", labels, LABEL_SCHEMA),
    ):
        table = pa.Table.from_pylist(records, arrow_schema(ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return Corpus.read(str(folder))
