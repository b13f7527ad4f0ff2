"""Builders of small corpora. All texts in these tests are made up."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.llm.linking import links_in_tiles

# Names that the operators use for columns of their own.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "node",
        "content",
        "detail",
        "version",
        "block",
        "bucket",
        "doc",
        "first",
        "lines",
        "spans",
    ),
    *(
        "place",
        "order",
        "part",
        "copies",
        "payload",
        "count",
        "kept",
        "score",
        "_salt",
        "_slice",
        "_key",
    ),
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vo wi zé ñu".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(sentences)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """The texts with ids from 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *more)}
    )


def collect_by_id(rows: DataFrame, *values: str) -> dict:
    """Each row's value, or tuple of values, by the first column, which must be unique."""
    collected = rows.select(rows.columns[0], *values).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in collected}


def spy_on_tile_row_counts(monkeypatch, module: str) -> list[int]:
    """A list that receives the number of rows that the module sends into tiles."""
    sent = []

    def counted(meetings: DataFrame, *rest) -> DataFrame:
        sent.append(meetings.count())
        return links_in_tiles(meetings, *rest)

    monkeypatch.setattr(f"{module}.links_in_tiles", counted)
    return sent


def brute_force_components(
    items: Mapping, linked: Callable[[object, object], bool]
) -> dict:
    """Each id's number of links, smallest reachable id and whether that is its own, from all pairs."""
    partners = {
        own: [
            other
            for other in items
            if other != own and linked(items[own], items[other])
        ]
        for own in items
    }
    component = {}
    for root in sorted(items):
        waiting = [root]
        while waiting:
            if (reached := waiting.pop()) not in component:
                component[reached] = root
                waiting += partners[reached]
    return {
        own: (len(partners[own]), component[own], component[own] == own)
        for own in items
    }
