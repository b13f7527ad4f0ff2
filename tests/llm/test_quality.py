from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from skyledger.llm.chain_crf import ChainCrf
from skyledger.llm.quality import QualityModel
from skyledger.llm.queries import quality_scores, toxicity_scores
from skyledger.llm.training import sample_labelled_texts
from skyledger.sources.landed import read_landed
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_prose,
    with_conflicting_columns,
    make_documents_with_ids,
    random_words,
)


def generate_junk_line(rng: random.Random) -> str:
    """Generate a synthetic low-quality line of text."""
    words = random_words(rng, 20)
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 20)]
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(1)
    good_texts = [
        "\n".join(random_prose(rng, 3) for _ in range(rng.randint(1, 5)))
        for _ in range(150)
    ]
    junk_texts = [
        "\n".join(generate_junk_line(rng) for _ in range(rng.randint(1, 5)))
        for _ in range(150)
    ]
    labels_df = spark.createDataFrame(
        enumerate([1] * 150 + [0] * 152 + [None]), "doc_id long, quality int"
    )
    return QualityModel.fit(
        with_conflicting_columns(
            make_documents(spark, [*good_texts, *junk_texts, None, "", "Unlabelled"])
        ),
        labels_df,
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), 0.3, rng.normal(size=(2, 2)))
    lengths = np.array([4, 0, 1, 6])
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for scores in np.split(features @ crf.weights + crf.bias, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(scores))), int)
        weights = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    assert crf.marginals(features, lengths) == pytest.approx(expected)


def test_lines_are_classified_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    lines = [
        random_prose(rng, 6),
        random_prose(rng, 4),
        random_prose(rng, 3),
        "",
        generate_junk_line(rng),
        generate_junk_line(rng),
        generate_junk_line(rng),
    ]
    quality = model.score(make_documents(spark, ["\n".join(lines)])).first().quality
    assert [(line_idx, line_score > 0.5) for line_idx, line_score in quality.lines] == [
        (line_idx, line_idx < 3) for line_idx in (0, 1, 2, 4, 5, 6)
    ]
    weighted_mean = sum(
        line_score * len(lines[line_idx]) for line_idx, line_score in quality.lines
    ) / sum(map(len, lines))
    assert quality.score == pytest.approx(weighted_mean)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    mixed_quality_text = "\n".join(
        [
            *(random_prose(rng, 2) for _ in range(5_000)),
            *(generate_junk_line(rng) for _ in range(5_000)),
        ]
    )
    rows = [
        (0, None),
        (1, ""),
        (2, " \n\t"),
        (3, mixed_quality_text),
        (None, random_prose(rng, 3)),
        (4, "🙂"),
    ]
    scored_df = model.score(
        with_conflicting_columns(make_documents_with_ids(spark, rows * 2), "quality")
    )
    scores = collect_by_id(
        scored_df.select(
            "doc_id", F.round("quality.score", 9).alias("score")
        ).distinct(),
        "score",
    )
    assert scored_df.count() == 12 and scores[0] == scores[1] == scores[2] == 0
    assert 0.3 < scores[3] < 0.6 and scores[None] > 0.9 and 0 <= scores[4] <= 1


def test_empty_input_returns_no_rows_and_untrained_model_scores_neutral(spark, model):
    assert model.score(make_documents(spark, [])).isEmpty()
    untrained_model = QualityModel.fit(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        untrained_model.score(make_documents(spark, ["a\nb"])).first().quality.score
        == 0.5
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    labelled_df = spark.range(1_000).selectExpr(
        "id", "string(id) AS text", "id % 2 AS label"
    )
    first_sample, second_sample = (
        sorted(
            sample_labelled_texts(
                df, df, id_col="id", text_col="text", label_col="label", max_rows=50
            ).collect()
        )
        for df in (labelled_df, labelled_df.repartition(3))
    )
    assert len(first_sample) == 50 and first_sample == second_sample


def test_classifies_held_out_documents_accurately(spark, small_dir):
    scored_df = (
        quality_scores(spark, small_dir)
        .filter("held_out")
        .join(read_landed(spark, small_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = collect_by_id(
        scored_df.groupBy("quality").agg(avg("predicted").alias("share")), "share"
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path, query):
    scored_df = query(spark, tiny_dir)
    labels_df = read_landed(spark, tiny_dir, "labels").join(
        scored_df.select("doc_id", "held_out"), "doc_id"
    )
    flipped_label_exprs = (
        f"if(held_out, 1 - {label_col}, {label_col}) AS {label_col}"
        for label_col in ("quality", "toxic")
    )
    labels_df.selectExpr("doc_id", *flipped_label_exprs).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_landed(spark, tiny_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_id(scored_df, "score")
    )
