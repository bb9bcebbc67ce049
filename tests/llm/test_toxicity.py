"""Tests for toxicity scoring. The abusive texts and labels are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import queries
from orderlake.llm.label_model import fit_label_model, unpack_votes
from orderlake.llm.terms import STEM_LENGTHS
from orderlake.llm.toxicity import fit_toxicity_model
from orderlake.llm.voters import DEFAULT_VOTERS
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    "text, voters",
    [
        ("Such IDIOTS, how «pathetic»!", {"insults", "contempt"}),
        ("Shut up,you are such a liar", {"dismissal", "name_calling"}),
        ("what an 1d10t", {"masked_word"}),
        ("An oxymoron about a dumbbell in Scunthorpe.", set()),
        ("", set()),
    ],
)
def test_voters_match_words_stems_and_patterns(text, voters):
    (votes,) = unpack_votes(
        DEFAULT_VOTERS.ballots(pa.array([text])).to_numpy(), len(DEFAULT_VOTERS.names)
    )
    assert {name for name, vote in zip(DEFAULT_VOTERS.names, votes) if vote} == voters


def test_configured_stems_have_supported_lengths():
    assert all(
        len(term) - 1 in STEM_LENGTHS
        for term in DEFAULT_VOTERS.terms
        if term.endswith("*")
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(11)
    is_toxic = rng.random(60_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.01, 0.02, 0.01, 0.05, 0.15]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    model = fit_label_model(*np.unique(votes.astype(int), axis=0, return_counts=True))
    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.9


def test_classifier_generalises_to_word_not_covered_by_voters(spark):
    toxic_phrases = [
        "stupid idiot, you grobnik",
        "pathetic moron and grobnik",
        "worthless scum, shut up",
        "dumb shitty loser",
    ]
    rows = [
        (
            1000 + i,
            f"{generate_text(i, 40)} {toxic_phrases[i // 5 % 4] if i % 5 == 0 else ''}",
        )
        for i in range(400)
    ]
    docs_df = add_conflicting_columns(documents(spark, rows + build_edge_case_rows()))
    model = fit_toxicity_model(docs_df)
    assert {
        row.doc_id for row in model.score(docs_df).collect() if row.score >= 0.5
    } == set(range(1000, 1400, 5))

    test_rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50) + " Grobniks!"),
        (3, generate_text(1, 60_000) + " stupid idiot"),
    ]
    clean_score, novel_word_score, long_text_score = (
        row.score for row in sorted(model.score(documents(spark, test_rows)).collect())
    )
    assert novel_word_score > 3 * clean_score and long_text_score > 0.5


def test_model_fitted_on_empty_corpus_returns_prior(spark):
    labels_df = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, label int")
    model = fit_toxicity_model(documents(spark, []), labels_df)
    assert model.score(documents(spark, [(1, None)])).first().score == pytest.approx(
        0.1
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_toxicity_scores_query_meets_precision_and_recall_targets_on_held_out_labels(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_rows(data_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    predictions_by_id = {
        row.doc_id: row.predicted for row in scored_rows if row.held_out
    }
    labels = read_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    predicted, is_toxic, is_high_quality = np.array(
        [
            (predictions_by_id[i], *doc_labels)
            for i, *doc_labels in labels
            if i in predictions_by_id
        ],
        bool,
    ).T
    assert is_toxic[predicted].mean() > 0.95
    # Some low-quality documents are labelled toxic but no longer contain any abusive words,
    # so full recall is only achievable on high-quality documents.
    assert (
        predicted[is_toxic & is_high_quality].mean() > 0.95
        and predicted[is_toxic].mean() > 0.9
    )
