"""A toxicity classifier trained with weak supervision (Ratner et al., 2016).

Lexicons and patterns act as labelling functions (voters) on every document. A label model estimates each voter's
reliability from the votes across the corpus and converts votes into probabilistic labels. A linear classifier over
terms is trained on those labels, so it also learns abusive terms that only co-occur with the ones the voters match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import sizes_to_offsets, flatten_lists, to_list_array
from orderlake.llm.frames import checkpoint_to_parquet
from orderlake.llm.label_model import LabelModel, fit_label_model, unpack_votes
from orderlake.llm.learning import Adam, sigmoid
from orderlake.llm.samples import (
    SampleLimit,
    sample_labelled,
    sample_texts,
    deduplicate_sample,
)
from orderlake.llm.terms import match_terms, select_predictive_terms
from orderlake.llm.texts import apply_text_udf
from orderlake.llm.voters import DEFAULT_VOTERS, Voters, with_mined_lexicons


@dataclass(frozen=True)
class WeakSupervisionConfig:
    """Voters and training hyperparameters for the classifier.

    ``sample`` limits both the labelled documents used to mine lexicons and the posterior-labelled documents used
    to train the classifier. The label model is fitted on all documents.
    """

    voters: Voters = DEFAULT_VOTERS
    sample: SampleLimit = SampleLimit(documents=12_000, text_bytes=48 * 1024 * 1024)
    max_terms: int = 10_000
    steps: int = 300
    rate: float = 0.3
    ridge: float = 0.2


@dataclass(frozen=True)
class _TermFeatures:
    """One binary feature per term, plus one per lexicon so that its rare and common terms share a weight."""

    terms: list[str]
    voters: Voters

    def __len__(self) -> int:
        return len(self.terms) + len(self.voters.lexicons)

    def of(self, texts: pa.Array) -> pa.ListArray:
        """Return the active feature indices for each text."""
        matches = match_terms(texts, self.terms)
        rows, terms = matches.terms()
        voted_rows, lexicons = np.nonzero(
            self.voters.lexicon_votes(matches, self.terms)
        )
        rows = np.append(rows, voted_rows)
        features = np.append(terms, len(self.terms) + lexicons).astype(np.int32)
        return to_list_array(
            features[np.argsort(rows, kind="stable")],
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))),
        )


def _predict_probabilities(
    weights: dict[str, np.ndarray], rows: np.ndarray, features: np.ndarray, n_rows: int
) -> np.ndarray:
    return sigmoid(
        np.bincount(rows, weights["features"][features], n_rows) + weights["bias"]
    )


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    features: _TermFeatures
    weights: dict[str, np.ndarray]

    def _judge(self, texts: pa.Array) -> pa.Array:
        feature_ids = self.features.of(texts)
        rows = pc.list_parent_indices(feature_ids).to_numpy()
        return pa.array(
            _predict_probabilities(
                self.weights, rows, flatten_lists(feature_ids), len(texts)
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic.

        The score depends only on the text, so duplicate rows get the same score. Null or empty text is scored
        like any text with no known terms.
        """
        return docs.withColumn("score", apply_text_udf(self._judge, "double"))


def _fit_voter_label_model(
    docs: DataFrame, labelled: DataFrame | None, voters: Voters
) -> LabelModel:
    """Fit the label model on document counts per vote bitmask. Collects at most ``2 ** n_voters`` rows."""
    rows = docs.select("text", F.lit(None).cast("double").alias("label"))
    rows = (
        rows if labelled is None else rows.unionByName(labelled.select("text", "label"))
    )
    counts = (
        rows.select(apply_text_udf(voters.ballots, "long").alias("ballot"), "label")
        .groupBy("ballot")
        .agg(
            F.count_if(F.col("label").isNull()),
            F.count_if(F.col("label") <= 0.5),
            F.count_if(F.col("label") > 0.5),
        )
    )
    table = np.array(sorted(counts.collect()), np.int64).reshape(-1, 4).T
    return fit_label_model(
        unpack_votes(table[0], len(voters.names)), table[1], table[2:]
    )


def _fit_weights(
    sample: DataFrame,
    features: _TermFeatures,
    prevalence: float,
    config: WeakSupervisionConfig,
) -> dict[str, np.ndarray]:
    """Fit an L2-regularised logistic regression on probabilistic labels."""
    features_col = apply_text_udf(features.of, "array<int>").alias("has")
    table = (
        sample.select("doc_id", F.xxhash64("text").alias("tie"), "label", features_col)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    )
    labels = table["label"].to_numpy()
    feature_ids = flatten_lists(table["has"])
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(table["has"]).to_numpy()
    )
    weights = {
        "features": np.zeros(len(features)),
        "bias": np.array([np.log(prevalence / (1 - prevalence))]),
    }
    optimizer = Adam(weights)
    for step in range(config.steps):
        errors = (
            _predict_probabilities(weights, rows, feature_ids, len(labels)) - labels
        )
        grads = (
            np.bincount(feature_ids, errors[rows], len(features))
            + config.ridge * weights["features"]
        )
        optimizer.step(
            {"features": grads, "bias": errors.sum(keepdims=True)},
            config.rate * (1 - step / config.steps),
        )
    return weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    config: WeakSupervisionConfig = WeakSupervisionConfig(),
) -> ToxicityModel:
    """Train a toxicity classifier on ``(doc_id, text)`` rows.

    ``labels`` optionally provides ``(doc_id, label)`` rows, with 1 for toxic. They are used to mine extra lexicons
    and stabilise the label model; the classifier itself is trained only on posterior labels. Null labels are
    ignored. Training is deterministic, and a model trained on no documents scores every text 0.1.
    """
    voters, labelled = config.voters, None
    if labels is not None:
        labelled = deduplicate_sample(sample_labelled(docs, labels, config.sample))
        voters = with_mined_lexicons(voters, labelled, config.max_terms)
    label_model = _fit_voter_label_model(docs, labelled, voters)

    posterior = apply_text_udf(
        lambda texts: pa.array(label_model.posterior(voters.votes(texts))), "double"
    )
    sample = checkpoint_to_parquet(
        deduplicate_sample(sample_texts(docs, config.sample)).withColumn(
            "label", posterior
        )
    )
    predictive_terms = select_predictive_terms(
        sample, precision=0.5, most=config.max_terms
    )
    features = _TermFeatures(
        list(dict.fromkeys([*predictive_terms, *voters.terms])), voters
    )
    return ToxicityModel(
        voters,
        label_model,
        features,
        _fit_weights(sample, features, label_model.prevalence, config),
    )
