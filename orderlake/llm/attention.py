"""A quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are per document, but low quality often comes from just a few passages. The model encodes each passage,
pools the encodings with attention and scores the result. All three parts are trained jointly on the document labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import sizes_to_offsets, flatten_lists, to_list_array
from orderlake.llm.learning import Adam, sigmoid
from orderlake.llm.passages import N_FEATURES, Bags, build_passage_bags
from orderlake.llm.samples import SampleLimit, sample_labelled
from orderlake.llm.texts import apply_text_udf

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters. ``sample`` limits the size of the labelled training set."""

    sample: SampleLimit = SampleLimit(documents=10_000, text_bytes=48 * 1024 * 1024)
    passage_words: int = 48
    encoding_size: int = 24
    attention_size: int = 12
    steps: int = 1200
    documents_per_step: int = 48
    rate: float = 0.02
    decay: float = 1e-4


class Activations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_weights(config: TrainingConfig, rng: np.random.Generator) -> Weights:
    encoding_size = config.encoding_size
    attention_size = config.attention_size
    return {
        "encoder": rng.normal(0, 0.4, (N_FEATURES, encoding_size)),
        "encoder_bias": np.zeros(encoding_size),
        "content": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "focus": rng.normal(0, attention_size**-0.5, attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, bags: Bags) -> Activations:
    starts = bags.bounds[:-1]
    sizes = np.diff(bags.bounds)
    encodings = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"])
    gates = sigmoid(encodings @ weights["gate"])
    energies = (content * gates) @ weights["focus"]
    attention = np.exp(
        energies - np.repeat(np.maximum.reduceat(energies, starts), sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, starts)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encodings, content, gates, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean log loss. Each ``d_x`` is the derivative of the loss with respect to ``x``."""
    encodings, content, gates, attention, pooled, scores = forward(weights, bags)
    sizes = np.diff(bags.bounds)
    d_logits = (scores - labels) / len(labels)
    d_passage_logits = np.repeat(d_logits, sizes) * attention
    d_energies = d_passage_logits * (
        encodings @ weights["output"] - np.repeat(pooled @ weights["output"], sizes)
    )
    d_gated = np.outer(d_energies, weights["focus"])
    d_content = d_gated * gates * (1 - content**2)
    d_gates = d_gated * content * gates * (1 - gates)
    d_encodings = (
        np.outer(d_passage_logits, weights["output"])
        + d_content @ weights["content"].T
        + d_gates @ weights["gate"].T
    )
    d_encoder = d_encodings * (1 - encodings**2)
    return {
        "encoder": bags.features.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gates,
        "focus": d_energies @ (content * gates),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _train_weights(bags: Bags, labels: np.ndarray, config: TrainingConfig) -> Weights:
    rng = np.random.default_rng(config.sample.seed)
    weights = init_weights(config, rng)
    optimizer = Adam(weights)
    for step in range(config.steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=config.documents_per_step)
        grads = compute_gradients(
            weights, bags.take(batch_indices), labels[batch_indices]
        )
        regularized_grads = {
            name: grad + config.decay * weights[name] for name, grad in grads.items()
        }
        optimizer.step(regularized_grads, config.rate * (1 - step / config.steps))
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    passage_words: int

    def _judge(self, texts: pa.Array) -> pa.Array:
        bags = build_passage_bags(texts, self.passage_words)
        outputs = forward(self.weights, bags)
        # Round to keep scores deterministic: the last bits of a matrix product can vary with the rest of the batch.
        scores = pa.array(np.round(outputs.scores, 9))
        return pa.StructArray.from_arrays(
            [scores, to_list_array(outputs.attention, bags.bounds)],
            ["score", "attention"],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, and ``attention``, the per-passage weights.

        The score depends only on the text, so duplicate rows get the same score. Null or empty text is treated as
        one empty passage.
        """
        scored_df = docs.withColumn(
            "score",
            apply_text_udf(
                self._judge, "struct<score: double, attention: array<double>>"
            ),
        )
        return scored_df.withColumns(
            {"score": F.col("score.score"), "attention": F.col("score.attention")}
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on ``(doc_id, text)`` documents labelled good (1) or bad (0) by ``(doc_id, label)`` rows.

    Executors extract passage features from a bounded sample, and only those features are collected to the driver.
    Training is deterministic. With no labelled documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        bags = build_passage_bags(texts, config.passage_words)
        return to_list_array(bags.features.ravel(), bags.bounds * N_FEATURES)

    sample = (
        sample_labelled(docs, labels, config.sample)
        .select(
            "doc_id",
            F.xxhash64("text").alias("tie"),
            "label",
            apply_text_udf(extract_features, "array<float>").alias("bag"),
        )
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    )
    sizes = pc.list_value_length(sample["bag"]).to_numpy() // N_FEATURES
    bags = Bags(
        flatten_lists(sample["bag"]).reshape(-1, N_FEATURES), sizes_to_offsets(sizes)
    )
    return QualityModel(
        _train_weights(bags, sample["label"].to_numpy(), config), config.passage_words
    )
