"""A generative label model for weak supervision of text toxicity, fitted by expectation-maximisation (EM).

Given the latent label, each voter (labelling function) may depend on one other voter, its parent. The dependencies
form the forest of maximum conditional mutual information (Chow and Liu, 1968), so correlated voters are not
counted as independent evidence. The model needs only the number of texts per vote pattern, not the texts.
"""

from dataclasses import dataclass

import numpy as np

from orderlake.llm.learning import sigmoid

_MAX_STEPS = 1000
_TOLERANCE = 1e-5
# Smoothing prior for each voter: a pseudocount per label, and the fire rates on clean and toxic texts.
_PRIOR_PSEUDOCOUNT = 2.0
_PRIOR_FIRE_RATES = np.array([0.01, 0.1])


def unpack_votes(bitmasks: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one row per bitmask and one column per voter."""
    return bitmasks[:, None] >> np.arange(n_voters) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``fire_rates[label, voter, parent's vote]`` is the probability that a voter fires. A parent of -1 means no parent
    and counts as a vote of 0. ``accuracies`` holds each voter's precision (the fraction of its votes that are on
    toxic texts), and ``correlations`` the residual correlations between voters after conditioning on the label.
    """

    prevalence: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given its votes."""
        rates = self.fire_rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        clean_log_lik, toxic_log_lik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            toxic_log_lik
            - clean_log_lik
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def _pair_counts(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by ``[label, voter, other voter, vote, other vote]``."""
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    counts = np.stack(
        [one_hot.T @ (one_hot * weights[:, None]) for weights in label_weights]
    )
    return counts.reshape(2, n_voters, 2, n_voters, 2).transpose(0, 1, 3, 2, 4)


def _learn_dependency_forest(pair_counts: np.ndarray, n_texts: float) -> np.ndarray:
    """Find each voter's parent with Prim's algorithm. An edge's log-likelihood gain must exceed its BIC penalty."""
    label_totals = pair_counts.sum(axis=(3, 4), keepdims=True)
    expected = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=3, keepdims=True)
        / np.maximum(label_totals, 1e-12)
    )
    gains = (pair_counts * np.log((pair_counts + 1e-12) / (expected + 1e-12))).sum(
        axis=(0, 3, 4)
    ) - np.log(n_texts + 1)
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents


def _m_step(votes: np.ndarray, label_weights: np.ndarray) -> LabelModel:
    """Fit the parameters, given that ``label_weights[label, i]`` texts with vote pattern ``i`` have that label."""
    pair_counts = _pair_counts(votes, label_weights)
    label_totals = label_weights.sum(axis=1)
    voters = np.arange(votes.shape[1])
    parents = _learn_dependency_forest(pair_counts, label_totals.sum())
    parent_one_hot = np.stack(
        [_parent_votes(votes, parents) == vote for vote in (0, 1)], axis=2
    )
    parent_counts = np.tensordot(label_weights, parent_one_hot, 1)
    fire_counts = np.tensordot(label_weights, parent_one_hot * votes[:, :, None], 1)
    fire_totals = fire_counts.sum(axis=2)
    marginal_rates = (fire_totals + _PRIOR_PSEUDOCOUNT * _PRIOR_FIRE_RATES[:, None]) / (
        label_totals[:, None] + _PRIOR_PSEUDOCOUNT
    )

    expected = (
        fire_totals[:, :, None]
        * fire_totals[:, None, :]
        / np.maximum(label_totals, 1e-12)[:, None, None]
    )
    covariances = (pair_counts[..., 1, 1] - expected).sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances[voters, voters], 1e-12))
    return LabelModel(
        prevalence=(label_totals[1] + 0.1) / (label_totals.sum() + 1),
        parents=parents,
        fire_rates=(fire_counts + _PRIOR_PSEUDOCOUNT * marginal_rates[:, :, None])
        / (parent_counts + _PRIOR_PSEUDOCOUNT),
        accuracies=(fire_totals[1] + 0.5) / (fire_totals.sum(axis=0) + 1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def fit_label_model(
    votes: np.ndarray,
    text_counts: np.ndarray,
    labelled_counts: np.ndarray | None = None,
) -> LabelModel:
    """Fit the label model with EM, where ``text_counts[i]`` texts have the vote pattern ``votes[i]``.

    ``labelled_counts[label, i]`` optionally counts texts with a known label. They are upweighted by up to 10x to match
    the unlabelled total, which anchors the latent label to toxicity rather than to some other signal the voters share.
    """
    labelled_weights = (
        np.zeros((2, len(votes))) if labelled_counts is None else labelled_counts
    )
    labelled_weights = labelled_weights * np.clip(
        text_counts.sum() / max(labelled_weights.sum(), 1), 1, 10
    )
    p_toxic = 1 - 0.99 * 0.3 ** votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        model = _m_step(
            votes, labelled_weights + np.stack([1 - p_toxic, p_toxic]) * text_counts
        )
        prev_p_toxic = p_toxic
        p_toxic = model.posterior(votes)
        if np.abs(p_toxic - prev_p_toxic).max(initial=0) < _TOLERANCE:
            break
    return model
