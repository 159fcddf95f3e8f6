"""A generative label model that turns the votes of noisy labelling functions into probabilistic labels.

Given the latent label, each labelling function (LF) fires with its own probability (its accuracy), which
may also depend on one other LF (its correlation). These dependencies form a Chow-Liu tree, which
maximises mutual information conditional on the label, so correlated LFs are not double counted.
All parameters are estimated by expectation maximisation (EM) from the count of each vote pattern.
Ground-truth labels, if available, make the fit semi-supervised.

Positive examples vary: a strong positive triggers many LFs, and a weak positive only one or two.
A single positive class would treat the LFs that don't fire as strong evidence against a weak positive.
Weak positives therefore get their own class when labels are available to separate them from negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior probability that an LF fires on negative, strong positive and weak positive examples.
PRIOR_FIRING = np.array([0.01, 0.5, 0.2])
PRIOR_STRENGTH = 1.0
PRIOR_ITEMS = np.array([1.5, 0.5, 0.5])
# Cap on the total weight of unlabelled examples, as a fraction of the labelled ones. At full weight
# they would make the classes drift away from what the labels mean.
UNLABELLED_WEIGHT = 0.1
# A dependency is kept only if it explains this much log-likelihood and this fraction of one LF's entropy.
# Weaker correlation is attributed to the label, which would otherwise be unidentifiable.
MIN_DEPENDENCY, MIN_DEPENDENT_SHARE = 8.0, 0.2


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``firing[c, j, p]`` is P(LF ``j`` fires | class ``c``, parent vote ``p``).

    Class 0 has label 0 and the others have label 1; ``shares`` holds the class priors. An LF that
    depends on no other is its own parent and has the same probability for both parent votes.
    """

    shares: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    @property
    def positive_share(self) -> float:
        return 1 - self.shares[0]

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each class and each row of 0/1 votes."""
        firing_probs = self.firing[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        return (
            np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(axis=2)
            + np.log(self.shares)[:, None]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        return _softmax(self.log_joint(votes))[1:].sum(axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits))


def _dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest. ``joint`` holds counts by class, LF pair and votes."""
    total = joint.sum(axis=(3, 4), keepdims=True)
    expected = (
        joint.sum(axis=3, keepdims=True)
        * joint.sum(axis=4, keepdims=True)
        / np.maximum(total, 1e-12)
    )
    mutual_info = (joint * np.log((joint + 1e-12) / (expected + 1e-12))).sum(
        axis=(0, 3, 4)
    )
    lf_ids = np.arange(len(mutual_info))
    entropies = mutual_info.diagonal()
    mutual_info = mutual_info * (
        mutual_info >= MIN_DEPENDENT_SHARE * np.minimum.outer(entropies, entropies)
    )
    parents = lf_ids.copy()
    gains = np.full(len(lf_ids), MIN_DEPENDENCY)
    visited = np.zeros(len(lf_ids), bool)
    for _ in lf_ids:
        lf_id = np.argmax(np.where(visited, -np.inf, gains))
        visited[lf_id] = True
        improved = ~visited & (mutual_info[lf_id] > gains)
        parents[improved], gains[improved] = lf_id, mutual_info[lf_id, improved]
    return parents


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model parameters, given the expected count ``weights[c]`` of each vote pattern in class ``c``."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.eye(2)[votes].reshape(len(votes), 2 * len(lf_ids))
    joint = np.stack(
        [one_hot.T @ (one_hot * class_weights[:, None]) for class_weights in weights]
    )
    joint = joint.reshape(len(weights), len(lf_ids), 2, len(lf_ids), 2).swapaxes(2, 3)
    parents = _dependency_tree(joint)
    totals = weights.sum(axis=1, keepdims=True)
    marginal = (
        weights @ votes + PRIOR_STRENGTH * PRIOR_FIRING[: len(weights), None]
    ) / (totals + PRIOR_STRENGTH)
    counts = joint[:, parents, lf_ids]
    conditional = (counts[..., 1] + PRIOR_STRENGTH * marginal[..., None]) / (
        counts.sum(axis=3) + PRIOR_STRENGTH
    )
    firing_probs = np.where(
        (parents == lf_ids)[:, None], marginal[..., None], conditional
    )
    class_counts = totals[:, 0] + PRIOR_ITEMS[: len(weights)]
    return LabelModel(
        class_counts / class_counts.sum(), parents, firing_probs.clip(1e-12, 1 - 1e-12)
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, rounds: int = 60
) -> tuple[LabelModel, np.ndarray]:
    """Fit a model to distinct rows of 0/1 ``votes`` and return it with each row's probability of label 1.

    ``counts`` has three columns: the number of examples with label 0, with label 1 and with no label.
    """
    negative, positive, unlabelled = counts.T
    n_fired = votes.sum(axis=1)
    has_both_labels = positive.any() and negative.any()
    # The responsibilities split each row's positive examples among the positive classes.
    responsibilities = np.ones((1, len(votes)))
    positive_probs = 1 - 0.1**n_fired
    if has_both_labels:
        unlabelled = unlabelled * min(
            UNLABELLED_WEIGHT
            * (negative.sum() + positive.sum())
            / max(unlabelled.sum(), 1),
            1,
        )
        is_strong = 2 * n_fired > np.average(n_fired, weights=positive)
        responsibilities = np.stack([is_strong, ~is_strong])
    for _ in range(rounds):
        weights = [
            negative + unlabelled * (1 - positive_probs),
            (positive + unlabelled * positive_probs) * responsibilities,
        ]
        model = _m_step(votes, np.vstack(weights))
        responsibilities = _softmax(model.log_joint(votes)[1:])
        positive_probs = model.posterior(votes)
    return model, positive_probs
