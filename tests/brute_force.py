"""Naive single-node reference implementations of the models and metrics to verify Spark jobs."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd


def sigmoid(z):
    return 0.5 * (1 + np.tanh(z / 2))


def add_intercept(x) -> np.ndarray:
    x = np.asarray(x, float)
    return np.column_stack([np.ones(len(x)), x])


def is_test(keys, seed: int, test_fraction: str = "0.3") -> np.ndarray:
    digests = [hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in keys]
    test_digests = set(
        sorted(digests)[: math.ceil(Fraction(test_fraction) * len(digests))]
    )
    return np.array([digest in test_digests for digest in digests], bool)


def folds(keys, k: int = 5) -> np.ndarray:
    fold_ids = np.empty(len(keys), int)
    for fold_id, indices in enumerate(np.array_split(np.argsort(np.asarray(keys)), k)):
        fold_ids[indices] = fold_id
    return fold_ids


def standardize(x, train_rows) -> np.ndarray:
    x = np.asarray(x, float)
    has_variance = np.ptp(x[train_rows], axis=0) > 0
    return (x - x[train_rows].mean(axis=0)) / np.where(
        has_variance, x[train_rows].std(axis=0), 1
    )


def logistic(x, y, c=1.0, penalty="l2", penalize_intercept=False) -> np.ndarray:
    """Fit logistic regression by IRLS, with an inner coordinate descent loop for L1."""
    x, y = add_intercept(x), np.asarray(y, float)
    reg_strength = np.r_[float(penalize_intercept), np.ones(x.shape[1] - 1)] / c
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = sigmoid(x @ w)
        gram = x.T * (p * (1 - p)) @ x
        rhs = gram @ w + x.T @ (y - p)
        if penalty == "l2":
            w = np.linalg.solve(gram + np.diag(reg_strength), rhs)
            continue
        for _ in range(300):
            for j in np.flatnonzero(np.diag(gram)):
                partial_residual = rhs[j] - gram[j] @ w + gram[j, j] * w[j]
                w[j] = (
                    np.sign(partial_residual)
                    * max(abs(partial_residual) - reg_strength[j], 0)
                    / gram[j, j]
                )
    return w


def lda_margins(x, y, x_test) -> tuple[np.ndarray, np.ndarray]:
    x, y = np.asarray(x, float), np.asarray(y)
    classes = np.unique(y)
    means = np.array([x[y == k].mean(axis=0) for k in classes])
    residuals = x - means[np.searchsorted(classes, y)]
    precision = np.linalg.pinv(
        residuals.T @ residuals / (len(x) - len(classes)), 1e-11, True
    )
    log_priors = np.log([(y == k).mean() for k in classes])
    return (
        classes,
        x_test @ precision @ means.T
        - np.diag(means @ precision @ means.T) / 2
        + log_priors,
    )


def exact_svm_margins(x, y, x_test, gamma: float, c: float = 1.0) -> np.ndarray:
    """Compute SVM margins using sequential minimal optimization on the full kernel matrix."""

    def rbf_kernel(a, b):
        return np.exp(-gamma * ((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))

    y_signed = 2.0 * np.asarray(y) - 1
    gram = rbf_kernel(x, x)
    dual = np.zeros(len(x))
    gradient = y_signed.copy()
    lower = np.minimum(0, c * y_signed)
    upper = np.maximum(0, c * y_signed)
    while True:
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return rbf_kernel(x_test, x) @ dual + (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(upper[i] - dual[i], dual[j] - lower[j], unclipped_step)
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        gradient -= step * (gram[i] - gram[j])


def descent(
    x, y, learning_rate, epochs, n_batches=1, initial_weights=None
) -> np.ndarray:
    """Run gradient descent and return one ``[squared_error, *weights]`` row per epoch."""
    x, y = add_intercept(x), np.asarray(y, float)
    w = np.zeros(x.shape[1]) if initial_weights is None else np.array(initial_weights)
    history = []
    for _ in range(epochs):
        squared_error = 0.0
        for indices in filter(len, np.array_split(np.arange(len(y)), n_batches)):
            p = sigmoid(x[indices] @ w)
            squared_error += ((y[indices] - p) ** 2).sum()
            w = w + learning_rate * ((y[indices] - p) * p * (1 - p)) @ x[indices] / len(
                indices
            )
        history.append([squared_error, *w])
    return np.array(history)


def tree(x, y, max_depth: int, n_classes: int, node_id: int = 1) -> dict[int, tuple]:
    """Fit a tree by exhaustive search and return (feature, threshold, class counts) per node."""
    counts = np.bincount(y, minlength=n_classes)
    best_split = (-np.inf, None, None)
    for feature in (
        range(x.shape[1]) if max_depth and np.count_nonzero(counts) > 1 else ()
    ):
        values = np.unique(x[:, feature])
        thresholds = (values[:-1] + values[1:]) / 2
        left_counts = (x[:, feature] <= thresholds[:, None]) @ np.eye(n_classes)[y]
        purity = sum(
            (side**2).sum(axis=1) / side.sum(axis=1)
            for side in (left_counts, counts - left_counts)
        )
        if len(purity) and purity.max() > best_split[0]:
            best_split = (purity.max(), feature, thresholds[purity.argmax()])
    _, feature, threshold = best_split
    nodes = {node_id: (feature, threshold, counts.tolist())}
    if feature is not None:
        for child, mask in enumerate(
            [x[:, feature] <= threshold, x[:, feature] > threshold]
        ):
            nodes |= tree(
                x[mask], y[mask], max_depth - 1, n_classes, 2 * node_id + child
            )
    return nodes


def leaf_counts(nodes: dict, x, max_depth: int) -> np.ndarray:
    counts = []
    for row in x:
        node_id = 1
        while nodes[node_id][0] is not None and node_id < 2**max_depth:
            node_id = 2 * node_id + int(row[nodes[node_id][0]] > nodes[node_id][1])
        counts.append(nodes[node_id][2])
    return np.array(counts)


def majority_accuracy(nodes: dict, x, y, max_depth: int) -> float:
    counts = leaf_counts(nodes, x, max_depth)
    return (2 * counts[np.arange(len(y)), y] > counts.sum(axis=1)).mean()


def scores(x, weights) -> np.ndarray:
    """Return probabilities, summing logits term by term so identical rows get identical scores."""
    return sigmoid(sum(w * values for w, values in zip(weights, add_intercept(x).T)))


def roc_auc(score, label) -> float:
    score = np.asarray(score)
    positive = np.asarray(label) == 1
    return (np.sign(score[positive][:, None] - score[~positive]).mean() + 1) / 2


def average_precision(score, label) -> float:
    score, positive = np.asarray(score), np.asarray(label) == 1
    return np.mean(
        [positive[score >= threshold].mean() for threshold in score[positive]]
    )


def rates(score, label, thresholds) -> pd.DataFrame:
    score = np.asarray(score)
    positive = np.asarray(label) == 1
    predicted = score >= np.asarray(thresholds)[:, None]
    return pd.DataFrame(
        {"fpr": predicted[:, ~positive].mean(1), "tpr": predicted[:, positive].mean(1)}
    )
