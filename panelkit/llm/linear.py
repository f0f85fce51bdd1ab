"""Small linear models fitted on a bounded sample of rows."""

from __future__ import annotations

import numpy as np


def hinge_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    y: np.ndarray,
    size: int,
    cost: float = 1.0,
    epochs: int = 40,
    seed: int = 7,
) -> np.ndarray:
    """Weights of the linear hinge-loss classifier with labels -1 and 1, by dual coordinate descent.

    ``rows`` hold each row's feature numbers (below ``size``) and values. Each
    step solves the dual problem for one row exactly and keeps the weights in
    step with the dual variables. Rows of the rarer class cost more, so that
    both classes have the same total cost.
    """
    rng = np.random.default_rng(seed)
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    limit = cost * 0.5 / np.maximum(share, 1e-9)
    square = np.array([v @ v for _, v in rows])
    dual, w = np.zeros(len(y)), np.zeros(size)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(y)):
            if square[i] == 0:
                continue
            at, value = rows[i]
            gradient = y[i] * (w[at] @ value) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), limit[i])
            if new != dual[i]:
                moved = max(moved, abs(new - dual[i]) * square[i])
                w[at] += (new - dual[i]) * y[i] * value
                dual[i] = new
        if moved < 1e-3:
            break
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Coefficients (intercept last) of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve(
            (x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w
        )
        w -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
