"""Linear lasso paths from one Gram pass.

The lasso objective ``Σ(y − x'b)²/(2n) + α·Σ|b|`` depends on the data only
through X'X/n and X'y/n. One aggregate gives both; every penalty on the path is
then solved by coordinate descent on the p × p system, warm-started from the
previous penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from causeway.operators.moments import Gram


def lasso_cd(xtx: np.ndarray, xty: np.ndarray, alpha: float, start: np.ndarray | None = None,
             tol: float = 1e-12, max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise ½b'(X'X/n)b − (X'y/n)'b + α‖b‖₁ by cyclic coordinate descent."""
    p = len(xty)
    b = np.zeros(p) if start is None else start.astype(float).copy()
    diag = np.diag(xtx)
    for _ in range(max_sweeps):
        max_change = 0.0
        for j in range(p):
            if diag[j] <= 0:
                b[j] = 0.0
                continue
            rho = xty[j] - xtx[j] @ b + diag[j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            max_change = max(max_change, abs(new - b[j]))
            b[j] = new
        if max_change < tol * (1 + np.abs(b).max()):
            break
    return b


def lasso_path(xtx: np.ndarray, xty: np.ndarray, alphas: Sequence[float]) -> dict[float, np.ndarray]:
    """Coefficients at each alpha, solved from the largest alpha down with warm starts."""
    out = {}
    b = None
    for a in sorted(alphas, reverse=True):
        b = lasso_cd(xtx, xty, float(a), b)
        out[float(a)] = b.copy()
    return out


@dataclass
class LassoCurve:
    """A cross-validated path: one entry (or row) per penalty, from the largest to the smallest."""

    alphas: np.ndarray
    mean_mse: np.ndarray
    intercepts: np.ndarray
    coefficients: np.ndarray
    best: int


def _add(grams: Sequence[Gram]) -> Gram:
    return Gram(sum(g.n for g in grams), sum(g.xtx for g in grams), sum(g.xty for g in grams), sum(g.sy for g in grams), sum(g.syy for g in grams))


def _centred(g: Gram) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Covariances of the features and with the outcome, and the means, of rows whose first term is the intercept."""
    means, mean_y = g.xtx[0, 1:] / g.n, g.sy / g.n
    return g.xtx[1:, 1:] / g.n - np.outer(means, means), g.xty[1:] / g.n - means * mean_y, means, mean_y


def _path(g: Gram, alphas: np.ndarray) -> np.ndarray:
    """Intercept and coefficients at each penalty; the intercept isn't penalised."""
    xtx, xty, means, mean_y = _centred(g)
    fits = lasso_path(xtx, xty, alphas)
    slopes = np.array([fits[float(a)] for a in alphas])
    return np.column_stack([mean_y - slopes @ means, slopes])


def cross_validated_lasso(blocks: Sequence[Gram], steps: int = 100, span: float = 1e-3) -> LassoCurve | None:
    """Lasso path with the mean squared error of each penalty on rows that the fit has not seen.

    ``blocks`` are the moments of disjoint parts of the rows, the first term being the intercept. The training moments of a part
    are the total minus its own, and its error follows from its moments, so rows are read once for all fits. Penalties fall from
    the smallest one without coefficients by equal factors to ``span`` of it. None if no feature varies with the outcome.
    """
    blocks = [b for b in blocks if b.n > 0]
    if not blocks:
        return None
    whole = _add(blocks)
    largest = float(np.abs(_centred(whole)[1]).max())
    # What rounding leaves of an exact zero, seen from the size of the sums.
    if largest <= 1e-13 * max(1.0, float(np.abs(whole.xty).max()) / whole.n):
        return None
    alphas = largest * span ** (np.arange(steps) / max(steps - 1, 1))
    errors = []
    for i, held in enumerate(blocks):
        others = blocks[:i] + blocks[i + 1 :]
        if others:
            fits = _path(_add(others), alphas)
            errors.append((held.syy - 2 * fits @ held.xty + np.einsum("ai,ij,aj->a", fits, held.xtx, fits)) / held.n)
    fits = _path(whole, alphas)
    mean_mse = np.mean(errors, axis=0) if errors else np.full(steps, np.nan)
    return LassoCurve(alphas, mean_mse, fits[:, 0], fits[:, 1:], int(np.argmin(mean_mse)))
