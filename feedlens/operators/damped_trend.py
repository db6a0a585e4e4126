"""Damped local-trend model with a global trend and sign-constrained regressors.

Model, with global trend g, regression term r, level l, local slope b and
damping d:

    one-step fit   yhat[t] = g[t] + r[t] + l[t-1] + d*b[t-1]
    level          l[t]    = a*(y[t] - g[t] - r[t]) + (1-a)*(l[t-1] + d*b[t-1])
    slope          b[t]    = c*(l[t] - l[t-1]) + (1-c)*d*b[t-1]
    forecast       yhat[T+h] = g[T+h] + r[T+h] + l[T] + (d + ... + d^h)*b[T]
    variance       sigma^2 * (1 + sum_{j=1}^{h-1} (a*(1 + c*(d + ... + d^j)))^2)

g and r are fitted by least squares, keeping regressor coefficients
non-negative by trying each subset of regressors; a regressor that is constant
over the training rows is dropped. a and c are chosen from a fixed grid by
one-step squared error. The fit is a point estimate, so the bounds ignore
parameter uncertainty.

These are plain NumPy functions applied per series group by
`feedlens.operators.forecast` through `applyInPandas`; a group is one series,
bounded by its number of days.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

DAMPING = 0.8
LEVEL_GRID = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)
SLOPE_GRID = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5)
Z_90 = 1.6448536269514722  # standard normal quantile of 0.95


def trend_feature(t: np.ndarray, trend: str) -> np.ndarray:
    """The global trend's regressor: time, its logarithm, or nothing for a flat one."""
    t = np.asarray(t, dtype=float)
    return {"linear": t, "loglinear": np.log1p(t), "flat": np.zeros_like(t)}[trend]


def nonnegative_lstsq(base: np.ndarray, regs: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least squares on [base | regs] with regs coefficients >= 0.

    Returns (base coefficients, regressor coefficients). Constant regressor
    columns are dropped (coefficient 0).
    """
    k = regs.shape[1] if regs.ndim == 2 else 0
    usable = [j for j in range(k) if np.ptp(regs[:, j]) > 0] if len(y) else []
    best = None
    for r in range(len(usable), -1, -1):
        for subset in itertools.combinations(usable, r):
            x = np.column_stack([base] + [regs[:, j] for j in subset]) if subset else base
            coef, *_ = np.linalg.lstsq(x, y, rcond=None)
            reg_coef = coef[base.shape[1]:]
            if np.any(reg_coef < 0):
                continue
            sse = float(np.sum((y - x @ coef) ** 2))
            if best is None or sse < best[0] - 1e-9:
                full = np.zeros(k)
                for j, v in zip(subset, reg_coef):
                    full[j] = v
                best = (sse, coef[:base.shape[1]], full)
    return best[1], best[2]


def _smooth_grid(resid: np.ndarray, a: np.ndarray, c: np.ndarray, d: float):
    """Runs the level/slope recursion for every (a, c) pair of the grid at once.

    Returns the final level and slope and the one-step squared-error sum per pair.
    """
    level = np.full(a.shape, resid[0], dtype=float)
    slope = np.zeros(a.shape, dtype=float)
    sse = np.zeros(a.shape, dtype=float)
    for y in resid[1:]:
        pred = level + d * slope
        sse += (y - pred) ** 2
        new_level = a * y + (1 - a) * pred
        slope = c * (new_level - level) + (1 - c) * d * slope
        level = new_level
    return level, slope, sse


def fit(t: np.ndarray, y: np.ndarray, regs: np.ndarray, trend: str, damping: float = DAMPING) -> dict:
    """Fits the model to one series; returns its parameters as a dict."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    base = np.column_stack([np.ones(n), trend_feature(t, trend)]) if n else np.zeros((0, 2))
    regs = np.asarray(regs, dtype=float).reshape(n, -1) if n else np.zeros((0, 0))
    if n >= 2:
        (b0, b1), reg_coef = nonnegative_lstsq(base, regs, y)
    else:
        b0, b1, reg_coef = (float(y[0]) if n else 0.0), 0.0, np.zeros(regs.shape[1] if regs.ndim == 2 else 0)
    resid = y - (b0 + b1 * base[:, 1] if n else 0) - (regs @ reg_coef if reg_coef.size else 0)
    if n >= 3:
        a_grid, c_grid = (g.ravel() for g in np.meshgrid(np.array(LEVEL_GRID), np.array(SLOPE_GRID), indexing="ij"))
        levels, slopes, sses = _smooth_grid(resid, a_grid, c_grid, damping)
        # The first pair in grid order wins a tie, as in a nested search.
        i = int(np.flatnonzero(sses <= sses.min() + 1e-12)[0])
        sse, a, c, level, slope = float(sses[i]), float(a_grid[i]), float(c_grid[i]), float(levels[i]), float(slopes[i])
        sigma = math.sqrt(sse / (n - 1))
    else:
        a, c, level, slope, sse = 1.0, 0.0, (float(resid[-1]) if n else 0.0), 0.0, 0.0
        sigma = 0.0
    return {"intercept": float(b0), "slope": float(b1), "coefficients": [float(v) for v in reg_coef],
            "alpha": float(a), "beta": float(c), "damping": float(damping), "level": float(level),
            "local_slope": float(slope), "sigma": float(sigma), "sse": float(sse), "n": int(n)}


def predict(params: dict, t: np.ndarray, regs: np.ndarray, horizon: np.ndarray, trend: str):
    """Point forecast and standard deviation at future times `t` (horizon h >= 1)."""
    t = np.asarray(t, dtype=float)
    h = np.asarray(horizon, dtype=int)
    coef = np.asarray(params["coefficients"], dtype=float)
    regs = np.asarray(regs, dtype=float).reshape(len(t), -1) if coef.size else np.zeros((len(t), 0))
    d, a, c = params["damping"], params["alpha"], params["beta"]
    damp_sum = np.array([sum(d ** j for j in range(1, k + 1)) for k in h])
    mean = (params["intercept"] + params["slope"] * trend_feature(t, trend)
            + (regs @ coef if coef.size else 0.0) + params["level"] + damp_sum * params["local_slope"])
    var = []
    for k in h:
        acc = 1.0
        for j in range(1, k):
            acc += (a * (1 + c * sum(d ** i for i in range(1, j + 1)))) ** 2
        var.append(acc)
    sd = params["sigma"] * np.sqrt(np.asarray(var))
    return mean, sd
