"""Least-squares fit of simple exponential smoothing and Holt's linear trend.

Error-correction form, per observation y(t):

    e = y(t) - (level + trend)
    level <- level + trend + alpha * e
    trend <- trend + alpha * beta * e        (trend fixed at 0 for simple smoothing)

For fixed weights every error is affine in the initial state (l0, b0), so the
best initial state for a weight pair is a 2 x 2 (or 1 x 1) least-squares
solve. The fit evaluates a coarse grid of weights for all pairs at once, then
a finer grid around the best pair, and reports the state recomputed from the
chosen parameters. Only NumPy is used; a call handles one series.
"""

from __future__ import annotations

import numpy as np

COARSE_ALPHA = np.round(np.arange(1, 11) * 0.1, 10)
COARSE_BETA = np.round(np.arange(0, 11) * 0.1, 10)


def _affine_sums(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, trend: bool):
    """Normal-equation sums of the errors as affine functions of (l0, b0)."""
    return next(_affine_pass(y, alpha, beta, trend, [len(y)]))[0]


def _affine_pass(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, trend: bool, ends: list[int]):
    """One pass over y that yields, after each number of observations in ends (rising):

    the normal-equation sums, and level and trend as affine functions of 1, l0 and b0.
    """
    g = alpha.shape[0]
    lc, ll, lb = np.zeros(g), np.ones(g), np.zeros(g)
    bc, bl, bb = np.zeros(g), np.zeros(g), np.ones(g) if trend else np.zeros(g)
    s = np.zeros((g, 6))  # A11, A12, A22, c1, c2, c0
    ab = alpha * beta
    marks = set(ends)
    for n, yt in enumerate(y, 1):
        ec = yt - (lc + bc)
        el = -(ll + bl)
        eb = -(lb + bb)
        s[:, 0] += el * el
        s[:, 1] += el * eb
        s[:, 2] += eb * eb
        s[:, 3] += el * ec
        s[:, 4] += eb * ec
        s[:, 5] += ec * ec
        nlc, nll, nlb = lc + bc + alpha * ec, ll + bl + alpha * el, lb + bb + alpha * eb
        if trend:
            bc, bl, bb = bc + ab * ec, bl + ab * el, bb + ab * eb
        lc, ll, lb = nlc, nll, nlb
        if n in marks:
            yield s.copy(), np.stack([lc, ll, lb], -1), np.stack([bc, bl, bb], -1)


def _solve_initial(s: np.ndarray, trend: bool) -> np.ndarray:
    """Initial state (l0, b0) minimising the squared errors, per weight pair."""
    if trend:
        a = np.stack([np.stack([s[:, 0], s[:, 1]], -1), np.stack([s[:, 1], s[:, 2]], -1)], -2)
        c = np.stack([s[:, 3], s[:, 4]], -1)
        x = -np.einsum("gij,gj->gi", np.linalg.pinv(a), c)
        return x
    l0 = np.where(s[:, 0] > 0, -s[:, 3] / np.where(s[:, 0] > 0, s[:, 0], 1.0), 0.0)
    return np.stack([l0, np.zeros_like(l0)], -1)


def run_recursion(y: np.ndarray, alpha, beta, l0, b0, trend: bool):
    """Final level, final trend and SSE for given parameters (vectorised over pairs)."""
    level = np.asarray(l0, dtype=float).copy()
    slope = np.asarray(b0, dtype=float).copy() if trend else np.zeros_like(level)
    sse = np.zeros_like(level)
    for yt in y:
        e = yt - (level + slope)
        sse += e * e
        level = level + slope + alpha * e
        if trend:
            slope = slope + alpha * beta * e
    return level, slope, sse


def _evaluate(y, alpha, beta, trend):
    x = _solve_initial(_affine_sums(y, alpha, beta, trend), trend)
    level, slope, sse = run_recursion(y, alpha, beta, x[:, 0], x[:, 1], trend)
    sse = np.where(np.isfinite(sse), sse, np.inf)
    return x, sse


def _grid(alphas: np.ndarray, betas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.meshgrid(alphas, betas, indexing="ij")
    return a.ravel(), b.ravel()


def _coarse_grid(trend: bool) -> tuple[np.ndarray, np.ndarray]:
    return _grid(COARSE_ALPHA, COARSE_BETA if trend else np.zeros(1))


def _fine_grid(alpha: float, beta: float, trend: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs around a coarse one."""
    near = [np.unique(np.clip(np.round(c + np.arange(-9, 10) * 0.01, 10), 0.0, 1.0)) for c in (alpha, beta)]
    return _grid(near[0], near[1] if trend else np.zeros(1))


def _best_at(state, trend: bool) -> tuple[float, int, float, float]:
    """(squared errors, pair, final level, final trend) of the best weight pair at one mark of a pass."""
    s, level, slope = state
    start = _solve_initial(s, trend)
    l0, b0 = start.T
    sse = s[:, 0] * l0**2 + 2 * s[:, 1] * l0 * b0 + s[:, 2] * b0**2 + 2 * (s[:, 3] * l0 + s[:, 4] * b0) + s[:, 5]
    sse = np.where(np.isfinite(sse), sse, np.inf)
    pair = int(np.argmin(sse))
    whole = np.array([1.0, l0[pair], b0[pair]])
    return float(sse[pair]), pair, float(level[pair] @ whole), float(slope[pair] @ whole)


def fit_prefixes(y: np.ndarray, ends: list[int], trend: bool) -> list[tuple[float, float] | None]:
    """Final (level, trend) of the fit of each prefix y[:end], as fit_series finds it.

    A pass over the series keeps its state at every end, so no prefix is fitted from
    the start: one pass serves the coarse grid, and one each different fine grid.
    """
    y = np.asarray(y, dtype=float)
    good = [end for end in ends if end >= (3 if trend else 2) and np.all(np.isfinite(y[:end]))]
    if not good:
        return [None] * len(ends)
    z = y - y[0]
    ga, gb = _coarse_grid(trend)
    best = {end: _best_at(state, trend) for end, state in zip(good, _affine_pass(z, ga, gb, trend, good))}
    for centre in {pair for _, pair, _, _ in best.values()}:
        near = [end for end in good if best[end][1] == centre]
        ra, rb = _fine_grid(ga[centre], gb[centre], trend)
        for end, state in zip(near, _affine_pass(z[: near[-1]], ra, rb, trend, near)):
            sse, _, *fit = _best_at(state, trend)
            if sse < best[end][0]:
                best[end] = (sse, centre, *fit)
    return [(best[end][2] + y[0], best[end][3]) if end in best else None for end in ends]


def fit_series(y: np.ndarray, trend: bool):
    """Fit one series; return (alpha, beta, l0, b0, final_level, final_trend, sse) or None.

    Simple smoothing needs 2 observations and Holt 3. The series is shifted
    by its first value during the search for conditioning; the model is
    shift-equivariant, so only the initial level moves back.
    """
    y = np.asarray(y, dtype=float)
    if y.size < (3 if trend else 2) or not np.all(np.isfinite(y)):
        return None
    shift = y[0]
    z = y - shift
    ga, gb = _coarse_grid(trend)
    x, sse = _evaluate(z, ga, gb, trend)
    best = int(np.argmin(sse))
    ra, rb = _fine_grid(ga[best], gb[best], trend)
    rx, rsse = _evaluate(z, ra, rb, trend)
    fine = int(np.argmin(rsse))
    if rsse[fine] < sse[best]:
        alpha, beta, init = ra[fine], rb[fine], rx[fine]
    else:
        alpha, beta, init = ga[best], gb[best], x[best]
    l0 = float(init[0] + shift)
    b0 = float(init[1]) if trend else 0.0
    level, slope, sse_final = run_recursion(y, np.array([alpha]), np.array([beta]), np.array([l0]), np.array([b0]), trend)
    if not np.isfinite(sse_final[0]):
        return None
    return float(alpha), float(beta) if trend else 0.0, l0, b0, float(level[0]), float(slope[0]), float(sse_final[0])


def fit_origins(pdf):
    """Grouped-map body: one series in, its fit of every smoothing model at each origin out.

    Input columns: key, t, y, is_origin.
    """
    import pandas as pd

    pdf = pdf.sort_values("t")
    y, days = pdf["y"].to_numpy(dtype=float), pdf["t"].tolist()
    ends = [i + 1 for i, origin in enumerate(pdf["is_origin"]) if origin]
    rows = []
    for model in ("exp_smoothing", "holt_linear"):
        for end, fit in zip(ends, fit_prefixes(y, ends, model == "holt_linear")):
            if fit:
                rows.append((pdf["key"].iloc[0], model, days[end - 1], *fit))
    return pd.DataFrame(rows, columns=["key", "model_name", "origin", "level", "trend"])


def fit_frame(pdf):
    """Grouped-map body: one series of one model in, at most one fitted row out.

    Input columns: key, model_name, t, y. A fit that cannot be made (too few
    or non-finite values) returns no row, so only that model drops out.
    """
    import pandas as pd

    cols = ["key", "model_name", "alpha", "beta", "initial_level", "initial_trend", "final_level", "final_trend", "sse"]
    pdf = pdf.sort_values("t")
    model = pdf["model_name"].iloc[0]
    res = fit_series(pdf["y"].to_numpy(dtype=float), trend=(model == "holt_linear"))
    return pd.DataFrame([[pdf["key"].iloc[0], model, *res]] if res else [], columns=cols)
