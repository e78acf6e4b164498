"""Per-series numerical kernels (numpy) run inside grouped pandas functions.

Each function works on one short weekly series (tens to hundreds of points). Spark distributes
the series: ``groupBy(keys).applyInPandas`` hands every group to one of these kernels, so a
panel of many series is solved in parallel and no series is ever sent to the driver.
"""

from __future__ import annotations

import math

import numpy as np

# ---- autocorrelation / partial autocorrelation ----------------------------------------------


def pacf_yule_walker(y: np.ndarray, nlags: int = 26) -> list[float | None]:
    """PACF by Yule-Walker with autocovariances divided by n - k; None when n <= 2*nlags or constant."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n <= 2 * nlags or np.ptp(y) == 0:
        return [None] * (nlags + 1)
    x = y - y.mean()
    r = np.array([np.dot(x[: n - k], x[k:]) / (n - k) for k in range(nlags + 1)])
    out = [1.0]
    for k in range(1, nlags + 1):
        R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        try:
            phi = np.linalg.solve(R, r[1: k + 1])
            out.append(float(phi[-1]))
        except np.linalg.LinAlgError:
            out.append(None)
    return out


# ---- augmented Dickey-Fuller -----------------------------------------------------------------

def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _adf_design(y: np.ndarray, lag: int, nobs: int):
    """Regression rows of dy_t on [const, y_{t-1}, dy_{t-1..t-lag}] over the last ``nobs`` rows."""
    dy = np.diff(y)
    rows = np.arange(len(dy) - nobs, len(dy))
    cols = [np.ones(nobs), y[rows]]
    cols += [dy[rows - i] for i in range(1, lag + 1)]
    return dy[rows], np.column_stack(cols)


def mackinnon_p(t: float) -> float:
    """MacKinnon (1994) approximate p-value, constant-only regression, one variable."""
    if t > 2.74:
        return 1.0
    if t < -18.83:
        return 0.0
    if t <= -1.61:
        z = 2.1659 + 1.4412 * t + 0.038269 * t * t
    else:
        z = 1.7339 + 0.93202 * t - 0.12745 * t * t - 0.010368 * t ** 3
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def adf_test(y: np.ndarray, max_lag: int | None = None):
    """(statistic, p_value, used_lag, n_obs) or None when the series is too short or degenerate."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    nobs = n - 1 - max_lag
    if nobs < max_lag + 3 or np.ptp(y) == 0:
        return None
    best = None
    for p in range(max_lag + 1):
        dep, X = _adf_design(y, p, nobs)
        _, ssr = _ols(dep, X)
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    nobs_p = n - 1 - p
    dep, X = _adf_design(y, p, nobs_p)
    beta, ssr = _ols(dep, X)
    dof = nobs_p - X.shape[1]
    if dof <= 0:
        return None
    sigma2 = ssr / dof
    try:
        cov = sigma2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(beta[1] / se)
    return stat, mackinnon_p(stat), p, nobs_p


# ---- additive Holt-Winters ---------------------------------------------------------------------

def hw_initial(y: np.ndarray, m: int):
    """Initial level, trend and seasonals s_{1-m}..s_0 from the first two seasons."""
    b = (y[m: 2 * m].mean() - y[:m].mean()) / m
    level = y[:m].mean() - b * (m + 1) / 2.0
    i = np.arange(1, m + 1)
    s = ((y[:m] - (level + b * i)) + (y[m: 2 * m] - (level + b * (i + m)))) / 2.0
    return level, b, s


def hw_run(y: np.ndarray, m: int, alpha, beta, gamma, horizon: int = 0):
    """Additive Holt-Winters for one or many parameter triples at once (numpy broadcasting).

    Returns (fitted[P, n], sse[P], forecast[P, horizon]).
    """
    y = np.asarray(y, dtype=float)
    a = np.atleast_1d(np.asarray(alpha, dtype=float))
    bt = np.atleast_1d(np.asarray(beta, dtype=float))
    g = np.atleast_1d(np.asarray(gamma, dtype=float))
    P = max(len(a), len(bt), len(g))
    a, bt, g = (np.broadcast_to(v, (P,)) for v in (a, bt, g))
    l0, b0, s0 = hw_initial(y, m)
    level = np.full(P, l0)
    trend = np.full(P, b0)
    season = np.tile(s0, (P, 1))
    n = len(y)
    fitted = np.empty((P, n))
    for t in range(n):
        j = t % m
        s_old = season[:, j]
        f = level + trend + s_old
        fitted[:, t] = f
        new_level = a * (y[t] - s_old) + (1 - a) * (level + trend)
        new_trend = bt * (new_level - level) + (1 - bt) * trend
        season[:, j] = g * (y[t] - level - trend) + (1 - g) * s_old
        level, trend = new_level, new_trend
    sse = ((y[None, :] - fitted) ** 2).sum(axis=1)
    fc = np.empty((P, horizon))
    for h in range(1, horizon + 1):
        fc[:, h - 1] = level + h * trend + season[:, (n + (h - 1) % m) % m]
    return fitted, sse, fc


def hw_fit(y: np.ndarray, m: int = 13):
    """Least-squares (alpha, beta, gamma) in [0,1]^3: full 0.1 grid, then two finer local grids.

    Every stage keeps the best point found so far, so the result is never worse than any point
    of the 0.1 grid.
    """
    y = np.asarray(y, dtype=float)
    best = None
    centre = None
    for step, half in ((0.1, None), (0.01, 10), (0.001, 10)):
        if half is None:
            axes = [np.round(np.arange(0, 11) * step, 10)] * 3
        else:
            axes = [np.clip(np.round(c + np.arange(-half, half + 1) * step, 10), 0, 1) for c in centre]
            axes = [np.unique(ax) for ax in axes]
        A, B, G = np.meshgrid(*axes, indexing="ij")
        _, sse, _ = hw_run(y, m, A.ravel(), B.ravel(), G.ravel())
        k = int(np.argmin(sse))
        cand = (float(sse[k]), float(A.ravel()[k]), float(B.ravel()[k]), float(G.ravel()[k]))
        if best is None or cand[0] < best[0]:
            best = cand
        centre = best[1:]
    sse, a, b, g = best
    return a, b, g, sse


# ---- seasonal ARIMA by exact likelihood -------------------------------------------------------

#: Bound of each ARMA coefficient: inside it every model is stationary and invertible, so no forecast can run away.
LARGEST = 0.98


def sarma_filter(w: np.ndarray, params: np.ndarray, s: int, horizon: int = 0):
    """(deviance[P], forecast[P, horizon]) of seasonal ARMA(1,1)(1,1)s models of ``w``, for many parameter rows at once.

    A row holds (ar, ma, seasonal ar, seasonal ma) of (1 - ar B)(1 - sar B^s) w = (1 + ma B)(1 + sma B^s) e. A Kalman filter in the state space
    of the product gives the exact Gaussian likelihood; the deviance is -2 ln of it without constants, at the best innovation variance.
    """
    ar, ma, sar, sma = np.asarray(params, dtype=float).T
    count, r = len(ar), s + 2
    phi, load = np.zeros((count, r)), np.zeros((count, r))
    load[:, 0] = 1.0
    phi[:, 0] += ar
    phi[:, s - 1] += sar
    phi[:, s] -= ar * sar
    load[:, 1] += ma
    load[:, s] += sma
    load[:, s + 1] += ma * sma
    move = np.zeros((count, r, r))
    move[:, :, 0] = phi
    move[:, np.arange(r - 1), np.arange(1, r)] = 1.0
    noise = load[:, :, None] * load[:, None, :]
    spread, power = noise.copy(), move.copy()  # the stationary covariance, summed by doubling
    while np.abs(power).max() > 1e-12:
        spread = spread + power @ spread @ power.transpose(0, 2, 1)
        power = power @ power
    state = np.zeros((count, r))
    squares, logs = np.zeros(count), np.zeros(count)
    for value in w:
        scale = spread[:, 0, 0]
        gain = spread[:, :, 0] / scale[:, None]
        miss = value - state[:, 0]
        squares += miss ** 2 / scale
        logs += np.log(scale)
        state = np.einsum("pij,pj->pi", move, state + gain * miss[:, None])
        spread = move @ (spread - gain[:, :, None] * spread[:, None, 0, :]) @ move.transpose(0, 2, 1) + noise
    ahead = np.empty((count, horizon))
    for h in range(horizon):
        ahead[:, h] = state[:, 0]
        state = np.einsum("pij,pj->pi", move, state)
    tiny = np.finfo(float).tiny
    return len(w) * np.log(np.maximum(squares / max(len(w), 1), tiny)) + logs, ahead


def sarma_fit(w: np.ndarray, s: int) -> np.ndarray:
    """The likeliest (ar, ma, seasonal ar, seasonal ma): a coarse grid, then steps to better neighbours on ever finer ones."""
    offsets = np.stack(np.meshgrid(*[[-1, 0, 1]] * 4, indexing="ij"), -1).reshape(-1, 4)
    grid = np.stack(np.meshgrid(*[[-0.8, -0.4, 0.0, 0.4, 0.8]] * 4, indexing="ij"), -1).reshape(-1, 4)
    deviance, _ = sarma_filter(w, grid, s)
    best, lowest = grid[deviance.argmin()], deviance.min()
    step = 0.2
    while step > 0.004:
        near = np.clip(best + step * offsets, -LARGEST, LARGEST)
        deviance, _ = sarma_filter(w, near, s)
        if deviance.min() < lowest - 1e-9:
            best, lowest = near[deviance.argmin()], deviance.min()
        else:
            step /= 2
    return best


def sarima_forecast(y: np.ndarray, horizon: int, s: int = 12) -> tuple[np.ndarray, np.ndarray] | None:
    """Forecast and (ar, ma, seasonal ar, seasonal ma) of a seasonal ARIMA (1,1,1)(1,1,1)s; None below 2 s + 1 values.

    The series is differenced by one step and by one season, fitted by exact likelihood, and both differences are undone.
    """
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * s + 1 or not np.all(np.isfinite(y)):
        return None
    steps = np.diff(y)
    w = steps[s:] - steps[:-s]
    scale = np.abs(w).max() or 1.0
    best = sarma_fit(w / scale, s)
    _, ahead = sarma_filter(w / scale, best[None], s, horizon)
    steps = list(steps)
    for value in ahead[0] * scale:
        steps.append(value + steps[-s])
    return y[-1] + np.cumsum(steps[len(y) - 1:]), best
