"""Numerical kernels: Holt-Winters, ADF, PACF, seasonal ARIMA."""

import numpy as np

from lanewise.functions import tsmath


def _trend_season(n=78, m=13):
    t = np.arange(1, n + 1)
    season = 10 * np.sin(2 * np.pi * (t % m) / m)
    return 50 + 0.5 * t + season


def test_hw_recovers_noise_free_series():
    y = _trend_season(91)
    fitted, sse, fc = tsmath.hw_run(y[:78], 13, 0.3, 0.1, 0.1, 13)
    assert abs(sse[0]) < 1e-12
    assert np.allclose(fc[0], y[78:91], atol=1e-8)


def test_hw_fit_not_worse_than_grid():
    rng = np.random.default_rng(1)
    y = _trend_season(73) + rng.normal(0, 3, 73)
    a, b, g, sse = tsmath.hw_fit(y, 13)
    grid = np.round(np.arange(11) * 0.1, 10)
    A, B, G = np.meshgrid(grid, grid, grid, indexing="ij")
    _, gsse, _ = tsmath.hw_run(y, 13, A.ravel(), B.ravel(), G.ravel())
    assert sse <= gsse.min() + 1e-9
    assert 0 <= a <= 1 and 0 <= b <= 1 and 0 <= g <= 1
    _, again, _ = tsmath.hw_run(y, 13, a, b, g)
    assert abs(again[0] - sse) < 1e-6


def test_adf_distinguishes_noise_and_random_walk():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=120)
    walk = np.cumsum(rng.normal(size=120))
    stat_n, p_n, lag_n, nobs_n = tsmath.adf_test(noise)
    stat_w, p_w, _, _ = tsmath.adf_test(walk)
    assert p_n < 0.05 and p_w > 0.05
    assert nobs_n == 120 - 1 - lag_n
    assert tsmath.adf_test(np.ones(50)) is None


def test_mackinnon_bounds():
    assert tsmath.mackinnon_p(3.0) == 1.0
    assert tsmath.mackinnon_p(-20.0) == 0.0
    assert 0 < tsmath.mackinnon_p(-2.0) < tsmath.mackinnon_p(-1.0) < 1


def test_pacf_ar1():
    rng = np.random.default_rng(3)
    x = np.zeros(2000)
    for t in range(1, 2000):
        x[t] = 0.6 * x[t - 1] + rng.normal()
    p = tsmath.pacf_yule_walker(x, 5)
    assert p[0] == 1.0 and abs(p[1] - 0.6) < 0.05 and all(abs(v) < 0.08 for v in p[2:])
    assert tsmath.pacf_yule_walker(x[:52], 26) == [None] * 27
    assert tsmath.pacf_yule_walker(np.ones(100), 26) == [None] * 27


def simulated_sarma(n, ar, ma, sar, sma, s, seed):
    """A seasonal ARMA series by its plain recursion, after a run-in."""
    e = np.random.default_rng(seed).normal(size=n + 500)
    w = np.zeros(n + 500)
    for t in range(s + 1, len(w)):
        w[t] = ar * w[t - 1] + sar * w[t - s] - ar * sar * w[t - s - 1] + e[t] + ma * e[t - 1] + sma * e[t - s] + ma * sma * e[t - s - 1]
    return w[500:]


def test_sarma_likelihood_is_that_of_the_dense_covariance():
    s, n, params = 4, 30, (0.5, -0.3, 0.4, 0.6)
    ar, ma, sar, sma = params
    weight = np.zeros(2000)  # of past innovations in a value
    pulse = np.zeros(2000)
    pulse[[0, 1, s, s + 1]] = 1, ma, sma, ma * sma
    for t in range(2000):
        weight[t] = pulse[t] + sum(c * weight[t - k] for k, c in ((1, ar), (s, sar), (s + 1, -ar * sar)) if t >= k)
    cov = np.array([[weight[:2000 - abs(i - j)] @ weight[abs(i - j):] for j in range(n)] for i in range(n)])
    w = simulated_sarma(n, *params, s, seed=4)
    want = n * np.log(w @ np.linalg.solve(cov, w) / n) + np.linalg.slogdet(cov)[1]
    deviance, ahead = tsmath.sarma_filter(w, np.array([params]), s, 3)
    assert np.isclose(deviance[0], want)
    cross = np.array([[weight[:2000 - (n + h - j)] @ weight[n + h - j:] for j in range(n)] for h in range(3)])
    assert np.allclose(ahead[0], cross @ np.linalg.solve(cov, w))


def test_sarma_fit_finds_the_parameters_of_a_simulated_series():
    for params in ((0.6, 0.3, 0.5, 0.4), (0.7, -0.4, -0.3, -0.5)):  # no side of a factor nearly cancels the other, so each can be told
        w = simulated_sarma(1000, *params, 12, seed=9)
        got = tsmath.sarma_fit(w, 12)
        assert np.allclose(got, params, atol=0.12)
        deviance, _ = tsmath.sarma_filter(w, np.array([got, params]), 12)
        assert deviance[0] <= deviance[1]


def test_sarima_forecasts_seasons_and_stays_finite():
    t = np.arange(120)
    y = 100 + 0.3 * t + 8 * np.sin(2 * np.pi * t / 12)
    assert np.allclose(tsmath.sarima_forecast(y[:108], 12)[0], y[108:], atol=1e-6)
    assert tsmath.sarima_forecast(y[:24], 12) is None
    rng = np.random.default_rng(5)
    for odd in (np.ones(60), np.zeros(25), np.exp(np.arange(60.0)), np.where(np.arange(60) == 59, 1e12, 1.0), rng.normal(size=25), np.cumsum(rng.normal(size=73))):
        ahead, best = tsmath.sarima_forecast(odd, 200)
        assert np.all(np.isfinite(ahead)) and np.abs(best).max() <= tsmath.LARGEST
