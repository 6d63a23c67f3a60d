"""Slow, direct versions of the numerical methods, for one series or model at a time."""

import math

import numpy as np
import pandas as pd


def _local_line(
    values: np.ndarray, robustness: np.ndarray, span: int, at: int
) -> float | None:
    n = len(values)
    left = min(max(at - span // 2, 0), max(n - span, 0))
    places = np.arange(left, min(left + span, n))
    radius = np.abs(places - at).max() + max(span - n, 0) // 2
    weights = (1 - (np.abs(places - at) / radius) ** 3) ** 3 * robustness[places]
    if weights.sum() <= 0:
        return None
    weights = weights / weights.sum()
    centre = weights @ places
    level = weights @ values[places]
    variance = weights @ (places - centre) ** 2
    slope = (
        weights @ ((places - centre) * values[places]) / variance
        if variance > 1e-4
        else 0.0
    )
    return level + slope * (at - centre)


def _loess(values: np.ndarray, robustness: np.ndarray, span: int) -> np.ndarray:
    fits = (_local_line(values, robustness, span, at) for at in range(len(values)))
    return np.array([value if fit is None else fit for value, fit in zip(values, fits)])


def stl(values: np.ndarray, period: int = 11) -> np.ndarray:
    """Trend, seasonal and residual as three columns."""
    n = len(values)
    trend, robustness = np.zeros(n), np.ones(n)
    for _ in range(16):
        for _ in range(2):
            cycle = np.empty(n + 2 * period)
            for phase in range(period):
                subseries, weights = (values - trend)[phase::period], robustness[
                    phase::period
                ]
                inner = _loess(subseries, weights, 7)
                first, last = (
                    _local_line(subseries, weights, 7, at)
                    for at in (-1, len(subseries))
                )
                first = inner[0] if first is None else first
                last = inner[-1] if last is None else last
                cycle[phase::period] = [first, *inner, last]
            averaged = cycle
            for width in (period, period, 3):
                averaged = np.convolve(averaged, np.ones(width) / width, "valid")
            seasonal = cycle[period:-period] - _loess(averaged, np.ones(n), 13)
            trend = _loess(values - seasonal, robustness, 21)
        residual = values - trend - seasonal
        robustness = (
            np.clip(1 - (residual / (6 * np.median(np.abs(residual)))) ** 2, 0, 1) ** 2
        )
    return np.column_stack([trend, seasonal, residual])


def acf(values: np.ndarray, max_lag: int = 144) -> np.ndarray:
    centred, n = values - values.mean(), len(values)
    products = np.array(
        [centred[lag:] @ centred[: n - lag] for lag in range(min(max_lag, n - 1) + 1)]
    )
    return products / products[0]


def pacf(values: np.ndarray, max_lag: int = 144) -> np.ndarray:
    """From lag 1 on, by solving each order's Yule-Walker equations afresh."""
    r = acf(values, max_lag)
    orders = range(1, min(max_lag, len(values) // 2 - 1) + 1)
    toeplitz = r[np.abs(np.subtract.outer(range(len(r)), range(len(r))))]
    return np.array(
        [np.linalg.solve(toeplitz[:k, :k], r[1 : k + 1])[-1] for k in orders]
    )


def significant_lags(values: np.ndarray) -> tuple[list[int], list[int]]:
    if np.ptp(values) == 0:
        return [], []
    r, n = acf(values), len(values)
    plain = [
        k
        for k in range(1, len(r))
        if abs(r[k]) > 1.959964 * math.sqrt((1 + 2 * np.sum(r[1:k] ** 2)) / n)
    ]
    return plain, [
        k
        for k, value in enumerate(pacf(values), 1)
        if abs(value) > 1.959964 / math.sqrt(n)
    ]


def adf(values: np.ndarray) -> dict:
    """The statistic, lag order, observations and AIC; NaN where the test is undefined."""
    n, changes = len(values), np.diff(values)
    undefined = dict.fromkeys(["adf_stat", "used_lags", "n_obs", "best_aic"], np.nan)
    if n < 22:
        return undefined

    def regress(lags: int, rows: int) -> tuple[np.ndarray, np.ndarray, float]:
        times = np.arange(n - 1 - rows, n - 1)
        lagged = [changes[times - k] for k in range(1, lags + 1)]
        design = np.column_stack([values[times] - values[0], np.ones(rows), *lagged])
        coefficients = np.linalg.lstsq(design, changes[times], rcond=None)[0]
        return (
            design,
            coefficients,
            np.sum((changes[times] - design @ coefficients) ** 2),
        )

    most = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    shared = n - most - 1
    fits = [regress(lags, shared) for lags in range(most + 1)]
    if np.linalg.matrix_rank(fits[-1][0]) < most + 2 or fits[-1][2] <= 1e-18 * np.sum(
        changes**2
    ):
        return undefined
    aic = [
        shared * (math.log(2 * math.pi * sse / shared) + 1) + 2 * (k + 2)
        for k, (_, _, sse) in enumerate(fits)
    ]
    lags = int(np.argmin(aic))
    design, coefficients, sse = regress(lags, n - lags - 1)
    error = math.sqrt(sse / (len(design) - lags - 2)) * np.linalg.norm(
        np.linalg.pinv(design)[0]
    )
    return {
        "adf_stat": coefficients[0] / error,
        "used_lags": lags,
        "n_obs": len(design),
        "best_aic": aic[lags],
    }


def linear_model(features: np.ndarray, labels: np.ndarray) -> dict:
    varies = np.ptp(features, axis=0) > 0
    means = features.mean(axis=0)
    deviations = features.std(axis=0, ddof=min(1, len(labels) - 1)) * varies

    def standardize(rows: np.ndarray) -> np.ndarray:
        return (rows - means) / np.where(varies, deviations, np.inf)

    coefficients = np.linalg.pinv(standardize(features), rcond=1e-6) @ (
        labels - labels.mean()
    )
    return {
        "means": means,
        "deviations": deviations,
        "intercept": labels.mean(),
        "coefficients": coefficients,
        "predict": lambda rows: labels.mean() + standardize(rows) @ coefficients,
    }


def scores(y: np.ndarray | pd.Series, yhat: np.ndarray | pd.Series) -> dict:
    y, errors = np.asarray(y), np.asarray(yhat) - np.asarray(y)
    return {
        "n": len(y),
        "mae": np.abs(errors).mean(),
        "mape": (np.abs(errors) / np.maximum(np.abs(y), 1e-9)).mean(),
        "rmse": math.sqrt(np.mean(errors**2)),
        "r2": 1 - np.sum(errors**2) / max(np.sum((y - y.mean()) ** 2), 1e-9),
    }


def network_outputs(m: dict[str, np.ndarray], window: np.ndarray) -> np.ndarray:
    h = np.zeros((1, len(m["uz"])))
    for x in window:
        z = 1 / (1 + np.exp(-(x @ m["wz"] + h @ m["uz"] + m["bz"])))
        r = 1 / (1 + np.exp(-(x @ m["wr"] + h @ m["ur"] + m["br"])))
        h = z * h + (1 - z) * np.tanh(
            x @ m["wc"] + m["bc"] + r * (h @ m["uc"] + m["bu"])
        )
    return (np.maximum(h @ m["w1"] + m["b1"], 0) @ m["w2"] + m["b2"])[0]
