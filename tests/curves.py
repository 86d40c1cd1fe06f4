"""Reference least-squares exponential fit, using a grid search over rates followed by bisection."""

import numpy as np


def fit_reference_exponential(x, y):
    """Return the least-squares coefficients ``(a, b)`` of ``a * exp(b * x)``."""

    def fit_at_rate(rate):
        basis = np.exp(rate * x - (rate * x).max(axis=-1, keepdims=True))
        return basis * (basis @ y / (basis**2).sum(axis=-1))[..., None]

    rates = np.sinh(np.linspace(-8, 8, 4001)) / np.ptp(x)
    best_idx = np.argmin(((y - fit_at_rate(rates[1:-1, None])) ** 2).sum(axis=1))
    low, high = rates[best_idx], rates[best_idx + 2]
    for _ in range(60):
        y_fit = fit_at_rate(rate := (low + high) / 2)
        low, high = (
            (rate, high)
            if (y - y_fit) @ ((x - x[np.abs(y_fit).argmax()]) * y_fit) > 0
            else (low, rate)
        )
    peak_idx = np.abs(y_fit).argmax()
    return y_fit[peak_idx] * np.exp(-rate * x[peak_idx]), rate
