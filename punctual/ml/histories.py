"""Balanced logistic regressions on growing histories, all fitted in the same passes over the rows.

Models that are retrained month after month share most of their rows.  Newton's
method needs only sums over a model's rows, so one pass adds up the sums of
every model at once, and the number of passes does not grow with the models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from punctual.schema import EXPLORATION_FEATURES

RATES = ["carrier_rate", "origin_rate"]
OWN = 1 + len(EXPLORATION_FEATURES) + len(RATES)
TERMS = OWN + len(RATES)


def terms(part: pd.DataFrame) -> np.ndarray:
    """A column for each row: its constant, features and rates, then a 1 for each missing rate, whose value differs by model."""
    rates = [part[c].to_numpy(float) for c in RATES]
    return np.stack([np.ones(len(part)), *(part[c].to_numpy(float) for c in EXPLORATION_FEATURES), *map(np.nan_to_num, rates), *map(np.isnan, rates)])


def fit_histories(rows: DataFrame, until: list[float], sizes: list[tuple[int, int]], tolerance: float = 1e-10, most_passes: int = 60) -> np.ndarray:
    """A row of weights of the :func:`terms` for each model, model i being fitted on the rows whose ``time`` is before ``until[i]``.

    ``sizes`` has each model's number of rows and of delayed ones; both labels
    weigh the same in all.  A missing rate counts as the model's overall rate.
    A model whose rows lack a label weighs nothing.
    """
    ends, first, second = np.array(until)[:, None], *np.triu_indices(TERMS)
    punctual_weight = np.array([[n / (2 * max(n - late, 1))] for n, late in sizes])
    delayed_weight = np.array([[n / (2 * max(late, 1))] for n, late in sizes])
    own = np.array([np.eye(OWN, TERMS)] * len(sizes))
    for model, (n, late) in enumerate(sizes):
        own[model, range(OWN - len(RATES), OWN), range(OWN, TERMS)] = late / max(n, 1)

    def sums(weights: np.ndarray) -> np.ndarray:
        """Loss, gradient and second derivatives of each model, a row each."""
        def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(ends), 1 + TERMS + len(first)))
            for part in parts:
                x, late = terms(part), part["Delayed"].to_numpy(float)
                weight = np.where(late == 1, delayed_weight, punctual_weight) * (part["time"].to_numpy(float) < ends)
                odds = weights @ x
                small = np.exp(-np.abs(odds))
                chance = np.where(odds >= 0, 1.0, small) / (1 + small)
                total[:, 0] += (weight * (np.log1p(small) + np.maximum(odds, 0) - late * odds)).sum(axis=1)
                total[:, 1:1 + TERMS] += (weight * (chance - late)) @ x.T
                total[:, 1 + TERMS:] += (weight * chance * (1 - chance)) @ (x[first] * x[second]).T
            yield pd.DataFrame({"total": [total.ravel()]})

        found = rows.mapInPandas(add_up, "total array<double>").collect()
        return np.sum([r["total"] for r in found], axis=0).reshape(len(ends), -1)

    start, step, least = np.zeros((len(sizes), OWN)), np.zeros((len(sizes), OWN)), np.full(len(sizes), np.inf)
    unfinished = {model for model, (n, late) in enumerate(sizes) if 0 < late < n}
    for _ in range(most_passes):
        if not unfinished:
            break
        total = sums(np.einsum("mo,mot->mt", start + step, own))
        for model in list(unfinished):
            if total[model, 0] > least[model]:  # the step went too far
                step[model] /= 2
                continue
            start[model], least[model] = start[model] + step[model], total[model, 0]
            curve = np.zeros((TERMS, TERMS))
            curve[first, second] = curve[second, first] = total[model, 1 + TERMS:]
            slope, curve = own[model] @ total[model, 1:1 + TERMS], own[model] @ curve @ own[model].T
            scale = 1 / np.sqrt(np.where(np.diag(curve) > 0, np.diag(curve), 1.0))
            step[model] = -scale * np.linalg.lstsq(curve * np.outer(scale, scale), slope * scale, rcond=1e-12)[0]
            if -slope @ step[model] <= tolerance * sizes[model][0]:
                unfinished.remove(model)
    return np.einsum("mo,mot->mt", start + step, own)
