"""Cluster subwords that follow similar contexts with predictive exchange (Uszkoreit and Brants, 2008).

The model P(subword | context) = P(class | context) P(subword | class) fits best when a class's members are
interchangeable. Each subword in turn is reassigned to the class that maximizes the likelihood of the pair counts.
The cost depends on the size of the count matrix, not the size of the corpus.
"""

from __future__ import annotations

import numpy as np

_SWEEPS = 4


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def learn_classes(
    pair_counts: np.ndarray, n_classes: int, sweeps: int = _SWEEPS
) -> np.ndarray:
    """Assign a class id below ``n_classes`` to each row of ``pair_counts``, a subword-by-context count matrix.

    Classes are initialized round-robin, and rows with no counts keep their initial class. Ties go to the lowest id.
    """
    classes = np.arange(len(pair_counts)) % n_classes
    class_counts = np.stack(
        [pair_counts[i::n_classes].sum(axis=0) for i in range(n_classes)], axis=1
    ).astype(float)
    class_totals = class_counts.sum(axis=0)
    observed = [
        (row, np.flatnonzero(pair_counts[row]))
        for row in np.flatnonzero(pair_counts.any(axis=1))
    ]
    for _ in range(sweeps):
        for row, contexts in observed:
            counts = pair_counts[row, contexts]
            row_total = counts.sum()
            class_counts[contexts, classes[row]] -= counts
            class_totals[classes[row]] -= row_total
            other_counts = class_counts[contexts]
            gains = (
                _x_log_x(other_counts + counts[:, None]) - _x_log_x(other_counts)
            ).sum(axis=0)
            classes[row] = (
                gains - _x_log_x(class_totals + row_total) + _x_log_x(class_totals)
            ).argmax()
            class_counts[contexts, classes[row]] += counts
            class_totals[classes[row]] += row_total
    return classes
