"""Plan sequence packing from a histogram of chunk lengths.

Follows Krell et al., "Efficient sequence packing without cross-contamination", 2021: enumerate the
combinations of up to three lengths that fill a window, solve for their repeat counts with
non-negative least squares (NNLS), round, and pack the remainder greedily. The cost depends on the
window length, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_STEPS_PER_LENGTH = 5
# Well below one chunk, the error that rounding can introduce anyway.
_TOLERANCE = 5e-3
# Number of matrix rows to update at once, chosen to fit in the CPU cache.
_ROW_BATCH_SIZE = 32


class Pack(NamedTuple):
    """A combination of chunk `lengths` used for `repeats` windows."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packs(histogram: np.ndarray) -> list[Pack]:
    """Return packs that use each length exactly `histogram[length]` times.

    The window length is `len(histogram) - 1`, and the count for length 0 is ignored.
    """
    combinations = find_exact_fit_combinations(histogram)
    repeats = solve_repeat_counts(combinations, histogram)
    remaining, packs = histogram.copy(), []
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        lengths = tuple(length for length in combinations[index].tolist() if length)
        # Cap the count so that rounding up cannot allocate more chunks than exist.
        max_repeats = min(
            remaining[length] // n for length, n in Counter(lengths).items()
        )
        if count := int(min(np.floor(repeats[index] + 0.5), max_repeats)):
            np.subtract.at(remaining, list(lengths), count)
            packs.append(Pack(lengths, count))
    return [*packs, *_pack_best_fit(remaining)]


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill the window; 0 means no chunk."""
    window = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    middle, shortest = np.meshgrid(
        lengths[lengths <= window // 2], lengths[lengths <= window // 3]
    )
    longest = window - middle - shortest
    return np.stack([longest, middle, shortest], -1)[
        (longest >= middle) & (middle >= shortest) & is_present[longest]
    ]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that minimise squared error against the histogram.

    Errors are weighted by length, so most leftover chunks are short and pack well greedily.
    The Lawson-Hanson active-set method uses no more combinations than there are lengths, so little
    is lost to rounding, whereas gradient methods would spread tiny counts over all combinations.
    """
    weights = np.sqrt(np.arange(len(histogram)) / len(histogram))
    solver = _IncrementalLeastSquares(weights * histogram)
    selected, repeats = np.empty(0, int), np.empty(0)
    columns = np.ascontiguousarray(combinations.T)
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(combinations) else 0):
        planned_counts = np.bincount(
            combinations[selected].ravel(), repeats.repeat(3), len(histogram)
        )
        weighted_residuals = weights**2 * (histogram - planned_counts)
        gains = weighted_residuals.take(columns).sum(axis=0)
        best_index = gains.argmax()
        column = weights * np.bincount(
            combinations[best_index], minlength=len(histogram)
        )
        if gains[best_index] < _TOLERANCE or not solver.add(column):
            break
        selected = np.append(selected, best_index)
        repeats = np.append(repeats, 0)
        # Step towards the unconstrained optimum, dropping whichever combination reaches 0 first.
        while (infeasible := np.flatnonzero(solver.optimum < 0)).size:
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - solver.optimum[infeasible]
            )
            drop_index = infeasible[step_sizes.argmin()]
            repeats = repeats + step_sizes.min() * (solver.optimum - repeats)
            solver.remove(drop_index)
            selected = _swap_remove(selected, drop_index)
            repeats = _swap_remove(repeats, drop_index)
        repeats = solver.optimum
    return np.bincount(selected, repeats, len(combinations))


class _IncrementalLeastSquares:
    """Least-squares solver that adds or removes a column in quadratic time.

    Maintains an orthonormal basis, with each vector stored as a linear combination of the columns,
    and `optimum`, the column coefficients that best fit the target.
    """

    def __init__(self, target: np.ndarray):
        self.optimum = np.empty(0)
        self._target = target
        self._target_in_basis = np.zeros(len(target))
        self._columns = np.zeros((len(target), len(target)))
        self._mix = np.zeros((len(target), len(target)))

    def add(self, column: np.ndarray) -> bool:
        """Append a column, or return False if it is linearly dependent on the existing ones."""
        n = len(self.optimum)
        nonzero_rows = np.flatnonzero(column)
        dot_products = self._columns[:n, nonzero_rows] @ column[nonzero_rows]
        nonorthogonal = np.flatnonzero(dot_products)
        projection = self._mix[:n, nonorthogonal] @ dot_products[nonorthogonal]
        if (
            squared_norm := column @ column - projection @ projection
        ) < 1e-10 or n == len(column):
            return False
        residual_product = (
            column @ self._target - projection @ self._target_in_basis[:n]
        )
        self._target_in_basis[n] = residual_product / np.sqrt(squared_norm)
        self._mix[n, : n + 1] = np.append(-projection @ self._mix[:n, :n], 1) / np.sqrt(
            squared_norm
        )
        self._mix[:n, n] = 0
        self._columns[n] = column
        self.optimum = np.append(self.optimum, 0) + self._share(n)
        return True

    def remove(self, index: int) -> None:
        """Remove the column at `index`, moving the last column into its position."""
        n = len(self.optimum)
        basis_coeffs = self._mix[:n, :n]
        target = self._target_in_basis[:n]
        # Apply a Householder reflection so that only the last basis vector depends on this column.
        normal = basis_coeffs[:, index].copy()
        normal[-1] += np.copysign(np.linalg.norm(normal), normal[-1])
        normal *= np.sqrt(2) / np.linalg.norm(normal)
        projection = normal @ basis_coeffs
        for rows in (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, n, _ROW_BATCH_SIZE)
        ):
            basis_coeffs[rows] -= normal[rows, None] * projection
        target -= normal * (normal @ target)

        self.optimum = _swap_remove(self.optimum - self._share(n - 1), index)
        basis_coeffs[:, index], self._columns[index] = (
            basis_coeffs[:, -1],
            self._columns[n - 1],
        )

    def _share(self, last_index: int) -> np.ndarray:
        """Return the last basis vector's contribution to the optimum."""
        return (
            self._target_in_basis[last_index] * self._mix[last_index, : last_index + 1]
        )


def _swap_remove(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]


def _pack_best_fit(histogram: np.ndarray) -> Iterator[Pack]:
    """Pack by best-fit decreasing, assigning equal-length chunks to identical packs in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[Pack]] = defaultdict(
        list, {window: [Pack((), int(histogram.sum()))]}
    )
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if by_capacity[capacity]
            )
            pack = by_capacity[capacity].pop()
            copies = min(capacity // length, remaining)
            repeats = min(pack.repeats, remaining // copies)
            by_capacity[capacity - copies * length].append(
                Pack(pack.lengths + (length,) * copies, repeats)
            )
            if repeats < pack.repeats:
                by_capacity[capacity].append(Pack(pack.lengths, pack.repeats - repeats))
            remaining -= copies * repeats
    return (pack for packs in by_capacity.values() for pack in packs if pack.lengths)
