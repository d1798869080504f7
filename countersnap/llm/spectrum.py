"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The inertia of matrix - shift * identity, read from its LDL^T factorisation, tells how many
eigenvalues lie above a shift. Bisection on such counts isolates each leading eigenvalue;
Rayleigh quotient iteration then converges to it cubically, and two more counts close around the
result certify its number. The matrix is the only input, so the work depends on the vectors'
length alone, not on how many there are.
"""

from __future__ import annotations

import numpy as np

# Bunch and Kaufman's bound on pivots, (1 + sqrt(17)) / 8, which keeps the factors from growing.
PIVOT = 0.6403882032022076


def _swap(a: np.ndarray, i: int, j: int) -> None:
    a[[i, j]] = a[[j, i]]
    a[:, [i, j]] = a[:, [j, i]]


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of LDL^T."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        last = len(a) - 1
        column = np.abs(a[:last, last])
        row = int(column.argmax()) if last else 0
        largest = column[row] if last else 0.0
        width = 1
        if abs(a[last, last]) < PIVOT * largest:
            beside = np.abs(a[row])
            beside[row] = 0
            if abs(a[last, last]) * beside.max() < PIVOT * largest**2:
                width = 1 if abs(a[row, row]) >= PIVOT * beside.max() else 2
                _swap(a, row, last + 1 - width)
        rest, border, pivot = a[:-width, :-width], a[:-width, -width:], a[-width:, -width:]
        if width == 2:  # one positive and one negative eigenvalue
            positive += 1
            rest -= border @ np.linalg.solve(pivot, border.T)
        elif pivot[0, 0] != 0:
            positive += int(pivot[0, 0] > 0)
            rest -= border @ (border.T / pivot[0, 0])
        a = rest
    return positive


class _Slices:
    """Counts taken so far, which bound each eigenvalue from both sides."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        reach = np.abs(matrix).sum(1).max() * 1.001 + np.finfo(float).tiny
        self.error = 8 * len(matrix) * np.finfo(float).eps * reach
        self.counts = {-reach: len(matrix), reach: 0}

    def cut(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = count_above(self.matrix, shift)
        return self.counts[shift]

    def around(self, number: int) -> tuple[float, float]:
        """The closest shifts known to lie below and above eigenvalue ``number``."""
        return (
            max(s for s, above in self.counts.items() if above >= number),
            min(s for s, above in self.counts.items() if above < number),
        )

    def halve(self, number: int) -> None:
        self.cut(sum(self.around(number)) / 2)

    def isolate(self, number: int) -> None:
        """Bisect until no other eigenvalue is left beside this one, or only equal ones."""
        low, high = self.around(number)
        while self.counts[low] - self.counts[high] > 1 and high - low > self.error:
            self.halve(number)
            low, high = self.around(number)


def _apart(x: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``x`` as a unit vector at right angles to those found."""
    for _ in range(2):
        x = x / np.linalg.norm(x)
        x = x - found.T @ (found @ x)
    return x / np.linalg.norm(x)


def _towards(matrix: np.ndarray, shift: float, x: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``x`` turned towards the eigenvector whose eigenvalue is closest to ``shift``."""
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        return _apart(np.linalg.solve(shifted, x), found)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        return _apart(np.linalg.solve(shifted + np.eye(len(matrix)) * np.spacing(np.abs(matrix).sum()), x), found)


def leading(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Each vector's largest entry is positive. Equal eigenvalues get vectors at right angles.
    """
    size = len(matrix)
    number = min(number, size)
    if not matrix.any():
        return np.zeros(number), np.eye(number, size)
    slices, rng = _Slices(matrix), np.random.default_rng(0)
    values, found = np.zeros(number), np.zeros((0, size))
    for k in range(1, number + 1):
        slices.isolate(k)
        low, high = slices.around(k)
        x, shift = _apart(rng.normal(size=size), found), (low + high) / 2
        while True:
            x = _towards(matrix, shift, x, found)
            value = x @ matrix @ x
            inside = low - slices.error <= value <= high + slices.error
            if inside and np.linalg.norm(matrix @ x - value * x) <= slices.error:
                if slices.cut(value - 2 * slices.error) >= k > slices.cut(value + 2 * slices.error):
                    break
                inside = False  # a neighbour at the very edge of the slice
            if not inside:
                if high - low <= slices.error:
                    raise ArithmeticError(f"eigenvalue {k} could not be certified")
                slices.halve(k)
                low, high = slices.around(k)
                x = _apart(rng.normal(size=size), found)
            shift = value if inside else (low + high) / 2
        x = _towards(matrix, value, x, found)
        values[k - 1] = x @ matrix @ x
        found = np.vstack([found, x * np.sign(x[np.abs(x).argmax()])])
    return values, found
