"""A small logistic regression, for a few features of a bounded number of labelled rows."""

from __future__ import annotations

import numpy as np


class Logistic:
    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30):
        """Fit by Newton steps on standardised features. Rows with one label only, or none, give that share."""
        self.mean, self.scale = np.zeros(features.shape[1]), np.ones(features.shape[1])
        self.weights = np.zeros(features.shape[1] + 1)
        share = (labels.sum() + 0.5) / (len(labels) + 1.0)
        self.weights[0] = np.log(share / (1 - share))
        if len(labels) and 0 < labels.sum() < len(labels):
            self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
            x = self._with_one(features)
            ridge = np.diag([1e-6] + [penalty] * features.shape[1])
            for _ in range(steps):
                p = self._squash(x @ self.weights)
                slope = x.T @ (labels - p) - ridge @ self.weights
                bend = (x * (p * (1 - p))[:, None]).T @ x + ridge
                step = np.linalg.solve(bend, slope)
                self.weights += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
                if np.abs(step).max() < 1e-6:
                    break

    def _with_one(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.scale])

    @staticmethod
    def _squash(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))

    def chance(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return self._squash(self._with_one(features) @ self.weights)
