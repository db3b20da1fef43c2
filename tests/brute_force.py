"""Dense, single-machine reference versions of the training steps, one matrix row per example."""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from tests.checks import sql_rows
from threadtone.plans.comments import LABELED_COMMENTS_SQL, UTC_DAY_SQL
from threadtone.plans.text import TEXT_VIEWS_SQL


@dataclass
class LabeledRows:
    ids: np.ndarray
    quarters: np.ndarray
    targets: dict[str, np.ndarray]
    terms: list[str]
    counts: np.ndarray

    @classmethod
    def of(cls, folder):
        rows = sql_rows(
            folder,
            f"""WITH texts AS (SELECT *, body AS text FROM ({LABELED_COMMENTS_SQL}))
            SELECT id, date_trunc('quarter', {UTC_DAY_SQL})::DATE, positive, negative, bag
            FROM ({TEXT_VIEWS_SQL})""",
        )
        ids, quarters, positive, negative, bags = zip(*rows)
        doc_frequencies = Counter(term for bag in bags for term in set(bag))
        terms = sorted(term for term, count in doc_frequencies.items() if count >= 10)
        targets = {"pos": np.array(positive), "neg": np.array(negative)}
        quarter_starts = np.array(quarters, "datetime64[D]")
        return cls(
            np.array(ids), quarter_starts, targets, terms, count_matrix(bags, terms)
        )


def count_matrix(bags, terms):
    return np.array(
        [[counts[term] for term in terms] for counts in map(Counter, bags)], float
    )


def logistic(margins):
    return 1 / (1 + np.exp(-margins))


def objective(counts, targets, weights, intercept, penalty=1.0):
    margins = counts @ weights + intercept
    log_loss = np.mean(np.logaddexp(0, margins) - targets * margins)
    return log_loss + penalty / 2 * np.sum((weights * counts.std(axis=0, ddof=1)) ** 2)


def fit_newton(counts, targets, penalty=1.0):
    """Return the weights and intercept that minimise the objective, using Newton's method."""
    std_devs = counts.std(axis=0, ddof=1)
    scale = np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)
    design = np.column_stack([counts * scale, np.ones(len(counts))])
    ridge = np.append(np.full(len(scale), penalty), 0)
    solution = np.zeros(len(ridge))
    for _ in range(50):
        p = logistic(design @ solution)
        gradient = design.T @ (p - targets) / len(p) + ridge * solution
        if np.abs(gradient).max() < 1e-11:
            return solution[:-1] * scale, solution[-1]
        hessian = (design.T * (p * (1 - p))) @ design / len(p) + np.diag(ridge)
        solution -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


def pairwise_auc(margins, targets):
    margin_diffs = margins[targets == 1][:, None] - margins[targets == 0]
    return np.mean((margin_diffs > 1e-12) + 0.5 * (np.abs(margin_diffs) <= 1e-12))
