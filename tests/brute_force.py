"""Python and NumPy reference implementations of the jobs, written for clarity and for small inputs."""

import math
import re
import unicodedata
from collections import Counter
from functools import cache, cached_property

import numpy as np

from fitloom.sources.schemas import CAR_FEATURES
from tests.support import read_table_rows


def number(value) -> float | None:
    if isinstance(value, str):
        is_decimal = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
        )
        value = float(value) if is_decimal else None
    return float(value) if value is not None and math.isfinite(value) else None


def read_trainable_customers(
    data_dir, numeric_cols=("monthly_charges", "total_charges")
) -> list[dict]:
    rows = [
        row | {name: number(row[name]) for name in numeric_cols}
        for row in read_table_rows(data_dir, "subscribers")
    ]
    return [
        row
        for row in rows
        if row["churn"] in ("Yes", "No")
        and all(row[name] is not None for name in numeric_cols)
    ]


def kept_cars(data_dir) -> tuple[list[int], np.ndarray]:
    """Return car IDs and unscaled features, after mean-imputing horsepower and dropping incomplete rows."""
    rows = read_table_rows(data_dir, "cars")
    points = np.array(
        [[number(row[name]) for name in CAR_FEATURES] for row in rows], dtype=float
    )
    horsepower = points[:, CAR_FEATURES.index("horsepower")]
    horsepower[np.isnan(horsepower)] = np.nanmean(horsepower)
    complete_mask = ~np.isnan(points).any(axis=1)
    return [
        row["car_id"] for row, is_complete in zip(rows, complete_mask) if is_complete
    ], points[complete_mask]


def prototypes(data_dir) -> tuple[list[int], np.ndarray]:
    rows = sorted(
        read_table_rows(data_dir, "car_prototypes"), key=lambda row: row["prototype_id"]
    )
    return [row["prototype_id"] for row in rows], np.array(
        [[row[name] for name in CAR_FEATURES] for row in rows]
    )


def scale_factors(points: np.ndarray) -> np.ndarray:
    """Return the factors that scale each column to unit standard deviation, or 0 for constant columns."""
    return np.array(
        [1 / column.std(ddof=1) if np.ptp(column) else 0.0 for column in points.T]
    )


def squared_distances(points, centroids) -> np.ndarray:
    return np.stack(
        [((points - np.asarray(centroid)) ** 2).sum(axis=1) for centroid in centroids],
        axis=1,
    )


def within_cluster_sse(points, assignments=None) -> float:
    groups = (
        [points]
        if assignments is None
        else [points[assignments == cluster_id] for cluster_id in set(assignments)]
    )
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def share_nearest_own_mean(points, assignments) -> float:
    cluster_ids = np.unique(assignments)
    centroids = [
        points[assignments == cluster_id].mean(axis=0) for cluster_id in cluster_ids
    ]
    return (
        cluster_ids[squared_distances(points, centroids).argmin(axis=1)] == assignments
    ).mean()


def roc_area(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def read_posts_with_terms(data_dir, table_name) -> list[dict]:
    """Read posts, deduplicate them by ``tweet_id`` and tokenise each into ``terms``."""
    stop_words = {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    posts = list(
        {row["tweet_id"]: row for row in read_table_rows(data_dir, table_name)}.values()
    )
    for post in posts:
        text = "".join(
            c
            for c in (post["tweet"] or "").lower()
            if not unicodedata.category(c).startswith("P")
        )
        post["terms"] = [
            token for token in re.findall("[a-z0-9]+", text) if token not in stop_words
        ]
    return posts


def read_labelled_tweets(data_dir) -> list[dict]:
    return [
        tweet
        for tweet in read_posts_with_terms(data_dir, "tweets")
        if tweet["label"] in (0, 1)
    ]


def vocabulary(posts) -> list[str]:
    term_freq = Counter(term for post in posts for term in post["terms"])
    doc_freq = Counter(term for post in posts for term in set(post["terms"]))
    return sorted(
        (term for term in doc_freq if doc_freq[term] >= 2),
        key=lambda term: (-term_freq[term], term),
    )[:5000]


def count_matrix(posts, terms) -> np.ndarray:
    term_to_index = {term: index for index, term in enumerate(terms)}
    matrix = np.zeros((len(posts), len(terms)))
    for row, post in zip(matrix, posts):
        np.add.at(
            row,
            [term_to_index[term] for term in post["terms"] if term in term_to_index],
            1,
        )
    return matrix


class LogisticProblem:
    """Mean log loss plus an elastic-net penalty of strength 0.1 on standardised vocabulary counts."""

    def __init__(self, tweets, l1_share: float):
        self.terms = vocabulary(tweets)
        self.counts = count_matrix(tweets, self.terms)
        self.labels = np.array([tweet["label"] for tweet in tweets])
        self.l1 = 0.1 * l1_share
        self.l2 = 0.1 * (1 - l1_share)

    def objective(self, weights, intercept) -> float:
        margins = self.counts @ weights + intercept
        scaled_weights = weights * self.counts.std(axis=0, ddof=1)
        penalty = (
            self.l1 * np.abs(scaled_weights).sum()
            + self.l2 * (scaled_weights**2).sum() / 2
        )
        return (np.logaddexp(0, margins) - self.labels * margins).mean() + penalty

    @cached_property
    def minimiser(self) -> tuple[np.ndarray, float]:
        """Run coordinate descent to convergence. Step sizes use the 1/4 upper bound on the log loss curvature."""
        stddevs = self.counts.std(axis=0, ddof=1)
        row_count = len(self.labels)
        sparse_columns = [
            (j, rows := np.flatnonzero(x), x[rows])
            for j, x in enumerate(self.counts.T)
            if np.ptp(x)
        ]
        weights = np.zeros(len(self.terms))
        intercept = 0.0
        margins = np.zeros(row_count)
        prev_margins = margins + 1
        while np.abs(sigmoid(margins) - sigmoid(prev_margins)).max() > 1e-5:
            prev_margins = margins.copy()
            step = 4 * (self.labels - sigmoid(margins)).mean()
            intercept = intercept + step
            margins = margins + step
            for j, rows, x in sparse_columns:
                curvature = x @ x / (4 * row_count)
                linear_term = (
                    curvature * weights[j]
                    + x @ (self.labels[rows] - sigmoid(margins[rows])) / row_count
                )
                soft_thresholded = np.sign(linear_term) * max(
                    abs(linear_term) - self.l1 * stddevs[j], 0
                )
                step = (
                    soft_thresholded / (curvature + self.l2 * stddevs[j] ** 2)
                    - weights[j]
                )
                weights[j] += step
                margins[rows] += step * x
        return weights, intercept

    def probabilities(self, posts) -> np.ndarray:
        weights, intercept = self.minimiser
        return sigmoid(count_matrix(posts, self.terms) @ weights + intercept)


@cache
def problem_of(data_dir, l1_share: float) -> LogisticProblem:
    """Build the logistic regression problem over all labelled tweets, cached so all tests share one solution."""
    return LogisticProblem(read_labelled_tweets(data_dir), l1_share)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
