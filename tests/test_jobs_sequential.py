"""Jobs that SQL cannot state plainly, against step-by-step versions in Python."""

from collections import Counter
from contextlib import suppress
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from rillet import VersionedTable
from rillet.jobs.catalog import JOBS
from rillet.jobs.kmeans.applied import EVENT_TYPES
from rillet.jobs.sql_parts import SPARSE_POINTS
from tests.helpers import (
    assert_same_rows,
    to_sorted_rows,
    run_cases_concurrently,
    run_sql,
)

pytestmark = pytest.mark.whole_jobs


def load_valid_sparse_points(tables):
    """The rows in id order, and their vectors over just the features that occur."""
    rows = run_sql(
        f"WITH {SPARSE_POINTS} FROM sparse ORDER BY sample_id", tables
    ).to_pylist()
    used = np.unique([index for row in rows for index in row["indices"]])
    matrix = np.zeros((len(rows), len(used)))
    for vector, row in zip(matrix, rows):
        vector[np.searchsorted(used, row["indices"])] = row["vals"]
    return rows, matrix


def nearest(points, centers):
    distances = np.stack(
        [np.square(points - center).sum(axis=1) for center in centers], axis=1
    )
    winners = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)
    return winners, distances[np.arange(len(points)), winners]


def learn(centers, weights, points):
    winners, _ = nearest(points, centers)
    for cluster in set(winners):
        own = points[winners == cluster]
        centers[cluster] = weights[cluster] * centers[cluster] + own.sum(axis=0)
        weights[cluster] += len(own)
        centers[cluster] /= weights[cluster]
    return winners


def sparse_topics(spark, tables, folder):
    rows, matrix = load_valid_sparse_points(tables)
    rows, matrix = [row for row, x in zip(rows, matrix) if x.any()], matrix[
        matrix.any(axis=1)
    ]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    centers, weights = matrix[:20].copy(), np.ones(20)
    batch_ids = np.array([row["batch_id"] for row in rows])
    for batch_id in np.unique(batch_ids):
        learn(centers, weights, matrix[batch_ids == batch_id])

    found = JOBS["kmeans_sparse_topics"](spark, tables, folder)
    assigned = (column.tolist() for column in nearest(matrix, centers))
    assert_same_rows(found, list(zip([row["sample_id"] for row in rows], *assigned)))
    assert not found.schema["prediction"].nullable
    published = VersionedTable(spark, f"{folder}/centers").read().drop("indices")
    non_zero = [center[center != 0].tolist() for center in centers]
    assert_same_rows(published, list(zip(range(20), weights, non_zero)))


def user_segments(spark, tables, folder):
    events = [
        (row["ts"].date(), row["user_id"], EVENT_TYPES.index(row["event_type"]))
        for row in pq.read_table(f"{tables}/events.parquet").to_pylist()
        if row["ts"] and row["user_id"] is not None and row["event_type"] in EVENT_TYPES
    ]
    centers = np.eye(5)
    weights = np.ones(5)
    counts = {}
    segments = {}
    moves = Counter()
    for today in sorted({day for day, _, _ in events}):
        todays = [(user, kind) for day, user, kind in events if day == today]
        for user, kind in todays:
            counts.setdefault(user, np.zeros(5))[kind] += 1
        users = sorted({user for user, _ in todays})
        profiles = np.array([counts[user] / counts[user].sum() for user in users])
        for user, segment in zip(users, learn(centers, weights, profiles).tolist()):
            moves[user] += segments.get(user, segment) != segment
            segments[user] = segment
    expected = [
        (user, counts[user].sum(), segments[user], moves[user]) for user in counts
    ]
    assert_same_rows(JOBS["kmeans_live_user_segments"](spark, tables, folder), expected)


def tuned_detector(spark, tables, folder):
    rows, matrix = load_valid_sparse_points(tables)
    labels, ids = (
        np.array([row[name] for row in rows], float) for name in ("label", "sample_id")
    )
    labeled = np.isfinite(labels)
    asked = np.array([row["label"] is None for row in rows])
    sizes = Counter(labels[labeled])
    positive = labels == min(sizes, key=lambda label: (-sizes[label], label))

    def probabilities(training, smoothing):
        scores = []
        for members in (training & ~positive, training & positive):
            sums = matrix[members].sum(axis=0)
            theta = np.log((sums + smoothing) / (sums.sum() + 262_144 * smoothing))
            scores.append(
                np.log(members.sum() + smoothing) + (matrix * theta).sum(axis=1)
            )
        odds = np.exp(scores - np.max(scores, axis=0))
        return odds[1] / odds.sum(axis=0)

    def rating(smoothing):
        areas = []
        for tested in (labeled & (ids % 3 == fold) for fold in range(3)):
            found = probabilities(labeled & ~tested, smoothing)
            gaps = found[tested & positive, None] - found[tested & ~positive]
            areas += [(np.sign(gaps).mean() + 1) / 2] if gaps.size else []
        return np.mean(areas)

    result = JOBS["nb_tuned_detector"](spark, tables, folder)
    ratings = dict(to_sorted_rows(VersionedTable(spark, f"{folder}/ratings").read()))
    assert ratings == pytest.approx(
        {one: rating(one) for one in (0.01, 0.1, 1, 10)}, abs=1e-3
    )
    best = max(ratings, key=ratings.get)
    scored = zip(ids[asked], probabilities(labeled, best)[asked])
    assert_same_rows(
        result, [(one, best, ratings[best], chance) for one, chance in scored]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("sequential")
    tables = {"awkward": awkward_tables}
    with suppress(pytest.skip.Exception):
        tables["sample"] = request.getfixturevalue("sample_tables")

    def compare(case):
        check, setting = case
        check(spark.newSession(), tables[setting], f"{root}/{check.__name__}-{setting}")

    return run_cases_concurrently(request, "test_job_matches_its_steps", compare)


@pytest.mark.parametrize(
    "case",
    [*product([user_segments, sparse_topics, tuned_detector], ["sample", "awkward"])],
    ids=lambda case: f"{case[0].__name__}, {case[1]}",
)
def test_job_matches_its_steps(request, comparisons, case):
    if "sample" in case:
        request.getfixturevalue("sample_tables")
    comparisons[case].result()
