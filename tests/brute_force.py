"""Pure Python reference implementations used to verify the distributed models."""

import math


def filter_valid_vector_rows(rows, column, width):
    def is_valid(vector):
        return len(vector) == width and all(
            x is not None and math.isfinite(x) for x in vector
        )

    return [row for row in rows if is_valid(row[column] or [])]


def nearest(point, centers):
    """Return the nearest center's index and squared distance, breaking ties by lowest index."""
    distances = []
    for center in centers:
        distance = 0.0
        for x, c in zip(point, center, strict=True):
            distance += (x - c) * (x - c)
        distances.append(distance)
    return distances.index(min(distances)), min(distances)


def kmeans_step(centers, weights, points):
    assignments = [nearest(point, centers)[0] for point in points]
    new_centers, new_weights = [], []
    for cluster, (center, weight) in enumerate(zip(centers, weights)):
        members = [
            point for point, assigned in zip(points, assignments) if assigned == cluster
        ]
        sums = [math.fsum(values) for values in zip(*members)]
        new_weights.append(weight + len(members))
        new_centers.append(
            [(weight * c + s) / new_weights[-1] for c, s in zip(center, sums)] or center
        )
    return new_centers, new_weights


def auc(positives, negatives):
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
