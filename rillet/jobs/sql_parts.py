"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries favor readability over performance and run against views named after the tables.
Tests compare job output with their results.
"""

from __future__ import annotations


def all_finite(list_col: str, condition: str = "true") -> str:
    """Build a predicate that every list element ``x`` is finite and satisfies ``condition``."""
    return f"len(list_filter({list_col}, lambda x: isfinite(x) AND {condition})) = len({list_col})"


def is_vector(list_col: str, width: int) -> str:
    return f"len({list_col}) = {width} AND {all_finite(list_col)}"


def is_count_vector(list_col: str, width: int = 16) -> str:
    return f"len({list_col}) = {width} AND {all_finite(list_col, 'x >= 0')}"


def are_valid_indices(indices_col: str, width: int) -> str:
    in_range_and_increasing = (
        f"x >= 0 AND x < {width} AND (i = 1 OR x > {indices_col}[i - 1])"
    )
    return f"len(list_filter({indices_col}, lambda x, i: {in_range_and_increasing})) = len({indices_col})"


def elements(source: str, list_col: str = "features") -> str:
    """Build a subquery that unnests a list into rows of position ``pos`` and value ``x``."""
    pos_expr = f"generate_subscripts({list_col}, 1)::INT"
    return f"(SELECT *, {pos_expr} AS pos, unnest({list_col}) AS x FROM {source})"


COUNT_POINTS = f"""points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, (point_id % 5 + 5) % 5 AS fold
    FROM labeled_points WHERE isfinite(label) AND {is_count_vector("features")})"""

COUNT_PROBES = (
    f"probes AS (SELECT * FROM probe_points WHERE {is_count_vector('features')})"
)

DENSE_STORED_VECTORS = f"""stored AS (
    SELECT * FROM (
        SELECT vector_id, batch_id, label::DOUBLE AS label, CASE
            WHEN v.kind = 1 THEN v.vals
            WHEN v.kind = 0 AND v.dim = 16 AND len(v.indices) = len(v.vals)
                AND {are_valid_indices("v.indices", 16)}
            THEN list_transform(range(16), lambda j: if(
                list_contains(v.indices, j), v.vals[list_position(v.indices, j)], 0))
            END AS features
        FROM (SELECT vector_id, batch_id, label, features AS v FROM stored_vectors))
    WHERE {is_vector("features", 16)})"""

SPARSE_POINTS = f"""sparse AS (
    SELECT * FROM sparse_points
    WHERE len(indices) = len(vals) AND {are_valid_indices("indices", 262144)}
        AND {all_finite("vals", "x >= 0")}),
entries AS (
    SELECT *
    FROM (SELECT sample_id, batch_id, label, unnest(indices) AS j, unnest(vals) AS x FROM sparse)
    WHERE x > 0),
sparse_labels AS (SELECT label, count(*) AS n FROM sparse WHERE isfinite(label) GROUP BY label)"""

PARSED_LINES = r"""lines AS (
    SELECT line_id, numbers, coalesce(len(fields) = 5
        AND len(list_filter(fields, lambda f: regexp_full_match(
            f, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 5
        AND len(list_filter(numbers, lambda x: isfinite(x))) = 5, false) AS accepted
    FROM (
        SELECT line_id,
            list_transform(
                string_split(raw_line, ','), lambda f: trim(f, ' ' || chr(9) || chr(13))) AS fields,
            list_transform(fields, lambda f: try_cast(f AS DOUBLE)) AS numbers
        FROM point_lines))"""
