"""URL filtering with host and path allow/block rules, for rule lists of any size.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix.
These are joined to the rules on the first few bytes of their SHA-256 digest. This short join key
can collide, so full digests are compared before the longest matching rule is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    size,
    struct,
    substring,
    substring_index,
)

from rillet.llm.documents import ascii_lower
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
PROBE_KEY = ["host_tail", "path_head"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``host``, ``path``, best ``rule`` and ``verdict`` for each ``(page_id, url)`` row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the longer host, then to block.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated
    as empty, and a rule without a host or a valid verdict raises an error. Duplicate pages are
    preserved, other columns are ignored, and either table may be empty.

    Args:
        prefix_bytes: The join key length. Affects only the number of false-positive candidates.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes between 1 and 7"
        )
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules, label_counts, path_lengths = _validate_rules(rules)

    # No rule looks beyond this host suffix and path prefix, so evaluate each distinct pair once.
    host_suffix = substring_index("host", ".", -max(label_counts, default=0))
    path_prefix = substring("path", 1, max(path_lengths, default=0))
    parsed = parsed.withColumns({"host_tail": host_suffix, "path_head": path_prefix})
    expressions = _expand_lookup_expressions(
        parsed.select(PROBE_KEY).distinct(), label_counts, path_lengths
    )
    best_rules = _select_best_rules(expressions, rules, prefix_bytes)

    row_bytes = 2 * octet_length(concat(*PROBE_KEY)) + 64
    with_verdicts = lookup_join(
        parsed, best_rules, PROBE_KEY, row_bytes=row_bytes
    ).fillna({"verdict": default})
    return with_verdicts.select("page_id", "host", "path", "rule", "verdict")


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, list[int], list[int]]:
    """Return validated, normalized rules and their distinct host label counts and path lengths."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = checkpointed(
        rules.select(host.alias("host"), path.alias("path"), "verdict").distinct()
    )
    is_valid = col("host").rlike(r"\A[^/]+\z") & col("verdict").isin(*VERDICTS)
    label_counts, path_lengths, n_invalid = rules.agg(
        collect_set(_count_host_labels("host")),
        collect_set(length("path")),
        count_if(~coalesce(is_valid, lit(False))),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a plain host name or a verdict from {VERDICTS}"
        )
    return rules, label_counts, path_lengths


def _count_host_labels(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1


def _expand_lookup_expressions(
    probes: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate each ``host`` suffix and ``path`` prefix pair, limited to lengths used by rules."""
    return (
        probes.withColumn("labels", explode(lit(label_counts).cast("array<int>")))
        .filter(col("labels") <= _count_host_labels("host_tail"))
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter(col("length") <= length("path_head"))
        .selectExpr(
            *PROBE_KEY,
            "substring_index(host_tail, '.', -labels) AS host",
            "left(path_head, length) AS path",
        )
    )


def _select_best_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    digest = sha2(concat_ws("/", "host", "path"), 256)
    prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    expressions, rules = (
        df.withColumn("digest", digest).withColumn("prefix", prefix)
        for df in (expressions, rules)
    )
    rule_list = collect_list(struct(col("digest").alias("rule_digest"), "verdict"))
    by_prefix = rules.groupBy("prefix").agg(rule_list.alias("listed"))
    candidates = lookup_join(
        expressions, by_prefix, ["prefix"], row_bytes=128 * size("listed")
    )
    matches = candidates.select("*", inline("listed")).filter("digest = rule_digest")

    rule = concat("host", "path").alias("rule")
    precedence = struct(length(rule), length("host"), col("verdict") == "block")
    best_rule = max_by(struct(rule, "verdict"), precedence).alias("winner")
    return matches.groupBy(PROBE_KEY).agg(best_rule).select(*PROBE_KEY, "winner.*")
