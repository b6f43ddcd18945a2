"""URL allowlist and blocklist matching using Bloom filter cascades instead of a join.

A URL's *keys* are all (host suffix, path prefix) pairs whose host label count and path length match those of a rule.
One cascade, built over the keys of all pages, tests whether a key is a rule. A second, built over the rules, tests
whether a rule blocks. Pages are never shuffled, so very common hosts do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.bloom_cascade import MAX_BYTES, BloomCascade, fingerprint
from meterwatch.llm.rows import unwrap_row, wrap_row
from meterwatch.llm.text import ascii_lower, text_or_empty

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and a ``verdict`` to ``pages``.

    ``rules`` has a ``host``, a ``path`` (null matches any path) and a ``verdict`` (``allow`` or ``block``). A rule
    matches its host and all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by the longer host. A rule listed with both verdicts resolves to ``block``.
    If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Duplicate rows are preserved.
    Output columns overwrite existing columns of the same name. ``pages`` is read more than once and must not change
    between reads.
    """
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    rules = rules.select(host.alias("host"), path.alias("path"), "verdict")
    shape = F.struct(F.size(F.split("host", r"\.")), F.length("path"))
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & (F.col("host") != "")
        & F.col("path").rlike(r"^(/|\z)")
    )
    shapes, n_invalid = rules.agg(
        F.collect_set(shape), F.count("*") - F.count_if(is_valid)
    ).first()
    if n_invalid or default not in VERDICTS:
        raise ValueError(
            f"a rule needs a host, a path that is empty or starts with /, and a verdict among {VERDICTS}"
        )

    host, path = (
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = wrap_row(pages, host=ascii_lower(host), path=path).withColumn(
        "keys", _build_join_keys(sorted(map(list, shapes)))
    )
    rule_keys = rules.select(
        fingerprint(F.concat("host", "path")).alias("key"), "verdict"
    )
    page_keys = df.select(F.explode("keys").alias("key")).select(
        fingerprint(F.col("key")).alias("key")
    )
    rule_filter = BloomCascade.build(rule_keys.select("key"), page_keys, max_bytes)
    block_filter = BloomCascade.build(
        rule_keys.where("verdict = 'block'").select("key"),
        rule_keys.select("key"),
        max_bytes,
    )

    fingerprints = F.transform("keys", fingerprint)
    df = df.withColumns(
        {
            "is_rule": rule_filter.contains(fingerprints),
            "blocks": block_filter.contains(fingerprints),
        }
    )
    matches = F.transform(
        "keys",
        lambda key, i: F.when(
            F.col("is_rule")[i], F.struct(F.length(key), i.alias("at"))
        ),
    )
    best_idx = F.array_max(matches)["at"]
    verdict = (
        F.when(best_idx.isNull(), default)
        .when(F.col("blocks")[best_idx], "block")
        .otherwise("allow")
    )
    result = df.withColumns({"rule": F.col("keys")[best_idx], "verdict": verdict})
    return unwrap_row(result, "host", "path", "rule", "verdict")


def _build_join_keys(shapes: list[list[int]]) -> Column:
    """Build a row's keys in ascending order of host length. Each shape is a (host label count, path length) pair."""
    applicable_shapes = F.filter(
        F.lit(shapes).cast("array<array<int>>"),
        lambda shape: F.length("path") >= shape[1],
    )
    return F.transform(
        applicable_shapes,
        lambda shape: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
