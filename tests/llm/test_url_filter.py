import random

import pytest
from pyspark.sql import functions as F

from meterwatch.llm.bloom_cascade import BloomCascade, fingerprint
from meterwatch.llm.url_filter import apply_url_rules
from meterwatch.session import create_local_dataframe
from tests.support import get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return create_local_dataframe(spark, zip(urls), "url string")


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    keys_df = spark.range(200_000).select(
        "id", fingerprint(F.col("id").cast("string")).alias("key")
    )
    cascade = BloomCascade.build(
        keys_df.where("id % 50 = 0").select("key"), keys_df.select("key")
    )
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 4_000
    assert (
        keys_df.where(
            cascade.contains(F.array("key"))[0] != (F.col("id") % 50 == 0)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="does not fit"):
        BloomCascade.build(keys_df.select("key"), keys_df.select("key"), max_bytes=100)


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, f"/{rng.randrange(99)}"[: rng.randint(0, 3)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(1_500)]
    pages_df = make_pages_df(
        spark, (f"http://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULES_SCHEMA)
    )
    assert not any(
        operator in get_physical_plan(verdicts_df) for operator in ("Join", "Exchange")
    )
    for row, (host, path) in zip(verdicts_df.collect(), url_parts, strict=True):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "allow")
        )


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/A": ("", "", None, "allow"),
        "x://WWW.Example.ORG/Ab?u=http://c.net/#d": (
            "www.example.org",
            "/Ab",
            "example.org/A",
            "block",
        ),
        "http://example.org/a": ("example.org", "/a", None, "allow"),
        "http://example.org?/A": ("example.org", "", None, "allow"),
        "http://badexample.org/A": ("badexample.org", "/A", None, "allow"),
        "://" + "É." * 9_000 + "net": ("É." * 9_000 + "net", "", "net", "block"),
    }
    rules_df = create_local_dataframe(
        spark, [("Example.org", "/A", "block"), ("net", None, "block")], RULES_SCHEMA
    )
    pages_df = make_pages_df(spark, expected).withColumns(
        {"keys": F.lit(1), "host": F.lit(2)}
    )
    assert apply_url_rules(pages_df, rules_df).collect() == [
        (url, 1, *result) for url, result in expected.items()
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict
        for row in apply_url_rules(
            pages_df, rules_df.limit(0), default="block"
        ).collect()
    } == {"block"}


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="a rule needs"):
        apply_url_rules(
            make_pages_df(spark, []),
            create_local_dataframe(spark, [("org", "/", None)], RULES_SCHEMA),
        )
