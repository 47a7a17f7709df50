"""Rule tables give what the same rules give one after the other."""

from __future__ import annotations

import contextlib
import io
import random

from settlekit.plans import fleet, links

# Made up for the test; addresses are from documentation ranges.
HOSTS = [f"192.0.2.{i}" for i in range(12)] + [f"198.51.100.{i}" for i in range(12)] + ["127.0.0.1", "0.0.0.0", "::1", "db"]
LINES = "pod string, line_no long, line string"


def _lines(spark, n=600):
    rng = random.Random(3)
    rows = [("p", i, f"tcp 0 0 {rng.choice(HOSTS)}:{rng.choice([80, 5000])} {rng.choice(HOSTS)}:{rng.choice([80, 443, 3306, '*', 'x'])} "
                     f"{rng.choice(['ESTABLISHED', 'LISTEN'])} 1/{rng.choice(['java', 'java', 'nginx'])}") for i in range(n)]
    return spark.createDataFrame([*rows, ("p", n, None), ("p", n + 1, ""), ("p", n + 2, "tcp 0 0 192.0.2.1:1 plain X 1/java")], LINES)


def _rules(rng, n):
    def some(values, share):
        return rng.sample(values, rng.randint(1, 3)) if rng.random() < share else []
    return [fleet.Rule(rng.choice(["ignore", "label"]), rng.choice([None, f"l{i}"]), hosts=some(HOSTS, 0.4),
                       prefixes=some(["192.", "192.0.2.1", "198.51.100.1", "1", "", "d"], 0.5), ports=some([80, 443, 3306], 0.7)) for i in range(n)]


def test_rule_table_equals_rules_in_order(spark):
    lines = _lines(spark)
    for seed, n in [(1, 1), (2, 6), (3, 25), (4, 0)]:
        rules = _rules(random.Random(seed), n)
        want = sorted(map(str, fleet.classify_connections(lines, rules).collect()))
        assert sorted(map(str, links.classify_by_table(lines, links.rule_table(spark, rules)).collect())) == want


def test_plan_does_not_grow_with_rules(spark):
    def size(n):
        rules = links.rule_table(spark, [fleet.Rule("label", "x", hosts=[f"h{i}"], ports=[i]) for i in range(n)])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            links.classify_by_table(_lines(spark, 5), rules).explain()
        return len(out.getvalue().splitlines())
    assert size(5000) == size(5)


def test_links_prefer_the_listening_pod(spark):
    lines = spark.createDataFrame([
        ("shop-k8s-1", 1, "tcp 0 0 192.0.2.1:5000 192.0.2.9:8080 ESTABLISHED 1/java"),
        ("shop-k8s-2", 1, "tcp 0 0 192.0.2.2:5000 192.0.2.9:7000 SYN_SENT 1/java"),
        ("shop-k8s-2", 2, "tcp 0 0 192.0.2.2:5000 203.0.113.1:443 ESTABLISHED 1/java"),
        ("pay-k8s-1", 1, "tcp 0 0 0.0.0.0:8080 0.0.0.0:* LISTEN 1/java"),
        ("pay-k8s-1", 2, "tcp 0 0 192.0.2.9:8080 192.0.2.1:5000 ESTABLISHED 1/java"),
        ("log-k8s-1", 1, "tcp 0 0 192.0.2.9:6000 192.0.2.1:5001 ESTABLISHED 1/nginx")], LINES)
    got = {tuple(r) for r in links.application_links(lines).collect()}
    assert got == {("shop", "pay", 1, 1, 0), ("shop", "log,pay", 1, 1, 1), ("shop", None, 1, 1, 0), ("pay", "shop", 1, 1, 0)}
