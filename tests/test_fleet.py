"""Fleet analysis on hand-built inventory rows (addresses from documentation ranges)."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from settlekit.functions.listing import app_code, endpoint_port
from settlekit.jobs import fleet as jobs
from settlekit.plans import fleet
from settlekit.sources.tables import read_table, scan_shards

LINES = "pod string, line_no long, line string"


def test_rules_apply_in_order(spark):
    lines = spark.createDataFrame([
        ("p", 1, "tcp 0 0 192.0.2.1:5000 198.51.100.7:443 ESTABLISHED 1/java"),
        ("p", 2, "tcp 0 0 192.0.2.1:5000 203.0.113.9:6379 ESTABLISHED 1/java"),
        ("p", 3, "tcp 0 0 192.0.2.1:5000 203.0.113.9:7000 ESTABLISHED 1/java"),
        ("p", 4, "tcp 0 0 192.0.2.1:5000 203.0.113.9:6379 ESTABLISHED 1/python"),
        ("p", 5, "tcp 0 0 :::5000 203.0.113.9:6379 ESTABLISHED 1/java"),
        ("p", 6, "tcp 0 0 192.0.2.1:5000 0.0.0.0:* LISTEN 1/java"),
    ], LINES)
    rules = [fleet.Rule("ignore", hosts=["198.51.100.7"]), fleet.Rule("label", "cache", ports=[6379]),
             fleet.Rule("label", "never", ports=[443])]
    got = {r.line_no: (r.action, r.label) for r in fleet.classify_connections(lines, rules).collect()}
    assert got == {1: ("ignore", None), 2: ("label", "cache"), 3: ("unclassified", None),
                   4: ("skip", None), 5: ("skip", None), 6: ("skip", None)}


def test_ports_sort_numerically_and_last_state_wins(spark):
    lines = spark.createDataFrame([
        ("p", 1, "tcp 0 0 0.0.0.0:8080 0.0.0.0:* LISTEN 1/java"),
        ("p", 2, "tcp 0 0 0.0.0.0:900 0.0.0.0:* LISTEN 1/java"),
        ("p", 3, "tcp 0 0 192.0.2.1:1 203.0.113.5:3306 SYN_SENT 1/java"),
        ("p", 4, "tcp 0 0 192.0.2.1:1 203.0.113.5:3306 ESTABLISHED 1/java"),
        ("p", 5, "tcp 0 0 192.0.2.1:2 203.0.113.6:9092 SYN_SENT 1/java"),
    ], LINES)
    assert [r.ports for r in fleet.listening_ports(lines).collect()] == ["900\t8080"]
    got = {r.remote: (r.dependency, r.status) for r in fleet.dependency_health(lines).collect()}
    assert got == {"203.0.113.5:3306": ("database", "healthy"),
                   "203.0.113.6:9092": ("kafka", "unreachable")}


def test_app_code_and_endpoint(spark):
    df = spark.createDataFrame([("shopapi-k8s-deploy-1",), ("other",)], "pod string")
    got = [r[0] for r in df.select(app_code("pod", "-k8s", {"shopapi": "shop_api"})).collect()]
    assert got == ["shop_api", "other"]
    ports = spark.createDataFrame([("[::1]:80",), ("0.0.0.0:*",)], "e string")
    assert [r[0] for r in ports.select(endpoint_port(F.col("e"))).collect()] == [80, None]


def test_scan_shards(spark, scratch):
    paths = []
    for i in range(3):
        p = os.path.join(scratch, f"t_{i}")
        spark.createDataFrame([(f"k{i}",)], "trade_id string").write.parquet(p)
        paths.append(p)
    got = sorted((r.shard, r.trade_id) for r in scan_shards(spark, paths).collect())
    assert got == [(0, "k0"), (1, "k1"), (2, "k2")]


def test_select_pods(spark):
    pods = spark.createDataFrame([("shop-k8s-deploy-0000000000000000000000001", "192.0.2.1", "n1"),
                                  ("short-deploy-1", "192.0.2.2", "n1"),
                                  ("shop-k8s-deploy-0000000000000000000000002", "192.0.2.3", "n2")],
                                 "pod string, ip string, node string")
    got = [r.ip for r in fleet.select_pods(pods, name_has="deploy", node="n1", min_len=38).collect()]
    assert got == ["192.0.2.1"]
    assert fleet.select_pods(pods).count() == 3


def _fields(line):
    return [*(line or "").split(), *[""] * 7]


def _split(ep):
    m = re.match(r"^(.*):([^:]*)$", ep or "")
    if not m:
        return "", None
    port = m.group(2)
    return m.group(1), int(port) if port.isdigit() else None


def test_connection_classes_first_rule_wins(spark, sf001):
    lines = read_table(spark, sf001, "socket_lines").collect()
    got = {(r.pod, r.line_no): (r.action, r.label) for r in jobs.connection_classes(spark, sf001).collect()}
    expected = {}
    for r in lines:
        f = _fields(r.line)
        local, remote, state, proc = f[3], f[4], f[5], f[6]
        lh, _ = _split(local)
        rh, rp = _split(remote)
        if (not re.search(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lh) or remote.startswith("0.0.0.0:")
                or not proc.endswith("java")):
            expected[(r.pod, r.line_no)] = ("skip", None)
            continue
        verdict = ("unclassified", None)
        for rule in fleet.DEFAULT_RULES:
            ok = ((not rule.hosts or rh in rule.hosts)
                  and (not rule.prefixes or any(rh.startswith(p) for p in rule.prefixes))
                  and (not rule.ports or rp in rule.ports))
            if ok:
                verdict = (rule.action, rule.label)
                break
        expected[(r.pod, r.line_no)] = verdict
    assert got == expected
    assert {a for a, _ in got.values()} == {"skip", "ignore", "label", "unclassified"}


def test_listening_ports_and_dependency_health(spark, sf001):
    lines = read_table(spark, sf001, "socket_lines").collect()
    ports = defaultdict(set)
    last = {}
    for r in sorted(lines, key=lambda r: r.line_no):
        f = _fields(r.line)
        local, remote, state, proc = f[3], f[4], f[5], f[6]
        if not proc.endswith("java"):
            continue
        lh, lp = _split(local)
        if state == "LISTEN" and lh == "0.0.0.0" and lp is not None:
            ports[r.pod].add(lp)
        _, rp = _split(remote)
        for dep, dep_ports in fleet.DEPENDENCY_PORTS.items():
            if rp in dep_ports:
                last[(r.pod, dep, remote)] = state
    got = {r.pod: r.ports for r in jobs.listening_ports(spark, sf001).collect()}
    assert got == {p: "\t".join(str(x) for x in sorted(v)) for p, v in ports.items()}
    health = {(r.pod, r.dependency, r.remote): (r.state, r.status)
              for r in jobs.dependency_health(spark, sf001).collect()}
    label = {"ESTABLISHED": "healthy", "SYN_SENT": "unreachable"}
    assert health == {k: (s, label.get(s, s)) for k, s in last.items()}
    assert {"healthy", "unreachable"} <= {s for _, s in health.values()}


def test_table_usage_finds_names_with_any_character(spark):
    names = ["order items", "t#1", "a/b", "cafe\u0301", "x]&&[y", "t_tab_1", "absent one"]
    files = [(f"p{i}/mapper/a.xml", f"<select>select * from `{n}` where 1</select>") for i, n in enumerate(names[:-1])]
    found = fleet.table_usage(spark.createDataFrame(files, "path string, content string"),
                              spark.createDataFrame([(n,) for n in names], "name string"))
    assert {(r.name, r.project) for r in found.collect()} == {(n, f"p{i}") for i, n in enumerate(names[:-1])}


def test_table_usage_in_a_very_long_word(spark):
    names = ["t_ab", "tab_orders_2024_archive", "b_or", "zz_absent"]
    word = "x_t_tab_order" * 80_000 + "tab_orders_2024_archive"
    files = [("p/mapper/a.xml", word), ("q/mapper/a.xml", "t_a t_ab"), ("r/mapper/a.xml", word[:1023] + "t_ab")]
    found = fleet.table_usage(spark.createDataFrame(files, "path string, content string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert {(r.name, r.project) for r in found.collect()} == {(n, p) for p, c in files for n in names if n in c for p in [p.split("/")[0]]}
