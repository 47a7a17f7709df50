"""Connections judged by a table of rules, and the map of who talks to whom that comes of it.

A rule table has one row per rule: ``priority`` (least first), ``host``,
``prefix`` and ``port`` (NULL matches any), ``action`` and ``label``.  It may
have as many rows as a network has addresses: rules are found by equality of
address, address beginning and port, never tried one after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.listing import app_code
from settlekit.operators.lookups import lookup
from settlekit.plans.fleet import Rule, not_judged, parse_socket_lines

RULE_SCHEMA = "priority long, host string, prefix string, port int, action string, label string"


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Rules given in order, as a rule table."""
    rows = [(i, host, prefix, port, rule.action, rule.label)
            for i, rule in enumerate(rules) for host in rule.hosts or [None]
            for prefix in rule.prefixes or [None] for port in rule.ports or [None]]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def _by_key(rules: DataFrame) -> DataFrame:
    """The first rule of each (kind of address, address, port)."""
    possible = rules.where(F.col("host").isNull() | F.col("prefix").isNull() | F.col("host").startswith(F.col("prefix")))
    kind = F.when(F.col("host").isNotNull(), "host").when(F.col("prefix").isNotNull(), "prefix").otherwise("any")
    return (possible.groupBy(kind.alias("kind"), F.coalesce("host", "prefix", F.lit("")).alias("address"),
                             F.coalesce(F.col("port").cast("string"), F.lit("any")).alias("port"))
            .agg(F.min(F.struct("priority", "action", "label")).alias("rule")))


def classify_by_table(conns: DataFrame, rules: DataFrame) -> DataFrame:
    """What :func:`settlekit.plans.fleet.classify_connections` returns, for a rule table of any size.

    Every distinct remote endpoint looks its rules up once: by its address, by
    the beginnings of it that are as long as some rule's, and without it, each
    with and without the port.  Of rules with equal priority the least action
    and label count.
    """
    c = parse_socket_lines(conns).withColumn("judged", F.when(~not_judged(), F.col("remote")))
    lengths = rules.select(F.collect_set(F.length("prefix"))).scalar()
    host, size = F.col("remote_host"), F.col("size")
    whole, no_host = -1, -2
    ends = (c.where(F.col("judged").isNotNull()).select("remote", "remote_host", "remote_port").distinct()
            .select("*", F.explode(F.concat(F.array(F.lit(no_host), F.lit(whole)), lengths)).alias("size"))
            .where(size <= F.length(host)))
    ports = F.array_compact(F.array(F.lit("any"), F.col("remote_port").cast("string")))
    keys = ends.select("remote", F.explode(ports).alias("port"),
                       F.when(size == no_host, "any").when(size == whole, "host").otherwise("prefix").alias("kind"),
                       F.when(size == no_host, "").when(size == whole, host).otherwise(F.substring(host, F.lit(1), size)).alias("address"))
    first = keys.join(_by_key(rules), ["kind", "address", "port"]).groupBy("remote").agg(F.min("rule").alias("rule"))
    found = lookup(c, first.select("remote", "rule.action", "rule.label"), ["judged"], ["remote"], "r_", ["action", "label"])
    action = F.when(F.col("judged").isNull(), "skip").when(F.col("r_found"), F.col("r_action")).otherwise("unclassified")
    return found.select("pod", "line_no", "local", "remote", "state", "process", action.alias("action"), F.col("r_label").alias("label"))


def address_rules(conns: DataFrame, marker: str = "-k8s") -> DataFrame:
    """Rules that label an endpoint with the applications behind it, from the fleet's own sockets.

    The pods that listen on the port decide, else all pods with the address.
    Several applications are joined by commas.
    """
    c = parse_socket_lines(conns).select("pod", "local_host", "local_port", "state", app_code("pod", marker).alias("app"))
    shared = F.col("local_host").rlike(r"^(0\.0\.0\.0|127\..*)$")
    hosts = c.where(F.col("local_host").rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~shared).select("pod", "app", F.col("local_host").alias("host")).distinct()
    listens = c.where((F.col("state") == "LISTEN") & F.col("local_port").isNotNull()).select("pod", F.col("local_port").alias("port")).distinct()
    label = F.array_join(F.array_sort(F.collect_set("app")), ",").alias("label")
    exact = hosts.join(listens, "pod").groupBy("host", "port").agg(label).withColumn("priority", F.lit(0).cast("long"))
    whole = hosts.groupBy("host").agg(label).withColumn("priority", F.lit(1).cast("long"))
    return exact.unionByName(whole, allowMissingColumns=True).select(
        "priority", "host", F.lit(None).cast("string").alias("prefix"), "port", F.lit("label").alias("action"), "label")


def application_links(conns: DataFrame, marker: str = "-k8s") -> DataFrame:
    """Which application's Java processes are connected with which, over all pods.

    ``peer`` is NULL for addresses outside the fleet.  ``n_unanswered`` counts
    connections still waiting for their first answer.
    """
    labelled = classify_by_table(conns, address_rules(conns, marker)).where("action <> 'skip'")
    per_pod = (labelled.groupBy(app_code("pod", marker).alias("app"), F.col("label").alias("peer"), "pod")
               .agg(F.count("*").alias("n"), F.count_if(F.col("state") == "SYN_SENT").alias("waiting")))
    return per_pod.groupBy("app", "peer").agg(F.count("*").alias("n_pods"), F.sum("n").alias("n_connections"),
                                              F.sum("waiting").alias("n_unanswered"))
