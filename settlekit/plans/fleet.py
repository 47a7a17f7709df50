"""Fleet audit over collected inventory tables.

Inputs are tables that a collector fills from the cluster:

* ``pods``: pod, ip, node;
* ``socket_lines``: pod, line_no, line (``netstat -antp`` style: fields 4-7
  are local address, remote address, state and process);
* ``threads``: pod, line_no, line (``ps -eLf`` output, header included);
* ``log_files``: pod, path;
* ``services``: app_code, service; ``providers``: service, ip;
* ``source_files``: path, content; ``table_names``: name.

Rules, dependency classes and name patterns are arguments, so one job
serves any site.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.listing import app_code, endpoint_host, endpoint_port
from settlekit.functions.text import strip
from settlekit.operators.projection import computed_once

# Dependency classes checked by default: remote ports per class.
DEPENDENCY_PORTS = {
    "database": [3306],
    "message_queue": [9876, 40911, 30909, 30911],
    "kafka": [9092],
}

# Log files whose path matches one of these patterns are expected.
ALLOWED_LOG_PATTERNS = [r"\.log", r"catalina.out", r"\.txt", r"app.err"]

_IPV4 = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"


def parse_socket_lines(lines: DataFrame) -> DataFrame:
    """Socket listing lines → endpoints, their hosts and ports, state and process.

    Each line is split once, and the values are kept above a one-element
    ``inline`` so that later filters (Java processes, dependency ports) do
    not get pushed below the parsing and split every line again.
    """
    parts = lines.select("pod", "line_no", F.split(strip(F.col("line")), r"\s+").alias("f"))

    def at(i: int):
        return F.try_element_at(F.col("f"), F.lit(i))

    local, remote = at(4), at(5)
    return computed_once(parts, ["pod", "line_no"], [
        local.alias("local"), remote.alias("remote"), at(6).alias("state"),
        at(7).alias("process"),
        endpoint_host(local).alias("local_host"), endpoint_port(local).alias("local_port"),
        endpoint_host(remote).alias("remote_host"), endpoint_port(remote).alias("remote_port")])


def is_java(process: Column) -> Column:
    return F.coalesce(process.rlike(r"java$"), F.lit(False))


def select_pods(pods: DataFrame, name_has: str | None = None, node: str | None = None,
                min_len: int | None = None, app: str | None = None, marker: str = "-k8s") -> DataFrame:
    """Pods whose name contains a text, on a node, with a minimum name length, of one application.

    ``marker`` ends the application code in a pod's name.
    """
    cond = F.lit(True)
    if app is not None:
        cond = cond & (app_code("pod", marker) == app)
    if name_has is not None:
        cond = cond & F.col("pod").contains(name_has)
    if node is not None:
        cond = cond & (F.col("node") == node)
    if min_len is not None:
        cond = cond & (F.length("pod") >= min_len)
    return pods.where(cond)


def stray_log_files(files: DataFrame, allowed: Sequence[str] = tuple(ALLOWED_LOG_PATTERNS)) -> DataFrame:
    """Log files whose path matches none of the allowed patterns."""
    pattern = "|".join(f"(?:{p})" for p in allowed)
    return files.where(~F.coalesce(F.col("path").rlike(pattern), F.lit(False)))


def thread_counts(threads: DataFrame) -> DataFrame:
    """Threads per pod and a grand total (``pod`` NULL, ``is_total`` true).

    Header lines of the process listing (starting with ``UID``) are not
    threads and are not counted.
    """
    body = threads.where(~F.trim(F.col("line")).startswith("UID"))
    return (body.rollup("pod").agg(F.count(F.lit(1)).alias("n_threads"),
                                   (F.grouping("pod") == 1).alias("is_total")))


def listening_ports(conns: DataFrame) -> DataFrame:
    """Each pod's Java ports listening on all interfaces, sorted, tab-joined."""
    c = parse_socket_lines(conns)
    listening = c.where(is_java(F.col("process")) & (F.col("state") == "LISTEN")
                        & (F.col("local_host") == "0.0.0.0") & F.col("local_port").isNotNull())
    return (listening.groupBy("pod")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_set("local_port")),
                                          lambda p: p.cast("string")), "\t").alias("ports")))


def dependency_health(conns: DataFrame, classes: dict[str, Sequence[int]] | None = None) -> DataFrame:
    """Last state of each Java connection to a dependency, labelled.

    For each pod and remote endpoint in a class's ports, the line with the
    greatest ``line_no`` decides: ESTABLISHED is ``healthy``, SYN_SENT
    ``unreachable``, any other state is reported as it is.
    """
    classes = classes or DEPENDENCY_PORTS
    c = parse_socket_lines(conns).where(is_java(F.col("process")))
    kind = F.lit(None).cast("string")
    for name, ports in reversed(list(classes.items())):
        kind = F.when(F.col("remote_port").isin(list(ports)), F.lit(name)).otherwise(kind)
    deps = c.select("pod", "line_no", "remote", "state", kind.alias("dependency")).where(
        F.col("dependency").isNotNull())
    last = deps.groupBy("pod", "dependency", "remote").agg(
        F.max_by("state", "line_no").alias("state"))
    status = (F.when(F.col("state") == "ESTABLISHED", F.lit("healthy"))
              .when(F.col("state") == "SYN_SENT", F.lit("unreachable"))
              .otherwise(F.col("state")))
    return last.select("pod", "dependency", "remote", "state", status.alias("status"))


@dataclass(frozen=True)
class Rule:
    """One connection rule: a match on remote host and port, and what to do."""

    action: str                      # "ignore" or "label"
    label: str | None = None
    hosts: Sequence[str] = dc_field(default_factory=tuple)
    prefixes: Sequence[str] = dc_field(default_factory=tuple)
    ports: Sequence[int] = dc_field(default_factory=tuple)

    def matches(self) -> Column:
        cond = F.lit(True)
        if self.hosts:
            cond = cond & F.col("remote_host").isin(list(self.hosts))
        if self.prefixes:
            hit = F.lit(False)
            for p in self.prefixes:
                hit = hit | F.col("remote_host").startswith(p)
            cond = cond & hit
        if self.ports:
            cond = cond & F.col("remote_port").isin(list(self.ports))
        return F.coalesce(cond, F.lit(False))


#: Rules for sites that bring none: local traffic is ignored, dependencies are named.
DEFAULT_RULES = [Rule("ignore", prefixes=["127."]),
                 *(Rule("label", name, ports=ports) for name, ports in DEPENDENCY_PORTS.items())]


def not_judged() -> Column:
    """Connections no rule looks at: from a non-IPv4 address, to a wildcard, or of a process other than Java."""
    return (~F.coalesce(F.col("local_host").rlike(_IPV4), F.lit(False))
            | F.coalesce(F.col("remote").startswith("0.0.0.0:"), F.lit(False))
            | ~is_java(F.col("process")))


def classify_connections(conns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The first matching rule ignores or labels each connection.

    Connections from a non-IPv4 local address, to a wildcard remote, or of a
    non-Java process are ignored first (``action = 'skip'``); a connection
    no rule matches is ``unclassified``.  Every rule adds to the plan; for
    more than some dozens use :func:`settlekit.plans.links.classify_by_table`.
    """
    c = parse_socket_lines(conns)
    pre = not_judged()
    action = F.when(pre, F.lit("skip"))
    label = F.when(pre, F.lit(None).cast("string"))
    for i, rule in enumerate(rules):
        m = rule.matches()
        action = action.when(m, F.lit(rule.action))
        label = label.when(m, F.lit(rule.label).cast("string"))
    action = action.otherwise(F.lit("unclassified"))
    label = label.otherwise(F.lit(None).cast("string"))
    return c.select("pod", "line_no", "local", "remote", "state", "process",
                    action.alias("action"), label.alias("label"))


def network_report(conns: DataFrame, rules: Sequence[Rule] = tuple(DEFAULT_RULES), app: str | None = None,
                   marker: str = "-k8s", min_len: int = 38) -> DataFrame:
    """What each service pod listens on, which dependencies do not answer, and how much else it talks to.

    ``app`` picks one application's pods.  ``ports`` are those that Java
    processes listen on at all interfaces.  The last line of a dependency's
    endpoint gives its state; ``unhealthy`` lists those not established, as
    ``endpoint=state``.  ``n_unexpected`` counts connections that no rule knows.
    Pods with shorter names than ``min_len`` are no service pods.
    """
    lines = select_pods(conns, min_len=min_len, app=app, marker=marker)
    java = parse_socket_lines(lines).where(F.coalesce(F.col("process").contains("java"), F.lit(False)))
    listening = ((F.col("state") == "LISTEN") & (F.col("local_host") == "0.0.0.0"))
    ports = java.groupBy("pod").agg(F.array_sort(F.collect_list(F.when(listening, F.col("local_port")))).alias("ports"))
    needed = [port for own in DEPENDENCY_PORTS.values() for port in own]
    last = (java.where(F.col("remote_port").isin(needed)).groupBy("pod", "remote")
            .agg(F.coalesce(F.max_by("state", "line_no"), F.lit("")).alias("state")))
    good = F.col("state") == "ESTABLISHED"
    health = last.groupBy("pod").agg(F.count_if(good).alias("n_healthy"), F.array_sort(F.collect_list(
        F.when(~good, F.concat("remote", F.lit("="), "state")))).alias("unhealthy"))
    odd = (classify_connections(lines, rules).where(F.col("action") == "unclassified").groupBy("pod")
           .agg(F.count("*").alias("n_unexpected")))
    joined = lines.select("pod").distinct().join(ports, "pod", "left").join(health, "pod", "left").join(odd, "pod", "left")
    none = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return joined.select("pod", app_code("pod", marker).alias("app"), none("ports", "int"), F.coalesce("n_healthy", F.lit(0)).alias("n_healthy"),
                         none("unhealthy", "string"), F.coalesce("n_unexpected", F.lit(0)).alias("n_unexpected"))


def service_registration(pods: DataFrame, services: DataFrame, providers: DataFrame,
                         app: Column) -> DataFrame:
    """For pods of apps that expose a service: is the pod registered?

    ``app`` computes a pod's application code (see ``listing.app_code``).
    Apps whose service is the text ``null`` expose none.
    """
    p = pods.select("pod", "ip", app.alias("app_code"))
    exposed = services.where(F.col("service").isNotNull() & (F.col("service") != "null"))
    registered = providers.select("service", "ip").distinct().withColumn("registered", F.lit(True))
    joined = (p.join(exposed, "app_code")
              .join(registered, ["service", "ip"], "left"))
    return joined.select("pod", "ip", "app_code", "service",
                         F.coalesce(F.col("registered"), F.lit(False)).alias("registered"))


# Characters of a name that its anchor has, at most, and characters of a long word that are searched at a time.
_ANCHOR = 12
_STRETCH = 1024


def _anchors(names: DataFrame, size: Column) -> DataFrame:
    """For each name, the one of its runs of ``size`` characters that the fewest names share, and where it stands."""
    starts = F.sequence(F.lit(1), F.length("name") - size + 1)
    runs = names.select("name", F.explode(starts).alias("at")).withColumn("anchor", F.substring("name", F.col("at"), size))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n"))
    return (runs.join(shared, "anchor").groupBy("name").agg(F.min(F.struct("n", "at", "anchor")).alias("best"))
            .select("name", "best.at", "best.anchor"))


def table_usage(files: DataFrame, names: DataFrame, excluded_project: str = "master") -> DataFrame:
    """Projects whose mapper XML files mention each table name, also inside a longer word.

    Only files matching ``*/mapper/*.xml`` count, projects named
    ``excluded_project`` are skipped, and the project is the path's first
    segment.  Contents are split into words at characters that no name has.
    Every name has an anchor, a short run of characters that few other names
    have.  Each project's distinct words are looked up by their runs of that
    length, and only where an anchor stands is the whole name compared.  Long
    words are searched in stretches, so time follows their length.
    """
    path = F.regexp_replace(F.col("path"), r"^\./", "")
    mapped = files.select(F.split(path, "/")[0].alias("project"), path.alias("p"), "content").where(
        F.col("p").rlike(r".*/mapper/.*\.xml$") & (F.col("project") != excluded_project))
    wanted = names.select("name").where(F.length("name") > 0).distinct()
    usual = r"\p{L}\p{N}_$.-"
    others = F.array_distinct(F.flatten(F.collect_set(F.regexp_extract_all("name", F.lit(f"([^{usual}])"), F.lit(1)))))
    others = wanted.select(F.array_join(F.transform(others, lambda c: F.concat(F.lit("\\"), c)), "")).scalar()
    between = F.concat(F.lit(f"[^{usual}"), others, F.lit("]+"))
    size = wanted.select(F.least(F.min(F.length("name")), F.lit(_ANCHOR))).scalar()
    longest = wanted.select(F.max(F.length("name"))).scalar()
    words = (mapped.select("project", F.explode(F.split("content", between)).alias("word")).where(F.length("word") >= size).distinct())
    # a stretch holds _STRETCH starts of runs, and on either side as much as a name around them can need
    stretches = (words.select("project", "word", F.explode(F.sequence(F.lit(0), F.length("word") - size, F.lit(_STRETCH))).alias("from"))
                 .withColumn("lead", F.least("from", longest))
                 .select("project", "lead", F.substring("word", F.col("from") - F.col("lead") + 1, F.col("lead") + _STRETCH + longest).alias("text")))
    last = F.least(F.col("lead") + _STRETCH, F.length("text") - size + 1)
    runs = stretches.select("project", "text", F.explode(F.sequence(F.col("lead") + 1, last)).alias("run"))
    begin = F.greatest(F.col("run") - longest, F.lit(1))
    near = runs.select("project", F.substring("text", F.col("run"), size).alias("anchor"), (F.col("run") - begin + 1).alias("run"),
                       F.substring("text", begin, 2 * longest).alias("near")).distinct()
    start = F.col("run") - F.col("at") + 1
    found = near.join(_anchors(wanted, size), "anchor").where((start > 0) & (F.substring("near", start, F.length("name")) == F.col("name")))
    return found.select("name", "project").distinct()
