"""Fleet reports over collected inventory tables (see :mod:`settlekit.plans.fleet`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from settlekit.functions.listing import app_code
from settlekit.plans import fleet as plan
from settlekit.plans import links
from settlekit.sources.tables import read_table


def connection_classes(spark: SparkSession, tables: str, rules: Sequence[plan.Rule] = tuple(plan.DEFAULT_RULES)) -> DataFrame:
    """The first rule that matches each socket connection."""
    return plan.classify_connections(read_table(spark, tables, "socket_lines"), rules)


def listening_ports(spark: SparkSession, tables: str) -> DataFrame:
    """Java ports of each pod that listen on all interfaces."""
    return plan.listening_ports(read_table(spark, tables, "socket_lines"))


def dependency_health(spark: SparkSession, tables: str) -> DataFrame:
    """Last state of each pod's connections to databases and queues."""
    return plan.dependency_health(read_table(spark, tables, "socket_lines"))


def pod_network_report(spark: SparkSession, tables: str, application: str | None = None) -> DataFrame:
    """Open ports, unanswered dependencies and unexpected connections of all service pods, or of one application's."""
    return plan.network_report(read_table(spark, tables, "socket_lines"), app=application)


def application_links(spark: SparkSession, tables: str) -> DataFrame:
    """Which applications are connected with which, by the addresses of their own pods."""
    return links.application_links(read_table(spark, tables, "socket_lines"))


def thread_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Threads per pod and in total."""
    return plan.thread_counts(read_table(spark, tables, "threads"))


def stray_log_files(spark: SparkSession, tables: str) -> DataFrame:
    """Log files at unexpected paths."""
    return plan.stray_log_files(read_table(spark, tables, "log_files"))


def service_registration(spark: SparkSession, tables: str, marker: str = "-k8s") -> DataFrame:
    """Whether each pod of a service is registered; ``marker`` ends the application code in pod names."""
    return plan.service_registration(read_table(spark, tables, "pods"), read_table(spark, tables, "services"),
                                     read_table(spark, tables, "providers"), app_code("pod", marker))


def table_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Projects that mention each table name."""
    return plan.table_usage(read_table(spark, tables, "source_files"), read_table(spark, tables, "table_names"))
