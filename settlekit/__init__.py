"""settlekit: commerce and payment data jobs as Spark DataFrame plans.

The library flattens JSON sale orders into order lines, reconciles channel
statements against payment and refund ledgers, audits prepaid-card use,
parses payment-gateway messages, ingests landed statement files (zipped
workbooks and GBK CSV), computes brokerage fees and profit, and checks and
repairs Parquet datasets.

Layout:

* ``functions``  Column-to-Column helpers (JSON, text, dates, money, hashing,
  XML, fees).
* ``operators``  Small reusable DataFrame operators (latest-per-key, lookups,
  paging).
* ``sources``    Readers and writers: daily partitions, statement files,
  Parquet file audits, JDBC ledgers.
* ``plans``      End-to-end DataFrame pipelines, one module per business area.
* ``streaming``  Structured Streaming versions of the per-row checks.
* ``jobs``       Entry points that read a folder of tables and run a plan.
"""

__version__ = "0.1.0"
