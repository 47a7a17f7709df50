"""Payment-gateway messages: parse replies, pair them with requests, build
the parameters a client needs to complete payment.

``gateway_messages`` holds requests (JSON with the original XML request,
``appId``, ``mchId``, ``total_fee``, ``orderNo``) and replies (flat ``<xml>``
documents), paired by ``corr_id``.  A reply may be retried, so a request can
have two replies; some requests have none and some replies no request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.json_doc import parse_text_fields
from settlekit.functions.xml import parse_reply

REPLY_COLUMNS = ["msg_id", "corr_id", "code_url", "prepay_id", "mch_id", "return_code",
                 "result_code", "codes", "return_msg", "error"]
REQUEST_FIELDS = {"order_no": "orderNo", "app_id": "appId", "mch_id": "mchId",
                  "total_fee": "total_fee", "initial_request": "initalRequest"}
SIGN_TYPE = "MD5"
_EPOCH = "1970-01-01 00:00:00"


def replies(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("kind") == F.lit("reply"))


def requests(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("kind") == F.lit("request"))


def reply_fields(messages: DataFrame) -> DataFrame:
    """One parsed row per reply; bad bodies get NULL fields and an ``error``."""
    parsed = replies(messages).select("msg_id", "corr_id", parse_reply("body").alias("r"))
    return parsed.select("msg_id", "corr_id", "r.*")


def request_fields(messages: DataFrame) -> DataFrame:
    """Order, app, merchant, fee and original request of each request message."""
    schema = ", ".join(f"{src} string" for src in REQUEST_FIELDS.values())
    parsed = requests(messages).select("msg_id", "corr_id", F.from_json("body", schema).alias("b"))
    return parsed.select(F.col("msg_id").alias("request_msg_id"),
                         F.col("corr_id").alias("request_corr_id"),
                         *[F.col(f"b.{src}").alias(name) for name, src in REQUEST_FIELDS.items()])


def reply_request_pairs(messages: DataFrame, *reply_values: Column) -> DataFrame:
    """Each reply joined with every request of the same ``corr_id``, and values of the reply.

    Requests without replies and replies without requests drop out; a
    retried reply pairs again.
    """
    reps = replies(messages).select(F.col("msg_id").alias("reply_msg_id"), "corr_id",
                                    F.col("logged_at").alias("reply_logged_at"), *reply_values)
    paired = reps.join(request_fields(messages),
                       on=F.col("corr_id") == F.col("request_corr_id"), how="inner")
    return paired.select("reply_msg_id", "request_msg_id", "corr_id",
                         *REQUEST_FIELDS.keys(), *reps.columns[2:])


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, rounded down.

    Computed from the calendar fields (days, hour, minute, second), so the
    result is the same whatever the session time zone, including wall-clock
    times that fall in a daylight-saving gap somewhere.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH[:10]).cast("date")).cast("bigint")
    return (days * F.lit(86400) + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60)
            + F.second(ts)).cast("bigint")


def prepay_replies(messages: DataFrame) -> DataFrame:
    """Payment parameters per reply/request pair (nonce and signature excluded)."""
    pairs = reply_request_pairs(messages, parse_reply("body").alias("reply"))
    return pairs.select(
        "reply_msg_id", "request_msg_id", "corr_id",
        F.col("order_no").alias("out_order_no"), "app_id",
        F.col("mch_id").alias("partner_id"),
        F.when(F.col("reply.error").isNull(), F.concat(F.lit("prepay_id="), F.col("reply.prepay_id")))
        .alias("package"),
        epoch_seconds(F.col("reply_logged_at")).cast("string").alias("time_stamp"),
        F.lit(SIGN_TYPE).alias("sign_type"), "reply.codes", "reply.return_msg")


def code_counts(messages: DataFrame) -> DataFrame:
    """Replies per merchant and code pair; malformed replies count under NULLs."""
    return reply_fields(messages).groupBy("mch_id", "codes").agg(F.count(F.lit(1)).alias("n"))


def unanswered(messages: DataFrame) -> DataFrame:
    """Requests with no reply and replies with no request, with the side named."""
    req = requests(messages).select("msg_id", "corr_id", "logged_at")
    rep = replies(messages).select("msg_id", "corr_id", "logged_at")
    req_keys = req.select(F.col("corr_id").alias("k"))
    rep_keys = rep.select(F.col("corr_id").alias("k"))
    lonely_req = (req.join(rep_keys, F.col("corr_id") == F.col("k"), "left_anti")
                  .withColumn("side", F.lit("request")))
    lonely_rep = (rep.join(req_keys, F.col("corr_id") == F.col("k"), "left_anti")
                  .withColumn("side", F.lit("reply")))
    return lonely_req.unionByName(lonely_rep)


def daily_health(messages: DataFrame) -> DataFrame:
    """Requests, answers, successes and waiting times per request day and merchant.

    A request is answered by the replies of its ``corr_id`` that are logged at or
    after it.  The first of them is looked for within the request's own day,
    then among the first replies of later days, so requests and replies that
    share an id are never paired with each other, and one id with very many
    messages is spread over its days.  Waits are counted per millisecond before
    the percentiles are read from the running counts.
    """
    day = F.to_date("logged_at").alias("day")
    asked = requests(messages).select("corr_id", "logged_at", day, parse_text_fields("body", ["mchId"])[0]["mchId"].alias("mch_id"))
    asked = asked.groupBy("corr_id", "day", "logged_at", "mch_id").agg(F.count("*").alias("n"))
    answers = replies(messages).where(F.col("corr_id").isNotNull())
    times = answers.select("corr_id", "logged_at", day, F.col("logged_at").alias("replied_at")).distinct()
    # newest first, so that a running minimum holds the next reply
    back = (Window.partitionBy("corr_id", "day").orderBy(F.desc("logged_at"))
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (asked.unionByName(times, allowMissingColumns=True)
                .withColumn("same_day", F.min("replied_at").over(back)).where(F.col("n").isNotNull()).drop("replied_at"))

    outcome = answers.select("corr_id", day, "logged_at", (parse_reply("body")["codes"] == "SUCCESS_SUCCESS").alias("good"))
    by_day = (outcome.select("corr_id", "day", F.col("logged_at").alias("first"), F.when(F.col("good"), F.col("logged_at")).alias("good"))
              .unionByName(requests(messages).where(F.col("corr_id").isNotNull()).select("corr_id", day), allowMissingColumns=True)
              .groupBy("corr_id", "day").agg(F.min("first").alias("first"), F.max("good").alias("good")))
    days = Window.partitionBy("corr_id")
    later = days.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("corr_id", "day", F.min("first").over(later).alias("later_day"), F.max("good").over(days).alias("last_good"))

    wait = F.coalesce("same_day", "later_day") - F.col("logged_at")
    waited = same_day.join(by_day, ["corr_id", "day"], "left").select(
        "day", "mch_id", "n", F.floor(wait.cast("interval second").cast("decimal(24,6)") * 1000).cast("long").alias("ms"),
        F.when(F.col("last_good") >= F.col("logged_at"), F.col("n")).alias("good"))
    counted = waited.groupBy("day", "mch_id", "ms").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    group = Window.partitionBy("day", "mch_id")
    answered = F.when(F.col("ms").isNotNull(), F.col("n"))
    ranked = counted.withColumn("up_to", F.sum(answered).over(group.orderBy("ms"))).withColumn("all", F.sum(answered).over(group))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("ms")))

    return ranked.groupBy("day", "mch_id").agg(
        F.sum("n").alias("n_requests"), F.coalesce(F.sum(answered), F.lit(0)).alias("n_answered"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("n_succeeded"),
        percentile(50).alias("median_ms"), percentile(95).alias("p95_ms"))
