"""Column helpers on small hand-built rows, including odd values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from settlekit.functions import dates, fees, java_hash, json_doc, money, text, xml


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_java_string_hash_matches_the_jvm(spark):
    cases = [("abc", 96354, 34), ("shop-1", -903152870, 38), ("shop-42", 2067032245, 53),
             ("polygenelubricants", -2147483648, 0), ("店😀", 25043514, 58), ("", 0, 0),
             (None, None, None)]
    got = one(spark, [(c[0],) for c in cases], "s string",
              java_hash.java_string_hash("s").alias("h"), java_hash.shard_of("s").alias("k"))
    assert [(r.h, r.k) for r in got] == [(h, k) for _, h, k in cases]


def test_decode_status_ignores_case_and_keeps_unknown_codes(spark):
    got = one(spark, [("SENT",), ("Odd",), (None,), ("waitPay",)], "c string",
              text.decode_status("c", text.ORDER_STATUS_LABELS).alias("l"))
    assert [r.l for r in got] == ["已发货", "Odd", None, "待付款"]


def test_flags(spark):
    rows = [("true",), ("True",), ("FALSE",), ("1",), ("是",), ("否",), ("2",), ("abc",), (None,)]
    got = one(spark, rows, "v string", text.flag_true_only("v").alias("a"),
              text.flag_true_or_yes("v").alias("b"), text.flag_bool_or_int("v").alias("c"))
    assert [r.a for r in got] == [1, 1, 0, 0, 0, 0, 0, 0, 0]
    assert [r.b for r in got] == [1, 1, 0, 0, 1, 0, 0, 0, 0]
    assert [r.c for r in got] == [1, 1, 0, 1, None, None, 2, None, None]


def test_dates_need_year_month_day_and_a_real_time(spark):
    rows = [("2024/01/05 03:04:05",), ("2024-1-5 3:04:05",), (" 2024-03-01 ",), ("junk",),
            ("2024",), ("",), ("0000-00-00 00:00:00",), ("2024-02-30 00:00:00",), (None,)]
    got = one(spark, rows, "v string",
              dates.reformat_datetime("v", "yyyyMMddHHmmss").alias("d"))
    assert [r.d for r in got] == ["20240105030405", "20240105030405", "20240301000000",
                                  None, None, None, None, None, None]


def test_kv_pairs_last_repeat_wins_and_bad_entries_drop(spark):
    got = one(spark, [("a:1; b : x:y ;c;:z;a:2",), (None,), ("",)], "v string",
              text.kv_pairs("v", ";", ":").alias("p"))
    assert [(p.key, p.value) for p in got[0].p] == [("b", "x:y"), ("a", "2")]
    assert got[1].p == [] and got[2].p == []


def test_has_int_element(spark):
    rows = [("118",), ("5, 118",), ("1118",), ("a,118",), ("",), (None,), (" 118 ,x",)]
    got = one(spark, rows, "t string", text.has_int_element("t", 118).alias("h"))
    assert [r.h for r in got] == [True, True, False, True, False, False, True]


def test_url_file_stems(spark):
    rows = [("https://example.com/d/m1_20240105.zip?t=1",), (" https://h/x/m2_1.csv/ ",),
            ("https://h/a/b.c_d?q=1",)]
    got = one(spark, rows, "u string",
              text.url_file_stem("u", "_", strip_query=True).alias("w"),
              text.url_file_stem("u", ".", strip_query=False).alias("c"))
    assert [(r.w, r.c) for r in got] == [("m1", "m1_20240105"), ("m2", "m2_1"), ("b.c", "b")]


def test_json_object_detection(spark):
    rows = [('{"a": 1}',), ("{}",), ("[1]",), ("",), ('{"a": 1',), ('"x"',), ("null",)]
    got = one(spark, rows, "s string", json_doc.is_json_object("s").alias("o"),
              json_doc.has_key("s", "a").alias("k"))
    assert [r.o for r in got] == [True, True, False, False, False, False, False]
    assert [r.k for r in got] == [True, False, False, False, False, False, False]


def test_money(spark):
    got = one(spark, [("12.30", 1001), ("n/a", None), ("1.005", -100)], "a string, c long",
              money.to_decimal("a").alias("d"), money.cents_to_amount("c").alias("m"))
    assert [r.d for r in got] == [Decimal("12.3000"), None, Decimal("1.0050")]
    assert [r.m for r in got] == [Decimal("10.01"), None, Decimal("-1.00")]


def test_gateway_reply_parsing(spark):
    # Made-up gateway replies for the test, including broken ones.
    rows = [("<xml><return_code><![CDATA[SUCCESS]]></return_code><result_code>SUCCESS"
             "</result_code><prepay_id> wx1 </prepay_id><mch_id>m</mch_id></xml>",),
            ("<xml><return_code>FAIL</return_code><return_msg><![CDATA[参数错误]]></return_msg></xml>",),
            ("   ",), ("<xml><return_code>SUCC",), ("<other><a>1</a></other>",),
            ("<xml><a>1</a></xml>junk",), ("<xml/>",)]
    got = one(spark, rows, "b string", xml.parse_reply("b").alias("r"))
    r = [g.r for g in got]
    assert (r[0].codes, r[0].prepay_id, r[0].code_url, r[0].error) == (
        "SUCCESS_SUCCESS", " wx1 ", "", None)
    assert (r[1].codes, r[1].return_msg, r[1].result_code) == ("FAIL_", "参数错误", "")
    for bad in r[2:6]:
        assert bad.error is not None and bad.codes is None and bad.mch_id is None
    assert (r[6].codes, r[6].error) == ("_", None)


def test_fee_laws(spark):
    rows = [(Decimal("1"), Decimal("1"), Decimal("0.05")),
            (Decimal("10"), Decimal("100"), Decimal("0.10")),
            (Decimal("2"), Decimal("100000"), Decimal("0.01")),
            (None, Decimal("5"), Decimal("0"))]
    p, n, r = F.col("p"), F.col("n"), F.col("r")
    got = one(spark, rows, "p decimal(12,4), n decimal(9,0), r decimal(6,4)",
              fees.buy_fees(p, n).alias("b"), fees.sell_fees(p, n, r).alias("s"),
              fees.profit(p, n, r).alias("x"))
    assert [(g.b, g.s, g.x) for g in got[:3]] == [
        (Decimal("1.993"), Decimal("2.013"), Decimal("-3.956")),
        (Decimal("2.29"), Decimal("2.32621"), Decimal("95.38379")),
        (Decimal("1290"), Decimal("1300.4142"), Decimal("-590.4142"))]
    assert (got[3].b, got[3].s, got[3].x) == (None, None, None)


def test_strip_and_split_and_kv_map(spark):
    got = one(spark, [('["a","b",{"c"}]',), (None,)], "v string",
              text.strip_and_split("v", r'[\[\]{}"]', ",").alias("parts"),
              text.kv_map(F.lit("k:1,j:2,k:3"), ",", ":").alias("m"))
    assert got[0].parts == ["a", "b", "c"] and got[1].parts is None
    assert got[0].m == {"k": "3", "j": "2"}


def test_single_parse_object_flag_agrees_with_key_listing(spark):
    rows = [('{"a": "1"}',), ("{}",), ("[1]",), ("",), ('{"a": "1"',), ('"x"',), ("null",),
            ("2024",), ('{"a": {"b": 1}, "c": [1]}',), (None,)]
    doc, obj = json_doc.parse_text_fields("s", ["a"])
    got = one(spark, rows, "s string", obj.alias("o"), json_doc.is_json_object("s").alias("k"),
              doc["a"].alias("a"))
    assert [bool(r.o) for r in got] == [bool(r.k) for r in got]
    assert got[8].a == '{"b":1}'


def test_epoch_seconds_ignore_the_session_time_zone(spark):
    import datetime as dt

    from settlekit.plans.gateway import epoch_seconds

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [(dt.datetime(2024, 3, 10, 2, 30, 5),), (dt.datetime(1969, 12, 31, 23, 59, 59),),
                (dt.datetime(1970, 1, 1, 0, 0, 0, 999999),)]
        df = spark.createDataFrame(rows, "t timestamp_ntz")
        got = [r[0] for r in df.select(epoch_seconds(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1710037805, -1, 0]
