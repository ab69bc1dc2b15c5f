"""Property checks: no bulletin text makes a decode job fail, and partitioning does not matter.

The bulletins are random text made up by the test from bulletin-like pieces.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sondeflow.operators import items as it
from sondeflow.operators import tables as tb
from sondeflow.operators.decode import decode_messages

PIECES = ["XXAA", "XXBB", "31313", "61616", "62626", "21212", "88999", "77999", "66", "88", "77",
          "MBL WND", "AEV", "DLM WND", "WL", "REL", "SPG", "EYEWALL", "PSN", "KNOTS AT", "FEET", "FT",
          "OB", "IOP3", "CCA", "=", "/////", "1.2.3N", "26.3N", "89.9W", "23/2312Z", "2312Z,", "ft",
          "　", "１２", "\t", "\r"]
token = st.one_of(st.sampled_from(PIECES), st.from_regex(r"[0-9/]{1,7}", fullmatch=True),
                  st.text(alphabet="ABCXYZ0123456789./ ", min_size=0, max_size=6))
line = st.lists(token, min_size=0, max_size=9).map(" ".join)
message = st.one_of(st.none(), st.lists(line, min_size=0, max_size=14).map("\n".join))
uri = st.sampled_from(["https://h/a/REPNT3-KNHC.202401232347.txt", "https://h/b/latest", "file:/x/a.b.c",
                       "https://h/c/X.2024013099.txt?v=2", "https://h/d/X-K.202402300000.TXT"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(uri, message, st.sampled_from([None, None, "HTTP 500"])), min_size=1, max_size=60))
def test_no_text_fails_a_job(spark, rows):
    rows = [(f"{u}#{i}", m, e) for i, (u, m, e) in enumerate(rows)]
    df = spark.createDataFrame(rows, "uri string, message string, read_error string")
    d = decode_messages(df).cache()
    for job in (tb.message_lines, tb.launch_positions, tb.mandatory_levels, tb.remark_segments,
                tb.release_splash_points, tb.observations, tb.decode_issues, tb.mission_info,
                it.item_properties, it.stac_items):
        job(d).collect()
    tb.report_summary(tb.decode_reports(d)).collect()
    d.unpersist()


def test_result_independent_of_partitioning(spark, sf001):
    import os

    b = spark.read.parquet(os.path.join(sf001, "bulletins.parquet"))
    base = b.filter(F.col("message").isNotNull()).select("uri", "message", "read_error").limit(400).cache()
    one = tb.observations(decode_messages(base.coalesce(1)))
    many = tb.observations(decode_messages(base.repartition(7)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
