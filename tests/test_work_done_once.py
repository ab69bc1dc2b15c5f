"""Work that must not be repeated: checks of a line, decodes of a bulletin, rounds of downloads."""

from pyspark.sql import functions as F

from sondeflow.functions.remarks import KEYWORD_PATTERN, aev, mbl_wnd, remark_segments
from sondeflow.functions.sections import sounding_system
from sondeflow.operators import tables as tb
from sondeflow.operators.decode import decode_messages


def test_fields_of_a_line_share_its_checks(spark):
    assert str(sounding_system(F.col("line"))).upper().count("RLIKE") == 2


def test_fields_of_a_remark_share_its_search(spark):
    """The remark's pattern is used to find it, and once more to take all its fields."""
    assert str(aev(F.col("remark"))).count("PSN") == 2
    assert str(mbl_wnd(F.col("remark"))).count("KNOTS AT") == 2


def test_remarks_are_cut_in_one_search(spark):
    assert str(remark_segments(F.col("line"))).count(KEYWORD_PATTERN) == 1
    # Made-up remarks: a keyword twice, one without text, and two side by side.
    line = "62626 SW REL 19/2215Z WL SPG 12.9N 74.7W REL AGAIN AEVREL"
    found = spark.createDataFrame([(line,)], "line string").select(remark_segments(F.col("line")).alias("s")).first().s
    assert {key: text for key, text in found.asDict().items() if text is not None} == {
        "initial_description": "SW", "rel": "19/2215Z AGAIN", "spg": "12.9N 74.7W"}


def test_a_clean_position_reads_the_same_by_steps(spark):
    """A tab keeps the second text, made up like the first, from being tested as a whole."""
    texts = [f"1\n2\nXXAA{gap}57128 99129 70747 10442 08214" for gap in (" ", "\t")]
    messages = spark.createDataFrame(
        [(f"a.202409101200.txt?{i}", text, None) for i, text in enumerate(texts)], "uri string, message string, read_error string")
    clean, by_steps = [row.pos_a for row in decode_messages(messages).select("uri", "pos_a").orderBy("uri").collect()]
    assert clean == by_steps
    assert (clean.latitude, clean.longitude, clean.ulo) == (12.9, -74.7, 2)


def test_level_tables_decode_a_bulletin_once(spark):
    messages = spark.range(3).selectExpr("cast(id AS string) AS uri", "cast(id AS string) AS message", "cast(null AS string) AS read_error")
    for table in (tb.mandatory_levels, tb.significant_wind_levels, tb.remark_segments):
        plan = table(decode_messages(messages))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("61616") == 1
