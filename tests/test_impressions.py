"""Parsing priced records, rejects and exact totals."""

from __future__ import annotations

from decimal import Decimal

from streamtally.operators import impressions as I


def _parse(spark, records):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "seq long, record string")
    return {r["record"]: (r["key"], r["price"], r["error"]) for r in I.parse_impressions(df).collect()}


def test_valid_and_rejected_records(spark):
    got = _parse(spark, ["1_1_3.0", "1_2_3.5_x", "1_2", "1_2_", "1_2_abc", "1_2_NaN", "1_1_Infinity",
                         "1_1_3.0d", "1_1_1,5", "1_1_1e400", "01_1_2", " 1_1_2", "1_1_-2.5", "1_1_ 7 ",
                         "1_1_0.0000005", "1_1_1e3", "1_1_.5", "", "1_1_999999999999.9999999"])
    assert got["1_1_3.0"] == ("1_1", Decimal("3.000000"), None)
    assert got["1_2_3.5_x"] == ("1_2", Decimal("3.500000"), None)
    for bad in ["1_2", "1_2_", ""]:
        assert got[bad][2] == "too few parts", bad
    for bad in ["1_2_abc", "1_2_NaN", "1_1_Infinity", "1_1_3.0d", "1_1_1,5", "1_1_1e400", "1_1_999999999999.9999999"]:
        assert got[bad] == (None, None, "bad price"), bad
    assert got["01_1_2"][0] == "01_1" and got[" 1_1_2"][0] == " 1_1"
    assert got["1_1_-2.5"][1] == Decimal("-2.5")
    assert got["1_1_ 7 "][1] == Decimal("7")
    assert got["1_1_0.0000005"][1] == Decimal("0.000001")
    assert got["1_1_1e3"][1] == Decimal("1000") and got["1_1_.5"][1] == Decimal("0.5")


def test_null_record(spark):
    df = spark.createDataFrame([(1, None)], "seq long, record string")
    assert I.parse_impressions(df).first()["error"] == "null record"


def test_spend_counts_every_record(spark):
    rows = [(i, r) for i, r in enumerate(["1_1_3.0", "1_1_4.0", "1_1_5.0", "1_1_6.0", "2_2_0.1", "2_2_0.2", "x"])]
    df = spark.createDataFrame(rows, "seq long, record string")
    got = {r["key"]: (r["total"], r["count"]) for r in I.spend_by_key(I.parse_impressions(df)).collect()}
    assert got == {"1_1": (18.0, 4), "2_2": (0.3, 2)}


def test_reject_summary_and_dedup(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "1_1_x"), (4, "1_1_x"), (5, "1_1_1")]
    df = spark.createDataFrame(rows, "seq long, record string")
    summary = {r["error"]: (r["rows"], r["records"]) for r in I.reject_summary(I.parse_impressions(df)).collect()}
    assert summary == {"too few parts": (2, 1), "null record": (1, 0), "bad price": (2, 1)}
    assert I.drop_redelivered(df).count() == 5


LOW = "".join(chr(i) for i in range(0x21))
PRICE_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _python_price(text):
    """Sequential model of the price rule: trim, match, round half-up, fit decimal(18,6)."""
    import re
    from decimal import ROUND_HALF_UP, InvalidOperation

    t = text.strip(LOW)
    if not re.fullmatch(PRICE_RE, t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 12 else None


def test_price_rule_matches_decimal_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from streamtally.functions.parse import parse_price

    piece = st.text(alphabet=list("0123456789.eE+- \t,d"), max_size=12)
    numeric = st.builds(lambda a, b, e: f"{a}.{b}e{e}", st.integers(-10**13, 10**13), st.integers(0, 10**9),
                        st.integers(-12, 14))

    @settings(max_examples=40, deadline=None)
    @given(st.lists(st.one_of(piece, numeric, st.decimals(allow_nan=False, allow_infinity=False).map(str)),
                    min_size=1, max_size=30))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "p string")
        got = [r[0] for r in df.select(parse_price("p")).collect()]
        assert got == [_python_price(t) for t in texts]

    check()


def test_spend_report_adds_up(spark):
    log = spark.createDataFrame(
        [(1, "a_b_1.1"), (2, "a_b_2.2"), (3, "a_c_-0.3"), (4, " a_b_1"), (5, "01_2_4"), (6, "bad"), (7, None)], "seq long, record string")
    rows = {(r.part1, r.part2): (r.total, r["count"], r.share) for r in I.spend_report(I.parse_impressions(log)).collect()}
    assert rows == {
        ("a", "b"): (3.3, 2, 3.3 / 8), ("a", "c"): (-0.3, 1, -0.3 / 8), ("a", None): (3.0, 3, 3.0 / 8),
        (" a", "b"): (1.0, 1, 1 / 8), (" a", None): (1.0, 1, 1 / 8), ("01", "2"): (4.0, 1, 0.5), ("01", None): (4.0, 1, 0.5),
        (None, None): (8.0, 5, 1.0),
    }
    nothing = log.selectExpr("seq", "if(seq = 1, 'a_b_0', 'bad') as record")
    assert all(r.share is None for r in I.spend_report(I.parse_impressions(nothing)).collect())
    assert I.spend_report(I.parse_impressions(log.limit(0))).isEmpty()


def test_a_record_is_split_and_parsed_once(spark):
    log = spark.createDataFrame([(1, "a_b_1.1")], "seq long, record string")
    for query in (I.spend_by_key, I.reject_summary):
        plan = query(I.parse_impressions(log))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1 and plan.count(r"\A[+-]?(?:") == 1


def test_budget_reached_in_order(spark):
    rows = [(5, "a_b_30"), (1, "a_b_30"), (3, "a_b_-20"), (4, "a_b_10.5"), (9, "a_b_7"), (2, "c_d_49.999999"), (6, "e_f_60"), (7, "x")]
    log = spark.createDataFrame(rows, "seq long, record string")
    found = {tuple(r) for r in I.budget_reached(I.parse_impressions(log), 50).collect()}
    assert found == {("a_b", 5, 50.5, 4, 7.0), ("e_f", 6, 60.0, 1, 0.0)}
