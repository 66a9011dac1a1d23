"""Properties checked against brute-force Python models on small generated inputs.

All inputs here are made up by the test generators.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curata.functions import integer, number, parse_time
from curata.operators import changes as ops
from curata.operators.joins import not_in
from curata.plans import quality

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?")


def model_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def model_integer(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def model_time(s):
    if s is None or not TIME.fullmatch(s):
        return None
    base, _, frac = s.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int((frac + "000000")[:6])) if frac else t


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,x", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9])? ?\Z"),
)
times = st.one_of(
    st.none(),
    st.from_regex(r"\A20[0-9]{2}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?\Z"),
    st.text(alphabet="0123456789-: .T", max_size=21),
)


@SLOW
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_and_integer_grammars(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(number("s"), integer("s")).collect()
    assert [r[0] for r in got] == [model_number(v) for v in values]
    assert [r[1] for r in got] == [model_integer(v) for v in values]


@SLOW
@given(st.lists(times, min_size=1, max_size=40))
def test_time_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(parse_time("s")).collect()] == [model_time(v) for v in values]


change = st.tuples(
    st.integers(1, 40),                                  # log position
    st.sampled_from(["p1", "p2", "p3", "p4"]),           # product
    st.sampled_from(["INSERT", "UPDATE", "DELETE"]),     # change type
    st.sampled_from(["10", "n/a", None]),                # weight text
)
SCHEMA = ("log_position bigint, product_id string, change_type string, source_ts timestamp, "
          "ingested_at timestamp, product_category_name string, product_weight_g string")


def as_rows(changes):
    base = dt.datetime(2024, 1, 1)
    by_position = {}
    for pos, product, kind, weight in changes:
        by_position.setdefault(pos, (pos, product, kind, base + dt.timedelta(minutes=pos), base,
                                     None if kind == "DELETE" else "cat", None if kind == "DELETE" else weight))
    return list(by_position.values())


def model_fold(rows):
    latest = {}
    for r in rows:
        if r[1] not in latest or r[0] > latest[r[1]][0]:
            latest[r[1]] = r
    return sorted((r[1], r[5], r[6], r[3], r[0]) for r in latest.values() if r[2] != "DELETE")


@SLOW
@given(st.lists(change, min_size=1, max_size=25), st.randoms(use_true_random=False), st.integers(1, 4))
def test_fold_ignores_order_batches_and_replays(spark, changes, rnd, batches):
    rows = as_rows(changes)
    landed = rows + rnd.sample(rows, k=min(3, len(rows)))
    rnd.shuffle(landed)
    state = None
    for b in range(batches):
        part = landed[b::batches]
        if part:
            state = ops.fold_changes(ops.change_rows(spark.createDataFrame(part, SCHEMA)), state)
    got = sorted(tuple(r) for r in ops.live_rows(state).collect())
    assert got == model_fold(rows)


@SLOW
@given(st.lists(change, min_size=1, max_size=25), st.integers(1, 9))
def test_history_intervals(spark, changes, bucket):
    rows = as_rows(changes)
    got = sorted(
        (r["log_position"], r["valid_to"])
        for r in ops.history_versions(spark.createDataFrame(rows, SCHEMA), bucket).collect()
    )
    want = []
    for r in rows:
        later = [o for o in rows if o[1] == r[1] and o[0] > r[0]]
        if r[2] != "DELETE":
            want.append((r[0], min(later)[3] if later else None))
    assert got == sorted(want)


keys = st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=8)


@SLOW
@given(keys, keys)
def test_not_in_three_valued(spark, child, parent):
    c = spark.createDataFrame([(k,) for k in child], "k int")
    p = spark.createDataFrame([(k,) for k in parent], "k int")
    if not parent:
        want = child
    elif None in parent:
        want = []
    else:
        want = [k for k in child if k is not None and k not in parent]
    assert sorted(not_in(c, p, "k").collect(), key=str) == sorted(((k,) for k in want), key=str)


order_ids = st.sampled_from(["o1", "o2", "o3", None])


@SLOW
@given(
    st.lists(st.tuples(order_ids, st.booleans()), max_size=6),
    st.lists(st.tuples(order_ids, st.booleans()), max_size=6),
    st.lists(st.tuples(order_ids, st.booleans()), max_size=6),
)
def test_null_audit_equals_materialised_fan_out(spark, orders, lines, payments):
    t = dt.datetime(2024, 1, 1)
    o = spark.createDataFrame([(k, None if missing else t) for k, missing in orders], "order_id string, purchase_at timestamp")
    i = spark.createDataFrame([(k, None if missing else 1.0) for k, missing in lines], "order_id string, price double")
    p = spark.createDataFrame([(k, None if missing else 2.0) for k, missing in payments], "order_id string, amount double")
    rows = []
    for ok, o_missing in orders:
        li = [m for k, m in lines if k is not None and k == ok] or [True]
        pa = [m for k, m in payments if k is not None and k == ok] or [True]
        rows += [(o_missing, lm, pm) for lm in li for pm in pa]
    want = (len(rows), sum(r[0] for r in rows), sum(r[1] for r in rows), sum(r[2] for r in rows))
    assert tuple(quality.null_audit(o, i, p).collect()[0]) == want


money_text = st.one_of(st.none(), st.sampled_from(["", "n/a", "12,90"]),
                       st.decimals(min_value=-50, max_value=500, places=2).map(str))


@SLOW
@given(
    st.lists(st.tuples(st.sampled_from(["o1", "o2", "o3"]), st.integers(1, 3), money_text, money_text), max_size=8),
    st.lists(st.tuples(st.sampled_from(["o1", "o2", "o4"]), st.integers(1, 2), money_text), max_size=6),
)
def test_payment_reconciliation_equals_exact_model(spark, lines, payments):
    orders = spark.createDataFrame([(o, "c", "delivered", None, None, None) for o in ["o1", "o2", "o3"]],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp string, order_approved_at string, "
                                   "order_estimated_delivery_date string")
    items = spark.createDataFrame([(o, n, "p", "s", pr, fr, None) for o, n, pr, fr in lines],
                                  "order_id string, order_item_id bigint, product_id string, seller_id string, "
                                  "price string, freight_value string, shipping_limit_date string")
    pays = spark.createDataFrame([(o, n, "card", 1, v) for o, n, v in payments],
                                 "order_id string, payment_sequential bigint, payment_type string, "
                                 "payment_installments bigint, payment_value string")

    def parse(v):
        t = None if v is None else v.strip(" ")
        return Decimal(t) if t is not None and NUMBER.fullmatch(t) else None

    cents = Decimal("0.01")
    want = []
    for o in ["o1", "o2", "o3"]:
        ls = {(n, parse(p), parse(f)) for k, n, p, f in lines if k == o}
        ps = {(n, parse(v)) for k, n, v in payments if k == o}
        items_total = sum((p + (f or 0) for _, p, f in ls if p is not None), Decimal(0))
        paid = sum((v for _, v in ps if v is not None), Decimal(0))
        it, pt = items_total.quantize(cents, ROUND_HALF_UP), paid.quantize(cents, ROUND_HALF_UP)
        status = ("no_items" if not ls else "no_payment" if not ps
                  else "match" if abs(pt - it) <= cents else "mismatch")
        want.append((o, it, pt, pt - it, status))
    got = sorted(tuple(r) for r in quality.payment_reconciliation(orders, items, pays).collect())
    assert got == sorted(want)
