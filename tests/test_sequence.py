import random

from aquasentry.operators.audits import late_messages
from aquasentry.operators.sequence import LAST, MAX, SUM, value_before


def _brute(rows, how):
    out = {}
    seen = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = seen.get(g, [])
        vals = [x for x in prev if x is not None]
        if how == LAST:
            out[(g, o)] = vals[-1] if vals else None
        elif how == MAX:
            out[(g, o)] = max(vals) if vals else None
        else:
            out[(g, o)] = sum(vals)
        seen.setdefault(g, []).append(v)
    return out


def test_blocked_look_back_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 400), ("cold", 7), ("empty", 0)):
        for o in rnd.sample(range(10_000), n):
            rows.append((g, o, None if rnd.random() < 0.2 else rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    for how in (LAST, MAX, SUM):
        want = _brute(rows, how)
        for block in (13, 1000, 10**9):
            got = {(r.g, r.o): r.before for r in value_before(df, ["g"], "o", "v", how, block).collect()}
            assert got == want, (how, block)


def test_late_messages_equal_brute_force(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/plant_messages.parquet")
    rows = [(r.partition, r.offset, r.timestamp) for r in msgs.select("partition", "offset", "timestamp").collect()]
    latest = {}
    want = set()
    for p, o, t in sorted(rows, key=lambda r: (r[0], r[1])):
        if p in latest and t < latest[p]:
            want.add((p, o))
        latest[p] = max(latest.get(p, t), t)
    got = {(r.partition, r.offset) for r in late_messages(msgs, block=97).collect()}
    assert got == want and len(want) > 0
