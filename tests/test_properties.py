"""Random inputs against brute-force statements of the gate and the windows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise import schemas
from tickwise.operators import frames as fr
from tickwise.operators.windows import MA3, MA5, MA7, moving_averages

# Frames of made-up captures: each step is a candle update at some minute,
# a heartbeat, or a stored copy of the previous frame.
step = st.one_of(
    st.tuples(st.just("update"), st.integers(0, 12)),
    st.tuples(st.just("heartbeat"), st.just(0)),
    st.tuples(st.just("copy"), st.just(0)),
)
capture = st.lists(step, min_size=0, max_size=25)


def _frames(captures):
    rows = []
    for cid, steps in enumerate(captures):
        rows.append((cid, "trade:1m:tTESTUSD", 1, 0, '{"event":"info"}'))
        rows.append((cid, "trade:1m:tTESTUSD", 2, 1, '{"event":"subscribed"}'))
        rows.append((cid, "trade:1m:tTESTUSD", 3, 2, "[7,[[300000,1,1,1,1,1]]]"))
        seq = 3
        for kind, minute in steps:
            if kind == "copy":
                rows.append(rows[-1])
                continue
            seq += 1
            frame = '[7,"hb"]' if kind == "heartbeat" else f"[7,[{60000 * minute},1,2,3,4,5]]"
            rows.append((cid, "trade:1m:tTESTUSD", seq, seq * 10, frame))
    return rows


def _brute_gate(rows):
    out = {}
    for cid in {r[0] for r in rows}:
        frames = sorted({(r[2], r[4]) for r in rows if r[0] == cid})
        mark = None
        for seq, frame in frames:
            if seq <= 2:
                continue
            parts = frame.replace("[", "").replace("]", "").replace('"', "").split(",")
            token = parts[1] if len(parts) > 1 else ""
            if not token.lstrip("+-").isdigit():
                continue
            mts = int(token)
            if mark is None:
                mark = mts
                continue
            status = "emitted" if mts > mark else ("revision" if mts == mark else "late")
            out[(cid, seq)] = status
            mark = max(mark, mts)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(capture, min_size=1, max_size=3), st.sampled_from([1, 2, 5, 1 << 18]))
def test_gate_matches_brute_force(spark, captures, bucket_rows):
    rows = _frames(captures)
    gated = fr.gate_frames(spark.createDataFrame(rows, schemas.FRAMES), bucket_rows)
    got = {(r.capture_id, r.seq): r.status for r in gated.collect() if r.status is not None}
    assert got == _brute_gate(rows)


def _brute_windows(rows, presets, slide=60000):
    fired = []
    for p in presets:
        windows = {}
        for offset, clock, mts, price in sorted(rows):
            first = clock // slide
            for k in range(p.periods):
                cell = windows.setdefault(first - k, [0, 0.0])
                cell[0] += 1
                cell[1] += price
                if cell[0] % p.every == 0:
                    fired.append((p.label, mts, cell[1] / cell[0]))
    return Counter(fired)


prices = st.lists(
    st.tuples(st.integers(0, 600_000), st.integers(0, 20), st.integers(1, 9)), min_size=0, max_size=30
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(prices)
def test_windows_match_brute_force(spark, draws):
    clocks = sorted(d[0] for d in draws)
    rows = [(i, clocks[i], 60000 * d[1], float(d[2])) for i, d in enumerate(draws)]
    df = spark.createDataFrame(
        [("s", 0, o, c, m, p) for o, c, m, p in rows],
        "topic string, partition int, offset long, ts_ms long, mts long, price double",
    )
    got = Counter((r.indicator, r.mts, r.value) for r in moving_averages(df, [MA7, MA3, MA5]).collect())
    assert got == _brute_windows(rows, [MA7, MA3, MA5])
