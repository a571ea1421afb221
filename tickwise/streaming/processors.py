"""Stateful processors for ``transformWithStateInPandas``.

State lives in the session's state store (RocksDB) and is checkpointed with
the query, so a restarted stream resumes with every capture's mark and every
open window.  A key's rows of one micro-batch come unsorted and in chunks;
they are gathered and sorted by their order column first, which bounds the
work of one call by the micro-batch size.  Copies of rows already processed
are recognised by their order value, which only grows per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickwise.streaming.windows import WINDOW_STATE_SCHEMA, CountWindows

_NONE = np.iinfo(np.int64).min

GATE_STATE_SCHEMA = "last_seq long, hwm long"
HELD_STATE_SCHEMA = "mts long, seq long, line string, feed string, arrival_ms long"
SERIES_STATE_SCHEMA = "last_offset long"

SUPPRESSED_SCHEMA = "capture_id long, seq long, mts long, hwm long, status string"
NUMBERED_SCHEMA = "feed string, capture_id long, seq long, feed_seq long"
FRAME_SCHEMA = "capture_id long, feed string, seq long, arrival_ms long, frame string"
LATE_SCHEMA = "topic string, partition int, offset long, mts long, progress long"
EMITTED_SCHEMA = "capture_id long, feed string, seq long, arrival_ms long, mts long, line string"
FINISHED_SCHEMA = "capture_id long, mts long, seq long, line string, feed string, arrival_ms long"
CAPTURE_INDICATORS_SCHEMA = "capture_id long, feed string, indicator string, mts long, value double"
SERIES_INDICATORS_SCHEMA = "topic string, partition int, indicator string, mts long, value double"


def _gather(rows: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    batch = pd.concat(list(rows), ignore_index=True)
    return batch.drop_duplicates(subset=[order]).sort_values(order, kind="stable").reset_index(drop=True)


def _gate_arrays(batch: pd.DataFrame, hwm0: int | None):
    """Vectorized gate over one capture's new frames in seq order.

    ``has_mts`` tells whether token 1 is a long on a frame after the
    handshake, and ``mts`` holds it (0 otherwise; kept non-null so that it
    stays an exact int64).  Returns (valid, has_mark, mark_before, new_mark):
    whether a frame carries a candle time, whether a mark existed before it,
    and the mark before it.
    """
    valid = batch["has_mts"].to_numpy(dtype=bool)
    values = np.where(valid, batch["mts"].to_numpy(dtype="int64"), _NONE)
    start = _NONE if hwm0 is None else int(hwm0)
    running = np.maximum.accumulate(np.concatenate([[start], values]))
    before = running[:-1]
    seen = np.concatenate([[0 if hwm0 is None else 1], np.cumsum(valid)])[:-1] > 0
    new_mark = int(running[-1]) if running[-1] != _NONE else None
    return valid, seen, before, new_mark


class CandleGate(StatefulProcessor):
    """The new-candle gate over groups of captures, across micro-batches.

    Input rows: ``capture_id, seq, mts`` of the frames with a candle time, and
    for ``emit`` also ``feed, arrival_ms, line``.  State: the last of these
    frames and the mark of each capture.  A call gates all captures of a group
    at once, since a call for each would cost more than its few frames.

    Modes: ``emit`` outputs each update above the mark (the first revision of a
    new candle), ``suppressed`` the other updates with the mark before them, as
    revisions of the candle at the mark or as late.
    """

    def __init__(self, mode: str):
        if mode not in ("emit", "suppressed"):
            raise ValueError(f"unknown gate mode {mode!r}")
        self.mode = mode

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.captures = handle.getMapState("captures", "capture_id long", GATE_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["capture_id", "seq"], kind="stable")
        ids, seq = batch["capture_id"].to_numpy(dtype="int64"), batch["seq"].to_numpy(dtype="int64")
        captures, owner = np.unique(ids, return_inverse=True)
        states = [self.captures.getValue((c,)) for c in captures.tolist()]
        known = np.array([s is not None for s in states])
        last, marks = np.array([s or (_NONE, _NONE) for s in states], dtype="int64").T
        copy = np.append(False, (ids[1:] == ids[:-1]) & (seq[1:] == seq[:-1]))
        fresh = ~copy & (~known[owner] | (seq > last[owner]))
        if not fresh.any():
            return
        batch, owner, seq = batch[fresh], owner[fresh], seq[fresh]
        mts = batch["mts"].to_numpy(dtype="int64")
        first = np.append(True, owner[1:] != owner[:-1])
        highest = np.maximum(batch["mts"].groupby(owner).cummax().to_numpy(dtype="int64"), marks[owner])
        before = np.where(first, marks[owner], np.append(_NONE, highest[:-1]))
        ends = np.flatnonzero(np.append(first[1:], True))
        for capture, seq_, mark in zip(captures[owner[ends]].tolist(), seq[ends].tolist(), highest[ends].tolist()):
            self.captures.updateValue((capture,), (seq_, mark))
        seeded = ~first | known[owner]
        if self.mode == "emit":
            out = batch[seeded & (mts > before)]
            out = out[["capture_id", "feed", "seq", "arrival_ms", "mts", "line"]]
        else:
            held = seeded & (mts <= before)
            status = np.where(mts == before, "revision", "late")
            out = batch[["capture_id", "seq", "mts"]].assign(hwm=before, status=status)[held]
        if not out.empty:
            yield out.reset_index(drop=True)


class FrameGate(StatefulProcessor):
    """The new-candle gate per capture, for jobs that hold more of each capture than its mark.

    Input rows: ``capture_id, feed, seq, arrival_ms, line, has_mts, mts`` and,
    in ``indicators`` mode, ``price`` (null when the line is not a valid
    candle).  State: the last frame number seen and the mark.

    Modes:

    * ``latest``: hold the newest in-order revision of the open candle and
      output it once a newer candle begins.
    * ``indicators``: feed the emitted candles' prices, on arrival time, into
      count-fired windows and output the firings.
    """

    def __init__(self, mode: str, presets: Sequence[tuple[str, int, int]] = (), slide: int = 60_000):
        if mode not in ("latest", "indicators"):
            raise ValueError(f"unknown gate mode {mode!r}")
        self.mode = mode
        self.presets = list(presets)
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.gate = handle.getValueState("gate", GATE_STATE_SCHEMA)
        if self.mode == "latest":
            self.held = handle.getValueState("held", HELD_STATE_SCHEMA)
        if self.mode == "indicators":
            self.windows = handle.getListState("windows", WINDOW_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        capture_id = key[0]
        batch = _gather(rows, "seq")
        last_seq, hwm0 = (None, None)
        if self.gate.exists():
            last_seq, hwm0 = self.gate.get()
        if last_seq is not None:
            batch = batch[batch["seq"] > last_seq].reset_index(drop=True)
        if batch.empty:
            return
        valid, seen, before, new_mark = _gate_arrays(batch, hwm0)
        self.gate.update((int(batch["seq"].iloc[-1]), new_mark))
        emitted = valid & seen & (batch["mts"].to_numpy(dtype="int64") > before)
        if self.mode == "latest":
            yield from self._latest(capture_id, batch, valid, seen, before)
        else:
            yield from self._indicators(capture_id, batch[emitted])

    def _latest(self, capture_id, batch, valid, seen, before) -> Iterator[pd.DataFrame]:
        mts = batch["mts"].to_numpy(dtype="int64")
        candidates = batch[valid & (~seen | (mts >= before))]
        frames = [
            pd.DataFrame({
                "mts": candidates["mts"].values, "seq": candidates["seq"].values,
                "line": candidates["line"].values, "feed": candidates["feed"].values,
                "arrival_ms": candidates["arrival_ms"].values,
            })
        ]
        if self.held.exists():
            frames.insert(0, pd.DataFrame([self.held.get()], columns=["mts", "seq", "line", "feed", "arrival_ms"]))
        pool = pd.concat(frames, ignore_index=True)
        if pool.empty:
            return
        # Candidates never decrease in candle time, so the last row of each
        # time is its final revision, and only the newest candle stays open.
        last = pool.drop_duplicates(subset=["mts"], keep="last")
        newest = last.iloc[-1]
        self.held.update((int(newest["mts"]), int(newest["seq"]), newest["line"], newest["feed"], int(newest["arrival_ms"])))
        done = last.iloc[:-1]
        if not done.empty:
            yield pd.DataFrame({
                "capture_id": capture_id, "mts": done["mts"].astype("int64").values,
                "seq": done["seq"].astype("int64").values, "line": done["line"].values,
                "feed": done["feed"].values, "arrival_ms": done["arrival_ms"].astype("int64").values,
            })

    def _indicators(self, capture_id, emitted: pd.DataFrame) -> Iterator[pd.DataFrame]:
        windows = CountWindows(self.presets, self.slide)
        if self.windows.exists():
            windows.load(self.windows.get())
        fired = []
        priced = emitted[emitted["price"].notna()]
        for arrival, mts, price, feed in zip(
            priced["arrival_ms"].tolist(), priced["mts"].tolist(), priced["price"].tolist(), priced["feed"].tolist()
        ):
            for label, stamp, value in windows.add(int(arrival), int(mts), float(price)):
                fired.append((capture_id, feed, label, stamp, value))
        self.windows.clear()
        state = windows.rows()
        if state:
            self.windows.put(state)
        if fired:
            yield pd.DataFrame(fired, columns=["capture_id", "feed", "indicator", "mts", "value"])


class SeriesWindows(StatefulProcessor):
    """Count-fired moving averages per (topic, partition), across micro-batches.

    Input rows: ``topic, partition, offset, ts_ms, mts, price``.  Records are
    taken in offset order; a redelivered offset at or below the last one
    seen is skipped.  State: the last offset and the open windows.
    """

    def __init__(self, presets: Sequence[tuple[str, int, int]], slide: int = 60_000):
        self.presets = list(presets)
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", SERIES_STATE_SCHEMA)
        self.windows = handle.getListState("windows", WINDOW_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        topic, partition = key
        batch = _gather(rows, "offset")
        if self.progress.exists():
            (last,) = self.progress.get()
            batch = batch[batch["offset"] > last]
        if batch.empty:
            return
        self.progress.update((int(batch["offset"].iloc[-1]),))
        windows = CountWindows(self.presets, self.slide)
        if self.windows.exists():
            windows.load(self.windows.get())
        fired = []
        for clock, mts, price in zip(batch["ts_ms"].tolist(), batch["mts"].tolist(), batch["price"].tolist()):
            if price is None or (isinstance(price, float) and np.isnan(price)):
                continue
            for label, stamp, value in windows.add(int(clock), int(mts), float(price)):
                fired.append((topic, partition, label, stamp, value))
        self.windows.clear()
        state = windows.rows()
        if state:
            self.windows.put(state)
        if fired:
            yield pd.DataFrame(fired, columns=["topic", "partition", "indicator", "mts", "value"])


class FeedNumbers(StatefulProcessor):
    """Number the frames of each feed from 1 in (arrival, capture, frame) order.

    Input rows: ``feed, capture_id, seq, arrival_ms``.  State: the last number
    given, and per capture the last frame numbered, by which copies are
    recognised whenever they come.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.given = handle.getValueState("given", "n long")
        self.captures = handle.getMapState("captures", "capture_id long", "last_seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).drop_duplicates(subset=["capture_id", "seq"])
        last = {}
        for capture in batch["capture_id"].unique().tolist():
            last[capture] = self.captures.getValue((capture,))[0] if self.captures.containsKey((capture,)) else _NONE
        batch = batch[batch["seq"] > batch["capture_id"].map(last)].sort_values(["arrival_ms", "capture_id", "seq"])
        if batch.empty:
            return
        for capture, seq in batch.groupby("capture_id")["seq"].max().items():
            self.captures.updateValue((int(capture),), (int(seq),))
        start = self.given.get()[0] if self.given.exists() else 0
        self.given.update((start + len(batch),))
        numbers = np.arange(start + 1, start + len(batch) + 1)
        yield pd.DataFrame({"feed": key[0], "capture_id": batch["capture_id"].values, "seq": batch["seq"].values, "feed_seq": numbers})


class CaptureStart(StatefulProcessor):
    """Pass the frames that arrive within ``duration_ms`` of their capture's first frame.

    Input rows: the frame columns.  State: the start and the last frame number
    passed; nothing changes it once a capture has run its time.
    """

    def __init__(self, duration_ms: int):
        self.duration_ms = duration_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.capture = handle.getValueState("capture", "start long, last_seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, "seq")
        start, last = self.capture.get() if self.capture.exists() else (int(batch["arrival_ms"].min()), _NONE)
        batch = batch[(batch["seq"] > last) & (batch["arrival_ms"] < start + self.duration_ms)]
        if not batch.empty:
            self.capture.update((start, int(batch["seq"].iloc[-1])))
            yield batch[["capture_id", "feed", "seq", "arrival_ms", "frame"]]


class LateCandles(StatefulProcessor):
    """Candles that come when all sliding windows holding them have ended, by the progress of their own series.

    Input rows: ``topic, partition, offset, mts``.  State: the last offset and the
    largest candle time, the series' progress.
    """

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", "last_offset long, progress long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _gather(rows, "offset")
        known = self.series.exists()
        last, progress = self.series.get() if known else (_NONE, _NONE)
        batch = batch[batch["offset"] > last]
        if batch.empty:
            return
        mts = batch["mts"].to_numpy(dtype="int64")
        running = np.maximum.accumulate(np.concatenate([[progress], mts]))
        self.series.update((int(batch["offset"].iloc[-1]), int(running[-1])))
        before = running[:-1]
        # How far the series is past the start of the last window that holds the candle; Python numbers have no bounds.
        ahead = before.astype(object) - mts.astype(object) + (mts % self.slide).astype(object)
        late = np.asarray(ahead >= self.size, dtype=bool)
        if not known:
            late[0] = False
        if late.any():
            yield pd.DataFrame({"topic": key[0], "partition": key[1], "offset": batch["offset"].values[late], "mts": mts[late], "progress": before[late]})
