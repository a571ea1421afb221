"""Count-fired sliding windows held as state between micro-batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Each open window as a state row: preset label, window start (ms), count, sum.
WINDOW_STATE_SCHEMA = "indicator string, start long, count long, total double"


class CountWindows:
    """The open windows of one series.

    ``presets`` are ``(label, periods, every)``; windows are
    ``[start, start + periods * slide)`` with ``start`` a multiple of
    ``slide``.  Adding a record counts it in every window that holds it and
    returns the firings ``(label, mts, mean)``.  A window is dropped once the
    clock reaches its end, which needs a clock that never decreases.
    """

    def __init__(self, presets: Sequence[tuple[str, int, int]], slide: int):
        self.presets = [(label, int(periods), int(every)) for label, periods, every in presets]
        self.periods = {label: periods for label, periods, _ in self.presets}
        self.slide = int(slide)
        self.open: dict[tuple[str, int], list] = {}

    def load(self, rows: Iterable[tuple]) -> None:
        self.open = {(r[0], int(r[1])): [int(r[2]), float(r[3])] for r in rows}

    def rows(self) -> list[tuple]:
        return [(label, start, c, s) for (label, start), (c, s) in sorted(self.open.items())]

    def add(self, clock: int, mts: int, price: float) -> list[tuple[str, int, float]]:
        self.expire(clock)
        fired = []
        first = (clock // self.slide) * self.slide
        for label, periods, every in self.presets:
            for k in range(periods):
                key = (label, first - k * self.slide)
                cell = self.open.get(key)
                if cell is None:
                    cell = self.open[key] = [0, 0.0]
                cell[0] += 1
                cell[1] += price
                if cell[0] % every == 0:
                    fired.append((label, mts, cell[1] / cell[0]))
        return fired

    def expire(self, clock: int) -> None:
        gone = [key for key in self.open if key[1] + self.periods[key[0]] * self.slide <= clock]
        for key in gone:
            del self.open[key]
