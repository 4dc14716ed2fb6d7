"""The keyed state's use of its store."""

from types import SimpleNamespace

import pandas as pd

from rollstats.streaming.keyed import KeyedWindowProcessor


class Store:
    """List state and timers of one part, counting the visits."""

    def __init__(self):
        self.rows, self.timers, self.visits = [], [], 0

    def getListState(self, name, schema):
        return self

    def get(self):
        self.visits += 1
        return iter(self.rows)

    def put(self, rows):
        self.visits += 1
        self.rows = rows

    def clear(self):
        self.visits += 1
        self.rows = []

    def listTimers(self):
        return iter(list(self.timers))

    def deleteTimer(self, time):
        self.timers.remove(time)

    def registerTimer(self, time):
        self.timers.append(time)


def test_many_users_share_one_visit_to_the_store():
    store = Store()
    processor = KeyedWindowProcessor(1000)
    processor.init(store)
    at = lambda ms: SimpleNamespace(getCurrentWatermarkInMs=lambda: ms)
    for second in range(2):
        rows = pd.DataFrame([(100 * second + i, f"user{i}", 1.0 + i, 600 * second, 600 * second) for i in range(50)],
                            columns=["seq", "user_id", "amount", "ts_ms", "arrival_ms"])
        out = pd.concat(processor.handleInputRows((0,), iter([rows]), at(0))).sort_values("seq")
        assert list(out["window_sum"]) == [(1.0 + i) * (second + 1) for i in range(50)]
    assert store.visits == 4
    assert store.timers == [999]
    assert all(frame.empty for frame in processor.handleExpiredTimer((0,), at(1599), None))
    assert store.rows == [] and store.timers == []
