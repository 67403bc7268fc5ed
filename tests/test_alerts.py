"""Alerts on stuck cards, streamed in batches of different sizes, with restarts."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from cardspark.streaming import alerts, jobs
from cardspark.streaming.sources import table_stream

CARD = "survey_cardid string, versionnumber long, modifiedon timestamp, load_date_time timestamp, survey_autostatus int"
DELETION = "cardidlookup string, deletedon timestamp, load_date_time timestamp"
LABELS = [("card", "survey_autostatus", 1, 1033, "Open"), ("card", "survey_autostatus", 2, 1033, "Complete data")]


def t(day: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def stuck(cards: list, deletions: list) -> set:
    """Alerts by looking at every card after every load."""
    moments = sorted({c[3] for c in cards} | {d[2] for d in deletions})
    found = set()
    for card in {c[0] for c in cards}:
        spells = []
        for now in moments:
            loaded = [c for c in cards if c[0] == card and c[3] <= now]
            newest = max(loaded, key=lambda c: (c[1], c[3]), default=None)
            gone = newest and any(d[0] == card and d[1] >= newest[2] and d[2] <= now for d in deletions)
            status = None if not newest or gone or newest[4] == 2 else ({1: "Open", None: None, 3: "3"}[newest[4]],)
            if not spells or spells[-1][1] != status:
                spells.append((now, status))
        for (since, status), (until, _) in zip(spells, [*spells[1:], (dt.datetime.max, None)]):
            due = since + dt.timedelta(days=60)
            if status and due < until and due <= moments[-1]:
                found.add((card, status[0], since, due))
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_each_alert_comes_once_whatever_the_batches(spark, scratch, batches):
    # Made-up loads of 12 cards over 200 days; load times are whole half days, so some meet an alert exactly.
    rng = random.Random(11)
    cards = [
        (f"c{rng.randrange(12)}", rng.randrange(4), t(load / 2 - rng.choice([0, 1, 30])), t(load / 2), rng.choice([1, 1, 1, None, 2, 3]))
        for load in sorted(rng.sample(range(400), 45))
    ]
    deletions = [(f"c{rng.randrange(14)}", t(load / 2 - rng.choice([0, 5])), t(load / 2)) for load in sorted(rng.sample(range(300), 9))]
    labels = spark.createDataFrame(LABELS, "entity string, attribute string, code int, lang int, label string")
    for i in range(batches):
        for name, rows, schema in (("cards", cards, CARD), ("deletions", deletions, DELETION)):
            part = rows[i * len(rows) // batches:(i + 1) * len(rows) // batches]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        # The query stops after each pair of files and goes on from its checkpoint.
        clock = alerts.open_clock(spark, f"{scratch}/clock")
        feeds = (table_stream(spark, f"{scratch}/{name}") for name in ("cards", "deletions"))
        jobs.run_rows(alerts.stuck_cards(*feeds, labels, clock), f"{scratch}/out")
    last = max(cards[-1][3], deletions[-1][2])
    alerts.set_clock(spark, f"{scratch}/clock", last)
    feeds = (table_stream(spark, f"{scratch}/{name}") for name in ("cards", "deletions"))
    jobs.run_rows(alerts.stuck_cards(*feeds, labels, alerts.open_clock(spark, f"{scratch}/clock")), f"{scratch}/out")
    got = [tuple(r) for r in jobs.read_rows(spark, f"{scratch}/out").collect()]
    want = stuck(cards, deletions)
    assert len(want) > 5 and len(got) == len(want) and set(got) == want


def test_one_call_handles_many_cards():
    class State:
        exists, timeout = False, None
        getCurrentWatermarkMs = staticmethod(lambda: int(t(70).replace(tzinfo=dt.timezone.utc).timestamp() * 1000))

        def update(self, values):
            self.exists, self.get = True, values

        def setTimeoutTimestamp(self, at):
            self.timeout = at

    def micros(day):
        return int(t(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    # Made-up loads: the first card is stuck since day 0, the second will be on day 80.
    rows = [("a", micros(0), 1, micros(0), "Open"), ("b", micros(20), 1, micros(20), None), ("c", micros(1), 1, micros(1), "Complete data")]
    frame = pd.DataFrame(rows, columns=["card", "load", "version", "changed", "status"])
    state = State()
    found = [tuple(r) for f in alerts._alerts((3,), iter([frame]), state) for r in f.itertuples(index=False)]
    assert found == [("a", "Open", micros(0), micros(60))]
    assert state.timeout == micros(80) // 1000 and [card[0] for card in state.get[0]] == ["a", "b", "c"]
