"""Alerts on cards that stay in one unfinished status, as loads stream in.

Card loads and deletions arrive as two feeds, each in the order of load time.
Either can run ahead of the other, so a moment counts as past only when both
feeds have reached it: that is Spark's watermark over the two.  Each card keeps
its loads that are still ahead of the watermark, its current version and status,
and the time since when it has had it.  Cards are dealt to ``GROUPS`` groups, since
Spark calls Python once for each group.  A timer wakes a group when the next load
or alert of one of its cards is due.

A feed that has nothing to load for a while holds the watermark back.  A row in
the clock table says that both feeds are complete up to a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardspark.operators.labels import decode_codes

COMPLETE = "Complete data"
STUCK_DAYS = 60
GROUPS = 2_000  # a running query's state depends on this number
DELAY = dt.timedelta(seconds=1)  # a feed may go on with loads of its latest time

_STUCK_MICROS = STUCK_DAYS * 86_400_000_000
_DELETION = -1  # stands for the version of a deletion
_LOAD = "load long, version long, changed long, status string"
_CARD = f"card string, ahead array<struct<{_LOAD}>>, version long, modified long, status string, deleted long, since long, alerted boolean"
_STATE = f"cards array<struct<{_CARD}>>"
_ALERT = "survey_cardid string, status string, stuck_since long, alert_at long"


class CardStatus:
    """What is known of one card up to a time.  Times are in microseconds."""

    def __init__(self, ahead=(), version=None, modified=None, status=None, deleted=None, since=None, alerted=False):
        self.ahead = [tuple(x) for x in ahead]
        self.version, self.modified, self.status, self.deleted = version, modified, status, deleted
        self.since, self.alerted = since, alerted  # since is null unless the card is on file and unfinished

    def values(self) -> tuple:
        return self.ahead, self.version, self.modified, self.status, self.deleted, self.since, self.alerted

    def alert_at(self) -> int | None:
        return None if self.since is None or self.alerted else self.since + _STUCK_MICROS

    def next_at(self) -> int | None:
        """When something happens next, as far as known."""
        return min([x[0] for x in self.ahead] + [x for x in [self.alert_at()] if x is not None], default=None)

    def _stuck_status(self) -> tuple:
        on_file = self.version is not None and (self.deleted is None or self.deleted < self.modified)
        return (self.status,) if on_file and self.status != COMPLETE else ()

    def advance(self, until: int) -> Iterator[tuple]:
        """Take in all loads up to a time and give the alerts that became due:
        status, since when, and when it was due."""
        due = sorted((x for x in self.ahead if x[0] <= until), key=lambda x: x[:2])
        self.ahead = [x for x in self.ahead if x[0] > until]
        while True:
            moment = due[0][0] if due else until + 1
            if (alert := self.alert_at()) is not None and alert < moment:
                self.alerted = True
                yield self.status, self.since, alert
            if not due:
                return
            before = self._stuck_status()
            while due and due[0][0] == moment:
                _, version, changed, status = due.pop(0)
                if version == _DELETION:
                    self.deleted = changed if self.deleted is None else max(changed, self.deleted)
                elif self.version is None or version >= self.version:
                    self.version, self.modified, self.status = version, changed, status
            if (now := self._stuck_status()) != before:
                self.since, self.alerted = moment if now else None, False


def _alerts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cards = {card: CardStatus(*values) for card, *values in (state.get[0] if state.exists else ())}
    for frame in frames:
        status = frame["status"].astype(object).where(frame["status"].notna(), None)
        for card, *load in zip(*(frame[c].tolist() for c in ("card", "load", "version", "changed")), status.tolist()):
            cards.setdefault(card, CardStatus()).ahead.append(tuple(load))
    if key[0] is None:  # the clock
        return
    past = state.getCurrentWatermarkMs()
    found = [(name, *alert) for name, card in cards.items() for alert in card.advance(past * 1000 + 999)]
    state.update(([(name, *card.values()) for name, card in cards.items()],))
    next_at = min((at for card in cards.values() if (at := card.next_at()) is not None), default=None)
    if next_at is not None:
        state.setTimeoutTimestamp(max(next_at // 1000, past + 1))
    if found:
        yield pd.DataFrame(found, columns=["survey_cardid", "status", "stuck_since", "alert_at"])


def stuck_cards(cards: DataFrame, deletions: DataFrame, option_labels: DataFrame, clock: DataFrame) -> DataFrame:
    """Streams of card loads, deletions and clock rows turned into one of alerts:
    survey_cardid, status, stuck_since and alert_at, ``STUCK_DAYS`` later."""

    def feed(rows: DataFrame, card: str, version: str, changed: str, status: str = "null") -> DataFrame:
        return rows.selectExpr(
            "load_date_time", f"cast({card} as string) as card", "unix_micros(load_date_time) as load",
            f"cast({version} as long) as version", f"unix_micros({changed}) as changed", f"cast({status} as string) as status",
            f"pmod(xxhash64({card}), if({card} is null, null, {GROUPS})) as cards",
        )

    labelled = decode_codes(cards, option_labels, {"survey_autostatus": "survey_autostatus"})
    loads = feed(labelled, "survey_cardid", "versionnumber", "modifiedon", "survey_autostatus")
    removals = feed(deletions, "cardidlookup", f"{_DELETION}", "deletedon")
    ticks = feed(clock, "null", f"{_DELETION}", "load_date_time")
    delay = f"{int(DELAY.total_seconds())} seconds"
    both = [x.union(ticks).withWatermark("load_date_time", delay) for x in (loads, removals)]
    alerts = both[0].union(both[1]).groupBy("cards").applyInPandasWithState(
        _alerts, _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return alerts.select("survey_cardid", "status", *[F.timestamp_micros(c).alias(c) for c in ("stuck_since", "alert_at")])


def open_clock(spark: SparkSession, path: str) -> DataFrame:
    """The stream of a clock table, which is made if it does not exist."""
    spark.createDataFrame([], "load_date_time timestamp").write.mode("append").parquet(path)
    return spark.readStream.schema("load_date_time timestamp").parquet(path)


def set_clock(spark: SparkSession, path: str, complete_until: dt.datetime) -> None:
    """Say that both feeds are complete up to a time, itself included."""
    row = [(complete_until + DELAY + dt.timedelta(milliseconds=2),)]
    spark.createDataFrame(row, "load_date_time timestamp").write.mode("append").parquet(path)
