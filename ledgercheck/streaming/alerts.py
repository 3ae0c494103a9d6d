"""Alerts on the message that gives an account too many reviews in its trailing day."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..session import ship_code_with_tasks

HOUR = 3_600_000_000
DAYS_HELD = 5
_REVIEW = np.dtype([("received", "<i8"), ("at", "<i8"), ("amount", "<f8")])


def trailing_review_alerts(verdicts: DataFrame, hours: int = 24, more_than: int = 3) -> DataFrame:
    """One row per REVIEW message with more than ``more_than`` reviews in its trailing ``hours``.

    ``verdicts`` is a stream as ``online.verdict_stream`` makes it, in order of
    arrival. A message's set holds itself and the reviews of its account that
    arrived before it, at most ``DAYS_HELD`` days earlier, with a timestamp in the
    ``hours`` up to its own. Later messages change no alert.

    Only reviews are kept: 24 bytes each, by account, dropped after ``DAYS_HELD``
    days. Instants travel as microseconds, for pandas has none after the year 2262.
    """
    ship_code_with_tasks()

    def count(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        held = np.frombuffer(state.get[0], _REVIEW) if state.exists else np.empty(0, _REVIEW)
        new = pd.concat(list(frames)).sort_values(["received", "msg_id"])
        reviews = np.concatenate([held, np.rec.fromarrays([new["received"], new["at"], new["amount"]], _REVIEW)])
        received, at = reviews["received"].tolist(), reviews["at"].tolist()
        by_time = sorted((t, k) for k, t in enumerate(at[: len(held)]))
        oldest, alerts = 0, []
        for k, msg_id in enumerate(new["msg_id"].tolist(), len(held)):
            insort(by_time, (at[k], k))
            while received[oldest] < received[k] - DAYS_HELD * 24 * HOUR:
                del by_time[bisect_left(by_time, (at[oldest], oldest))]
                oldest += 1
            low, high = bisect_left(by_time, (at[k] - hours * HOUR, -1)), bisect_right(by_time, (at[k], k))
            if high - low > more_than:
                amounts = reviews["amount"][[n for _, n in by_time[low:high]]]
                alerts.append((msg_id, key[0], high - low, by_time[low][0], at[k], float(amounts.sum())))
        state.update((reviews[oldest:].tobytes(),))
        state.setTimeoutTimestamp(max(received[-1] // 1000 + DAYS_HELD * 24 * HOUR // 1000, state.getCurrentWatermarkMs()) + 1)
        if alerts:
            yield pd.DataFrame(alerts, columns=["msg_id", "account_id", "review_tx_24h", "first_review", "last_review", "total_amount_usd"])

    # The count shows in the query's progress. It also keeps the filter from being pushed into the
    # rules, whose whole expressions would then be repeated for every use.
    counted = verdicts.observe("verdicts", F.count(F.lit(1)).alias("messages"))
    reviews = counted.where("validation_status = 'REVIEW'").withWatermark("received_at", "1 hour").select(
        "msg_id", "account_id", "received_at", F.unix_micros("received_at").alias("received"), F.unix_micros("event_ts").alias("at"), "amount"
    )
    alerts = reviews.groupBy("account_id").applyInPandasWithState(
        count, "msg_id long, account_id string, review_tx_24h long, first_review long, last_review long, total_amount_usd double",
        "reviews binary", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.withColumns({c: F.timestamp_micros(c) for c in ("first_review", "last_review")})
