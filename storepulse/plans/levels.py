"""Lasting changes of a store's daily uptime."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks carry this module's functions with them, so executors need no copy installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_breaks(up: np.ndarray, down: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series of days so that each run has a steady uptime share.

    A run costs twice its negative log-likelihood and a break ``penalty`` times the log
    of all hours.  The cheapest division is found from the end of the series backwards;
    among equals fewer breaks win, then earlier ones.
    """
    n, price = len(up), penalty * np.log(up.sum() + down.sum())
    ups, downs = np.concatenate([[0], np.cumsum(up)]), np.concatenate([[0], np.cumsum(down)])
    cost, breaks, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        u, d = ups[i + 1 :] - ups[i], downs[i + 1 :] - downs[i]
        all_ = u + d
        run = -2 * (u * np.log(np.where(u > 0, u, all_) / all_) + d * np.log(np.where(d > 0, d, all_) / all_))
        more = np.append(np.ones(n - 1 - i, int), 0)
        total, count = run + cost[i + 1 :] + more * price, breaks[i + 1 :] + more
        near = np.flatnonzero(total <= total.min() + 1e-6)
        best = near[np.argmin(count[near])]
        cost[i], breaks[i], cut[i] = total[best], count[best], i + 1 + best
    found, at = [], cut[0] if n else n
    while at < n:
        found.append(int(at))
        at = cut[at]
    return found


def uptime_level_changes(history: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Dates on which a store's daily uptime moved to a new lasting level, with the shares around them.

    ``history`` is the daily uptime history.  A store has one row per date at most, so its
    series stays small, and each is searched in one piece.
    """
    days = history.where(F.col("uptime_hours") + F.col("downtime_hours") > 0)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date_utc")
        up, down = rows["uptime_hours"].to_numpy(), rows["downtime_hours"].to_numpy()
        cuts = level_breaks(up, down, penalty)
        runs = [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(up)], strict=True)]
        shares = [float(up[r].sum() / (up[r].sum() + down[r].sum())) for r in runs]
        return pd.DataFrame({
            "store_id": rows["store_id"].iloc[: len(cuts)].to_numpy(),
            "changed_on": rows["date_utc"].iloc[cuts].to_numpy(),
            "share_before": shares[:-1],
            "share_after": shares[1:],
        })

    columns = days.select("store_id", "date_utc", "uptime_hours", "downtime_hours")
    return columns.groupBy("store_id").applyInPandas(search, "store_id long, changed_on date, share_before double, share_after double")
