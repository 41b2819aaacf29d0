"""Drop records that a stream has seen before, with state that grows with gaps, not with records.

A topic numbers the records of each partition one after the other.  So what was seen of a
partition is a few ranges of offsets: a new record mostly extends the last range, and a late one
closes a gap.  A repeated record, however late, lies within a range.

One busy partition would keep one task busy, so its offsets are dealt to ``LANES`` lanes, a stripe
of ``STRIPE`` offsets at a time.  Within a lane offsets are renumbered without the other lanes'
stripes, which keeps its ranges whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STRIPE = 10_000
LANES = 64
_STATE = "starts array<long>, stops array<long>"


def merge_seen(starts: np.ndarray, stops: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``new`` offsets are not in the ranges yet, each once, and the ranges with them.

    Ranges are sorted and include ``starts`` but not ``stops``.
    """
    _, firsts = np.unique(new, return_index=True)
    within = np.searchsorted(starts, new[firsts], "right") - 1
    known = (within >= 0) & (new[firsts] < stops[np.maximum(within, 0)]) if len(starts) else np.zeros(len(firsts), bool)
    firsts = firsts[~known]
    fresh = np.zeros(len(new), bool)
    fresh[firsts] = True
    all_starts = np.concatenate([starts, new[firsts]])
    order = np.argsort(all_starts, kind="stable")
    all_starts, all_stops = all_starts[order], np.concatenate([stops, new[firsts] + 1])[order]
    begins = np.ones(len(order), bool)
    begins[1:] = all_starts[1:] > all_stops[:-1]
    ends = np.append(begins[1:], True) if len(order) else begins
    return fresh, all_starts[begins], all_stops[ends]


def first_sightings(records: DataFrame) -> DataFrame:
    """A stream's records, each once, told apart by ``msg_partition`` and ``msg_offset``."""
    columns = records.columns
    stripe = F.floor(F.col("msg_offset") / STRIPE)
    dealt = records.withColumns(
        {
            "_lane": F.pmod(stripe, F.lit(LANES)),
            "_place": F.floor(stripe / LANES) * STRIPE + F.pmod("msg_offset", F.lit(STRIPE)),
        }
    )

    def unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, stops = (np.array(v, np.int64) for v in (state.get if state.exists else ([], [])))
        for part in parts:
            fresh, starts, stops = merge_seen(starts, stops, part["_place"].to_numpy(np.int64))
            yield part.loc[fresh, columns]
        state.update((starts.tolist(), stops.tolist()))

    return dealt.groupBy("msg_partition", "_lane").applyInPandasWithState(
        unseen, records.schema, _STATE, "append", GroupStateTimeout.NoTimeout
    )
