"""Leg estimates and aircraft rotations per airline day.

Assignment is sequential: each leg's aircraft depends on every earlier choice
of the same airline day, so no window function can express it. Spark shuffles
the legs by (airline, date) and one vectorised pandas kernel per group walks
the legs in departure order. A group is one airline's day, so its size is
bounded by that airline's daily schedule, not by the size of the table.
"""

from __future__ import annotations

import bisect
import heapq
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import (
    clamp_delay,
    estimated_duty_minutes,
    estimated_flight_minutes,
    hhmm_to_minutes,
    occupied_minutes,
    overnight_arrival,
    resource_id,
)
from contrail.operators.ordering import number_rows
from contrail.settings import ROTATION_RULES, RotationRules

# The grouped-map kernel ships to executors by value, so workers need numpy and
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_KEYS = ("AIRLINE_CODE", "FL_DATE")
# Leg order inside an airline day: departure first, then every other leg column.
ASSIGNMENT_ORDER = (
    "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "FL_NUMBER", "ORIGIN_AIRPORT_CODE",
    "DEST_AIRPORT_CODE", "TOTAL_DELAY", "DISTANCE",
)
FIRST_FIT = "first_fit"
BEST_FIT = "best_fit"
POLICY_LOAD = {FIRST_FIT: "ESTIMATED_DUTY_TIME_MIN", BEST_FIT: "AIRCRAFT_OCCUPIED_MIN"}


def leg_duty_estimates(legs: DataFrame, rules: RotationRules = ROTATION_RULES) -> DataFrame:
    """Schedule minutes with overnight arrivals, flight and duty estimates, occupancy.

    ``legs`` is flights with their TOTAL_DELAY (``flights_with_delays``). Other
    columns of ``legs`` are kept after the estimates.
    """
    dep_min = hhmm_to_minutes(F.col("CRS_DEP_TIME")).cast("int")
    arr_raw = hhmm_to_minutes(F.col("CRS_ARR_TIME"))
    with_minutes = legs.withColumns(
        {"CRS_DEP_MINUTES": dep_min, "_arr_raw": arr_raw.cast("double")}
    ).withColumn("CRS_ARR_MINUTES", overnight_arrival(F.col("CRS_DEP_MINUTES"), F.col("_arr_raw")))
    flight_min = estimated_flight_minutes(F.col("DISTANCE"), rules.cruise_mph)
    positive = clamp_delay(F.col("TOTAL_DELAY"), rules.max_counted_delay)
    out = with_minutes.withColumns(
        {
            "ESTIMATED_FLIGHT_TIME_MIN": flight_min,
            "POSITIVE_DELAY": positive,
        }
    ).withColumns(
        {
            "ESTIMATED_DUTY_TIME_MIN": estimated_duty_minutes(
                F.col("ESTIMATED_FLIGHT_TIME_MIN"), F.col("POSITIVE_DELAY"), rules
            ),
            "AIRCRAFT_OCCUPIED_MIN": occupied_minutes(
                F.col("CRS_DEP_MINUTES"), F.col("CRS_ARR_MINUTES"), rules.turnaround_minutes
            ),
        }
    )
    return out.drop("_arr_raw")


LEG_ESTIMATE_COLUMNS = (
    "flight_id", "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE",
    "DEST_AIRPORT_CODE", "DISTANCE", "TOTAL_DELAY", "CRS_DEP_MINUTES", "CRS_ARR_MINUTES",
    "ESTIMATED_FLIGHT_TIME_MIN", "POSITIVE_DELAY", "ESTIMATED_DUTY_TIME_MIN", "AIRCRAFT_OCCUPIED_MIN",
)


def flight_sequence(flights: DataFrame) -> DataFrame:
    """Number each airline day's flights by scheduled departure (NULLs first).

    Ties are broken by arrival, flight number and airports, then by the
    flight key (rows still tied are alike in every output column). Numbering
    uses ``ordering.number_rows``, so a very large airline day is split
    across tasks instead of landing in one window partition.
    """
    order = [
        F.col("CRS_DEP_TIME").asc_nulls_first(), F.col("CRS_ARR_TIME").asc_nulls_first(),
        F.col("FL_NUMBER").asc_nulls_first(), F.col("ORIGIN_AIRPORT_CODE").asc_nulls_first(),
        F.col("DEST_AIRPORT_CODE").asc_nulls_first(), F.col("flight_id").asc(),
    ]
    cols = ["FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE",
            "CRS_DEP_TIME", "CRS_ARR_TIME"]
    numbered = number_rows(flights.select("flight_id", *cols), order, GROUP_KEYS, "_seq", start=1)
    return numbered.select(*cols, F.col("_seq").cast("int").alias("FLIGHT_SEQUENCE"))


def assign_fixed_blocks(sequenced: DataFrame, legs_per_aircraft: int = ROTATION_RULES.fixed_block_legs) -> DataFrame:
    """Every ``legs_per_aircraft`` consecutive flights of an airline day share an aircraft."""
    n = F.floor((F.col("FLIGHT_SEQUENCE") - 1) / F.lit(legs_per_aircraft)) + 1
    return sequenced.withColumn("AIRCRAFT_ID", resource_id(F.col("AIRLINE_CODE"), n, "AC"))


class Fleet:
    """Aircraft of one airline day during greedy assignment.

    Legs arrive in non-decreasing departure order, so an aircraft that is
    free by one departure stays free until it is chosen. Busy aircraft wait in
    a heap keyed by the minute they become free; free ones sit in a structure
    that answers the policy's question in logarithmic time: a min-tree over
    creation order for first fit (leftmost aircraft with room), a sorted list
    of (load, -number) for best fit (fullest aircraft with room, oldest on
    ties). Memory is proportional to the fleet, not to the legs.

    NaN stands for NULL: a leg with a NULL departure or load opens a new
    aircraft, and an aircraft with a NULL load or free time never becomes
    free again.
    """

    def __init__(self, policy: str, cap: float, turnaround: float):
        self.best = policy == BEST_FIT
        self.cap = cap
        self.turnaround = turnaround
        self.load: list[float] = []
        self.legs: list[int] = []
        self.busy: list[tuple[float, int]] = []
        self.size = 1
        self.tree = [math.inf, math.inf]
        self.free_sorted: list[tuple[float, int]] = []

    # -- free structures
    def _tree_set(self, i: int, value: float) -> None:
        if i >= self.size:
            size = self.size
            while size <= i:
                size *= 2
            leaves = self.tree[self.size:] + [math.inf] * (size - self.size)
            self.tree = [math.inf] * size + leaves
            self.size = size
            for k in range(size - 1, 0, -1):
                self.tree[k] = min(self.tree[2 * k], self.tree[2 * k + 1])
        k = i + self.size
        self.tree[k] = value
        k //= 2
        while k:
            self.tree[k] = min(self.tree[2 * k], self.tree[2 * k + 1])
            k //= 2

    def _tree_first(self, start: int, limit: float) -> int:
        """Leftmost free aircraft at or after ``start`` whose load is at most ``limit``; -1 if none."""
        if start >= self.size:
            return -1
        tree, size = self.tree, self.size
        # Climb from the leaf at ``start`` to the first subtree to its right holding a candidate.
        k = start + size
        if tree[k] <= limit:
            return start
        while True:
            while k & 1:
                k //= 2
                if k == 0:
                    return -1
            k += 1
            if tree[k] <= limit:
                break
        while k < size:
            k = 2 * k if tree[2 * k] <= limit else 2 * k + 1
        return k - size

    def _free(self, i: int) -> None:
        if self.best:
            bisect.insort(self.free_sorted, (self.load[i], -i))
        else:
            self._tree_set(i, self.load[i])

    def _take(self, i: int) -> None:
        if self.best:
            key = (self.load[i], -i)
            j = bisect.bisect_left(self.free_sorted, key)
            del self.free_sorted[j]
        else:
            self._tree_set(i, math.inf)

    def _choose(self, load: float) -> int:
        room = self.cap - load
        slack = 1e-9 * max(1.0, abs(self.cap))
        if self.best:
            j = bisect.bisect_right(self.free_sorted, (room + slack, math.inf)) - 1
            while j >= 0:
                cand_load, neg = self.free_sorted[j]
                if cand_load + load <= self.cap:
                    return -neg
                j -= 1
            return -1
        start = 0
        while True:
            i = self._tree_first(start, room + slack)
            if i < 0 or self.load[i] + load <= self.cap:
                return i
            start = i + 1

    # -- assignment
    def assign(self, dep: float, arr: float, load: float) -> tuple[int, int, float]:
        chosen = -1
        if not (math.isnan(dep) or math.isnan(load)):
            while self.busy and self.busy[0][0] <= dep:
                _, i = heapq.heappop(self.busy)
                self._free(i)
            chosen = self._choose(load)
        if chosen < 0:
            chosen = len(self.load)
            self.load.append(0.0)
            self.legs.append(0)
        else:
            self._take(chosen)
        self.load[chosen] += load
        self.legs[chosen] += 1
        free_at = arr + self.turnaround
        if not (math.isnan(free_at) or math.isnan(self.load[chosen])):
            heapq.heappush(self.busy, (free_at, chosen))
        return chosen + 1, self.legs[chosen], self.load[chosen]


def _assignment_kernel(dep: np.ndarray, arr: np.ndarray, load: np.ndarray, starts: np.ndarray, policy: str,
                       cap: float, turnaround: float, fleet: "Fleet | None" = None
                       ) -> tuple[np.ndarray, np.ndarray, np.ndarray, "Fleet"]:
    """Assign legs sorted by group, then in assignment order.

    ``starts`` marks the first leg of each airline day, where a new fleet
    begins; ``fleet`` continues a group cut by a batch boundary. Returns
    aircraft number (from 1 within the group), leg number on that aircraft,
    the aircraft's running load after the leg, and the fleet of the last group.
    """
    n = len(dep)
    aircraft = np.zeros(n, dtype=np.int64)
    leg_no = np.zeros(n, dtype=np.int64)
    running = np.zeros(n, dtype=float)
    dep_l, arr_l, load_l, starts_l = dep.tolist(), arr.tolist(), load.tolist(), starts.tolist()
    for i in range(n):
        if starts_l[i] or fleet is None:
            fleet = Fleet(policy, cap, turnaround)
        aircraft[i], leg_no[i], running[i] = fleet.assign(dep_l[i], arr_l[i], load_l[i])
    return aircraft, leg_no, running, fleet


def _same(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Element-wise equality with NULL equal to NULL."""
    both_null = a.isna().to_numpy() & b.isna().to_numpy()
    with np.errstate(invalid="ignore"):
        eq = (a.to_numpy(dtype=object) == b.to_numpy(dtype=object))
    return np.asarray(eq, dtype=bool) | both_null


def _group_starts(pdf: pd.DataFrame) -> np.ndarray:
    """True where a row starts a new (airline, date) group in a group-sorted frame."""
    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    if n > 1:
        same = np.ones(n - 1, dtype=bool)
        for k in GROUP_KEYS:
            col = pdf[k]
            same &= _same(col.iloc[1:].reset_index(drop=True), col.iloc[:-1].reset_index(drop=True))
        starts[1:] = ~same
    return starts


def _numeric(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return pd.to_numeric(pdf[col], errors="coerce").to_numpy(dtype=float, na_value=np.nan)


def _assign_sorted(pdf: pd.DataFrame, policy: str, cap: float, turnaround: float,
                   fleet: "Fleet | None" = None, continues: bool = False) -> tuple[pd.DataFrame, "Fleet"]:
    starts = _group_starts(pdf)
    if continues and len(starts):
        starts[0] = False
    aircraft, leg_no, running, fleet = _assignment_kernel(
        _numeric(pdf, "CRS_DEP_MINUTES"), _numeric(pdf, "CRS_ARR_MINUTES"), _numeric(pdf, POLICY_LOAD[policy]),
        starts, policy, cap, turnaround, fleet,
    )
    out = pdf.copy()
    out["AIRCRAFT_NO"] = aircraft.astype("int32")
    out["FLIGHT_LEG_NUMBER"] = leg_no.astype("int32")
    out["AIRCRAFT_UTILIZATION_MIN"] = running
    return out, fleet


def _continues(prev_tail: pd.DataFrame | None, pdf: pd.DataFrame) -> bool:
    """Whether the first row of ``pdf`` belongs to the same group as the last row seen."""
    if prev_tail is None or len(pdf) == 0:
        return False
    both = pd.concat([prev_tail, pdf.iloc[:1][list(GROUP_KEYS)]], ignore_index=True)
    return not bool(_group_starts(both)[1])


def _stream_assign(batches, policy: str, cap: float, turnaround: float):
    """Assign every batch of a group-sorted partition as it comes.

    A group cut by a batch boundary continues with its fleet, so memory holds
    one batch and one fleet, however many legs a group has.
    """
    fleet, tail = None, None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        cont = _continues(tail, pdf)
        out, fleet = _assign_sorted(pdf, policy, cap, turnaround, fleet if cont else None, cont)
        tail = pdf.iloc[-1:][list(GROUP_KEYS)].reset_index(drop=True)
        yield out


def _grouped_in_order(legs: DataFrame) -> DataFrame:
    """Legs hash-partitioned by airline day and sorted by group, then assignment order.

    Each partition holds whole airline days, contiguous and in leg order, so
    one Python call per partition walks all of its groups: no per-group
    Python overhead and no per-group pandas sort.
    """
    order = [F.col(k).asc_nulls_last() for k in GROUP_KEYS] + [F.col(c).asc_nulls_last() for c in ASSIGNMENT_ORDER]
    if "flight_id" in legs.columns:
        # Legs tied in every ordering column are interchangeable; the key makes the
        # order total, so a recomputed partition reproduces the same assignment.
        order.append(F.col("flight_id").asc())
    return legs.repartition(*GROUP_KEYS).sortWithinPartitions(*order)


def assign_aircraft(legs: DataFrame, policy: str = BEST_FIT, rules: RotationRules = ROTATION_RULES,
                    keep: tuple[str, ...] | None = None) -> DataFrame:
    """Assign each airline day's legs to aircraft and crews, greedily.

    ``first_fit`` loads aircraft with ESTIMATED_DUTY_TIME_MIN and takes the
    feasible aircraft created first; ``best_fit`` loads them with
    AIRCRAFT_OCCUPIED_MIN and takes the feasible aircraft with the largest load
    so far, ties to the one created first. Feasible means the load stays within
    the cap and the aircraft is free (arrival plus turnaround) by departure.
    Legs are taken in ascending departure minute, ties by arrival, flight
    number, origin, destination, delay and distance, NULLs last.

    Every column of ``legs`` is kept, or only those in ``keep``, which must name
    the airline and date: Spark cannot prune columns through the Python step,
    and those that only order the legs need not pass it.
    """
    if policy not in POLICY_LOAD:
        raise ValueError(f"unknown policy {policy!r}")
    cap, turnaround = float(rules.cap_minutes), float(rules.turnaround_minutes)
    kept = legs.columns if keep is None else list(keep)
    passed = list(dict.fromkeys([*kept, "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", POLICY_LOAD[policy]]))
    out_schema = T.StructType(
        [legs.schema[c] for c in kept]
        + [
            T.StructField("AIRCRAFT_NO", T.IntegerType(), True),
            T.StructField("FLIGHT_LEG_NUMBER", T.IntegerType(), True),
            T.StructField("AIRCRAFT_UTILIZATION_MIN", T.DoubleType(), True),
        ]
    )

    def run(batches):
        for out in _stream_assign(batches, policy, cap, turnaround):
            yield out[names]

    names = out_schema.names
    assigned = _grouped_in_order(legs).select(*passed).mapInPandas(run, out_schema)
    return assigned.withColumns(
        {
            "AIRCRAFT_ID": resource_id(F.col("AIRLINE_CODE"), F.col("AIRCRAFT_NO"), "AC"),
            "CREW_ID": resource_id(F.col("AIRLINE_CODE"), F.col("AIRCRAFT_NO"), "CR"),
        }
    )


def _count_fleets(batches, cap: float, turnaround: float, block: int):
    """One row per airline day of a group-sorted partition: flights, and aircraft under each policy.

    A day cut by a batch boundary continues with its two fleets, so memory holds
    one batch and these fleets, however many legs the day has.
    """
    columns = [*GROUP_KEYS, "flights", "fixed_block_aircraft", "first_fit_aircraft", "best_fit_aircraft"]
    tail, day, flights, fleets = None, None, 0, {}

    def row() -> tuple:
        # Legs without an airline code have no aircraft ids to count.
        known = not pd.isna(day[GROUP_KEYS.index("AIRLINE_CODE")])
        return (*day, flights, *(n * known for n in (-(-flights // block), *(len(fleets[p].load) for p in (FIRST_FIT, BEST_FIT)))))

    for pdf in batches:
        if len(pdf) == 0:
            continue
        starts = _group_starts(pdf)
        starts[0] = not _continues(tail, pdf)
        dep, arr = _numeric(pdf, "CRS_DEP_MINUTES"), _numeric(pdf, "CRS_ARR_MINUTES")
        loads = {policy: _numeric(pdf, POLICY_LOAD[policy]) for policy in (FIRST_FIT, BEST_FIT)}
        bounds, done, same = [0, *(np.flatnonzero(starts[1:]) + 1).tolist(), len(pdf)], [], np.zeros(len(pdf), dtype=bool)
        for i, j in zip(bounds, bounds[1:]):
            if starts[i]:
                if day is not None:
                    done.append(row())
                day, flights, fleets = tuple(pdf[k].iloc[i] for k in GROUP_KEYS), 0, {}
            flights += j - i
            for policy, load in loads.items():
                fleets[policy] = _assignment_kernel(
                    dep[i:j], arr[i:j], load[i:j], same[i:j], policy, cap, turnaround, fleets.get(policy))[-1]
        tail = pdf.iloc[-1:][list(GROUP_KEYS)].reset_index(drop=True)
        if done:
            yield pd.DataFrame(done, columns=columns)
    if day is not None:
        yield pd.DataFrame([row()], columns=columns)


def fleet_sizes(legs: DataFrame, rules: RotationRules = ROTATION_RULES) -> DataFrame:
    """Aircraft needed per airline day under fixed blocks, first fit and best fit.

    Both greedy policies run in the same pass over each partition, so the legs
    are shuffled once and each airline day returns a single summary row.
    """
    cap, turnaround = float(rules.cap_minutes), float(rules.turnaround_minutes)
    block = rules.fixed_block_legs
    cols = ["AIRLINE_CODE", "FL_DATE", *ASSIGNMENT_ORDER, "ESTIMATED_DUTY_TIME_MIN", "AIRCRAFT_OCCUPIED_MIN"]
    narrow = legs.select(*dict.fromkeys(cols))
    out_schema = T.StructType(
        [
            legs.schema["FL_DATE"],
            legs.schema["AIRLINE_CODE"],
            T.StructField("flights", T.LongType(), False),
            T.StructField("fixed_block_aircraft", T.LongType(), False),
            T.StructField("first_fit_aircraft", T.LongType(), False),
            T.StructField("best_fit_aircraft", T.LongType(), False),
        ]
    )

    def run(batches):
        yield from _count_fleets(batches, cap, turnaround, block)

    return _grouped_in_order(narrow).mapInPandas(run, out_schema)
