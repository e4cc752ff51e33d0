"""Shared derivations for jobs over one input folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import crew, rotations, silver
from contrail.operators.ordering import spread
from contrail.session import Warehouse, checkpoint_dir
from contrail.sources.catalog import store_once
from contrail.sources.files import (
    files_version,
    read_landing,
    read_messages,
    read_producer_sends,
    read_yearly,
    table_path,
)

ASSIGNMENT_COLUMNS = (
    "flight_id", "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE",
    "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "ESTIMATED_DUTY_TIME_MIN", "AIRCRAFT_OCCUPIED_MIN",
    "TOTAL_DELAY", "DISTANCE", "ARR_DELAY",
)


class Inputs:
    """Lazily built frames over the tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, landing: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse.for_dataset(spark, data_dir)
        if landing is not None:
            # A narrowed scan (for example filtered at the source) replaces the landed table.
            self.__dict__.update(landing=landing, base=silver.silver_base(landing))

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def landing(self) -> DataFrame:
        return read_landing(self.spark, self.path("flight_landing"))

    @cached_property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("flight_messages"))

    @cached_property
    def sends(self) -> DataFrame:
        return read_producer_sends(self.spark, self.path("producer_sends"))

    @cached_property
    def yearly(self) -> DataFrame:
        return read_yearly(self.spark, self.path("yearly_flights"))

    @cached_property
    def base(self) -> DataFrame:
        """Distinct landed rows with their keys, stored once for each state of the landed files.

        Reports then read only the columns they need and agree on the keys.
        """
        version = files_version(self.spark, self.path("flight_landing"))
        return store_once(silver.silver_base(self.landing, self.landing.count()), self.warehouse.path("silver_base", version))

    @cached_property
    def flights(self) -> DataFrame:
        return silver.silver_flights(self.base)

    @cached_property
    def delays(self) -> DataFrame:
        return silver.silver_delays(self.base)

    @cached_property
    def flights_with_delays(self) -> DataFrame:
        return silver.flights_with_delays_from_base(self.base)

    @cached_property
    def legs(self) -> DataFrame:
        return rotations.leg_duty_estimates(self.flights_with_delays)

    def assigned(self, policy: str, keep: tuple[str, ...] | None = None) -> DataFrame:
        narrow = self.legs.select(*ASSIGNMENT_COLUMNS)
        return rotations.assign_aircraft(narrow, policy, keep=keep)

    def by_airline_day(self, assigned: DataFrame) -> DataFrame:
        """``assigned`` legs with whole airline days in tasks of bounded size, for steps that group or sort them."""
        return spread(assigned, self.base.count(), *rotations.GROUP_KEYS)

    @cached_property
    def best_fit(self) -> DataFrame:
        return self.assigned(rotations.BEST_FIT)

    @cached_property
    def crew_days(self) -> DataFrame:
        """Crew days, materialised once: the scores read them twice (maxima and rows)."""
        checkpoint_dir(self.spark)
        legs = self.assigned(rotations.BEST_FIT, ("FL_DATE", "AIRLINE_CODE", "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "TOTAL_DELAY", "DISTANCE"))
        return crew.crew_day_summary(self.by_airline_day(legs)).checkpoint(eager=True)

    @cached_property
    def crew_intelligence(self) -> DataFrame:
        return crew.crew_intelligence(self.crew_days)
