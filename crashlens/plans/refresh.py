"""A stored person-level fact that follows amended crash records.

The feed reissues crashes with other injuries or damage long after their
persons were loaded. Building the fact anew for each delivery would join all
persons again for a few changed crashes, and appending would count persons
twice. ``FactStore`` finds the vehicles of the crashes that really changed and
joins only their persons again. The new rows, and the ids of the vehicles whose
earlier rows they replace, become visible in one step; readers leave replaced
rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.load import clean_crash, clean_people, clean_vehicle, crash_vehicle_pairs, person_fact
from crashlens.plans.versions import KEY, current_versions, one_per_key
from crashlens.sources.segments import SEGMENT, SegmentedTables
from crashlens.sources.tables import RawTables


class FactStore:
    """The fact under ``folder``, with the tables it is kept current from.

    ``crashes`` holds the raw version of each crash that counts, ``vehicles``
    and ``people`` the clean rows, each unit and person once. A crash's later
    segments hold its better versions, a vehicle's later segments its persons'
    newer rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = SegmentedTables(spark, folder)

    def load(self, raw: RawTables) -> None:
        """Store the fact of a first delivery, instead of whatever the store held."""
        number = self._next()
        crashes = self.tables.write("crashes", number, current_versions(raw.crashes))
        vehicles = self.tables.write("vehicles", number, one_per_key(clean_vehicle(raw.units), "crash_unit_id"))
        people = self.tables.write("people", number, one_per_key(clean_people(raw.people), "person_id"))
        self._join(number, crashes, vehicles, people)
        self.tables.write("replaced", number, vehicles.select("vehicle_id").limit(0))
        self.tables.commit(number, whole=True)

    def amend(self, delivered: DataFrame) -> None:
        """Apply further raw crash rows: amended ones, and crashes that arrive late.

        Rows that don't beat the version in force change nothing, so a delivery
        can be applied again. A run that was stopped is simply started again.
        """
        segments, number = self.tables.segments(), self._next()
        stored = self.tables.read("crashes", segments).drop(SEGMENT)
        touched = delivered.select(KEY).distinct()
        before = current_versions(stored.join(touched, KEY, "left_semi"))
        after = current_versions(before.unionByName(delivered.select(before.columns)))
        changed = self.tables.write("crashes", number, after.exceptAll(before))

        first = segments[:1]
        vehicles = self.tables.read("vehicles", first).drop(SEGMENT)
        people = self.tables.read("people", first).drop(SEGMENT)
        named = vehicles.where("vehicle_id IS NOT NULL")
        replaced = self.tables.write("replaced", number, named.join(changed.select(KEY), KEY, "left_semi").select("vehicle_id").distinct())
        # a vehicle id can stand in units of several crashes, changed or not
        units = named.join(replaced, "vehicle_id", "left_semi").select(vehicles.columns)
        known = self.tables.read("crashes", [*segments, number]).drop(SEGMENT)
        crashes = current_versions(known.join(units.select(KEY).distinct(), KEY, "left_semi"))
        self._join(number, crashes, units, people.join(replaced, "vehicle_id", "left_semi").select(people.columns))
        self.tables.commit(number)

    def fact(self) -> DataFrame:
        """The fact as of the last finished delivery."""
        segments = self.tables.segments()
        rows = self.tables.read("fact", segments)
        if len(segments) > 1:
            later = self.tables.read("replaced", segments).select(F.col("vehicle_id").alias("__vehicle"), F.col(SEGMENT).alias("__later"))
            stale = (F.col("vehicle_id") == F.col("__vehicle")) & (F.col(SEGMENT) < F.col("__later"))
            # persons without a vehicle match no replaced one, so they need not travel
            kept = rows.where("vehicle_id IS NOT NULL").join(later, stale, "left_anti")
            rows = kept.unionByName(rows.where("vehicle_id IS NULL"))
        return rows.drop(SEGMENT)

    def compact(self) -> None:
        """Store the tables as one segment again, so that reading needs no comparison with replaced vehicles."""
        segments, number = self.tables.segments(), self._next()
        if len(segments) > 1:
            self.tables.write("fact", number, self.fact())
            self.tables.write("crashes", number, current_versions(self.tables.read("crashes", segments).drop(SEGMENT)))
            for table in ("vehicles", "people"):
                self.tables.write(table, number, self.tables.read(table, segments[:1]).drop(SEGMENT))
            self.tables.write("replaced", number, self.tables.read("replaced", segments).drop(SEGMENT).limit(0))
            self.tables.commit(number, whole=True)

    def _next(self) -> int:
        return max(self.tables.segments(), default=0) + 1

    def _join(self, number: int, crashes: DataFrame, vehicles: DataFrame, people: DataFrame) -> None:
        self.tables.write("fact", number, person_fact(people, crash_vehicle_pairs(clean_crash(crashes), vehicles)))
