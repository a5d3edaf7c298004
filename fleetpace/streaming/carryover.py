"""State persisted between the micro-batches of a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.sources.folders import Location
from fleetpace.sources.partitioned import PartitionedTable

_SLOTS = ("a", "b")


class DoubleBufferedState:
    """Alternates writes between two slots so that a retried batch can still read its original input state."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = PartitionedTable(spark, path, f"{schema}, slot string", ["slot"])
        self._writers = {
            slot: Location(spark, f"{path}/_batch_in_{slot}") for slot in _SLOTS
        }

    def _source(self, batch_no: int) -> list[str]:
        """Return a list with the slot most recently written before ``batch_no``, or an empty list."""
        batch_by_slot = {
            slot: marker.read_text() for slot, marker in self._writers.items()
        }
        prior_batches = {
            slot: int(number)
            for slot, number in batch_by_slot.items()
            if number and int(number) < batch_no
        }
        return sorted(prior_batches, key=prior_batches.get)[-1:]

    def received(self, batch_no: int) -> DataFrame:
        """Read the most recent state saved before ``batch_no``."""
        return self._table.read(self._source(batch_no)).drop("slot")

    def hand_on(self, state_df: DataFrame, batch_no: int) -> None:
        slot = min(set(_SLOTS).difference(self._source(batch_no)))
        # Write the marker first: no later batch starts until this one succeeds, and a retry must not read this slot.
        self._writers[slot].write_text(str(batch_no))
        self._table.replace(state_df.withColumn("slot", F.lit(slot)), [slot])
