"""Column names, key columns and schema for engine telemetry."""

from collections.abc import Sequence
from dataclasses import dataclass

UNIT = "unit_number"
CYCLE = "time_cycles"
RUL = "rul"
TRUE_RUL = "true_rul"
PREDICTION = "prediction"

# The fields that follow unit and cycle in a telemetry line, in file order.
SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSORS = (
    "t2",
    "t24",
    "t30",
    "t50",
    "p2",
    "p15",
    "p30",
    "nf",
    "nc",
    "epr",
    "ps30",
    "phi",
    "nrf",
    "nrc",
    "bpr",
    "farb",
    "htbleed",
    "nf_dmd",
    "pcnfr_dmd",
    "w31",
    "w32",
)
CHANNELS = SETTINGS + SENSORS
READING_COLUMNS = (UNIT, CYCLE, *CHANNELS)


@dataclass(frozen=True)
class Keys:
    """The columns that identify and order the readings in a unit's history.

    ``unit`` identifies the machine and ``cycle`` counts its operating cycles. A cycle can have
    multiple readings, so ``sequence`` is the tiebreaker that determines which is later. It must be
    non-null and unique within a unit.
    """

    unit: tuple[str, ...] = (UNIT,)
    cycle: str = CYCLE
    sequence: tuple[str, ...] = ("row_id",)

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for a unit's readings, oldest first."""
        return (self.cycle, *self.sequence)

    @property
    def unit_cycle(self) -> tuple[str, ...]:
        """The key of a table deduplicated to one reading per unit and cycle."""
        return (*self.unit, self.cycle)

    @property
    def columns(self) -> tuple[str, ...]:
        """All key columns, which together uniquely identify a reading."""
        return (*self.sequence, *self.unit, self.cycle)


READING_KEYS = Keys()
DELIVERY_KEYS = Keys(unit=("dataset", UNIT), sequence=("line_no",))
MESSAGE_KEYS = Keys(sequence=("received_at", "message_id"))


def build_reading_ddl(channels: Sequence[str] = CHANNELS) -> str:
    """Build the DDL schema string for the unit, cycle and channel columns."""
    return ", ".join(
        [f"{UNIT} bigint", f"{CYCLE} bigint", *(f"{c} double" for c in channels)]
    )
