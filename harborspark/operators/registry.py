"""Load sensor and vessel registry records. Loads are insert-only and never update existing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.functions.fields import not_in_vocabulary, too_long
from harborspark.functions.logic import any_of, first_matching_label
from harborspark.functions.time import timestamp_literal
from harborspark.operators.events import deduplicate_keep_first
from harborspark.tables import SENSORS, VESSELS, Table
from harborspark.vocabulary import SENSOR_TYPES, VESSEL_STATUSES, ZONES


@dataclass(frozen=True)
class RegistrySpec:
    """Validation rules and default values for loading registry lines into ``table``."""

    table: Table
    required: Sequence[str]
    vocabularies: Mapping[str, Sequence[str]]
    defaults: Mapping[str, str | bool]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.table.key[0]

    def is_invalid(self) -> Column:
        """Check for a missing required value, a disallowed value or a string that is too long."""
        missing = [F.isnull(name) for name in self.required]
        disallowed = [
            not_in_vocabulary(name, values)
            for name, values in self.vocabularies.items()
        ]
        return any_of([*missing, *disallowed, too_long(self.table.columns)])

    def first_valid_lines(self, lines: DataFrame) -> DataFrame:
        """Return the valid line with the lowest ``line_no`` for each key."""
        return deduplicate_keep_first(
            lines.where(~self.is_invalid()), [self.key], order="line_no"
        )

    def new_rows(
        self, existing: DataFrame, lines: DataFrame, loaded_at: datetime
    ) -> DataFrame:
        """Return the rows to insert into ``existing``, with defaults and audit timestamps set."""
        new_lines = self.first_valid_lines(lines).join(existing, self.key, "left_anti")
        default_cols = {
            name: F.coalesce(name, F.lit(value))
            for name, value in self.defaults.items()
        }
        audit_cols = {
            "created_at": timestamp_literal(loaded_at),
            "updated_at": timestamp_literal(loaded_at),
        }
        return self.table.conform(new_lines.withColumns(default_cols | audit_cols))

    def outcomes(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``outcome`` assuming an empty table: invalid, inserted or duplicate."""
        first_lines = self.first_valid_lines(lines).select(
            "line_no", F.lit(True).alias("_first")
        )
        outcome = first_matching_label(
            {"invalid": self.is_invalid(), "inserted": F.col("_first")},
            otherwise="duplicate",
        )
        return (
            lines.join(first_lines, "line_no", "left")
            .withColumn("outcome", outcome)
            .drop("_first")
        )


SENSOR_REGISTRY = RegistrySpec(
    SENSORS,
    required=("sensor_id",),
    vocabularies={"sensor_type": SENSOR_TYPES, "zone": ZONES},
    defaults={"sensor_type": "COMBINED", "is_active": True},
)

VESSEL_REGISTRY = RegistrySpec(
    VESSELS,
    required=("vessel_id", "vessel_name"),
    vocabularies={"berth_location": ZONES, "status": VESSEL_STATUSES},
    defaults={"status": "DOCKED"},
)
