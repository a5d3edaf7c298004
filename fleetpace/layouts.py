"""Keyed store layouts for the statistics tables: row keys, cell names and column families."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """The DataFrame column name and data type that a cell maps to."""

    column: str
    data_type: str


# Maps keyed store field names to DataFrame columns.
FIELDS = {
    "Date": Field("service_day", "string"),
    "Lines": Field("line", "string"),
    "VehicleNumber": Field("vehicle_number", "string"),
    "Brigade": Field("brigade", "string"),
    "coco": Field("coco", "double"),
    "Wind": Field("wind", "string"),
    "Rain": Field("rain", "int"),
    "TotalDist_km": Field("total_dist_km", "double"),
    "TotalTime_h": Field("total_time_h", "double"),
    "AvgSpeed_kmph": Field("avg_speed_kmph", "double"),
    "TotalDistLine_km": Field("total_dist_line_km", "double"),
    "TotalTimeLine_h": Field("total_time_line_h", "double"),
    "AvgDistLine_km": Field("avg_dist_line_km", "double"),
    "AvgTimeLine_h": Field("avg_time_line_h", "double"),
    "AvgSpeedLine_kmph": Field("avg_speed_line_kmph", "double"),
    "AnalysisDate": Field("analysis_date", "string"),
    "BusDataSource": Field("bus_data_source", "string"),
}
FIELD_NAMES = {field.column: name for name, field in FIELDS.items()}
PROVENANCE_FIELDS = ("AnalysisDate", "BusDataSource")
KEY_SEPARATOR = "_"


@dataclass(frozen=True)
class Layout:
    """Schema of a keyed table: its ordered row key fields and the column family of each field."""

    name: str
    key: Sequence[str]
    families: Mapping[str, str]

    @property
    def families_by_lower_name(self) -> dict[str, str]:
        return {name.lower(): family for name, family in self.families.items()}

    def cell_name(self, field: str) -> str:
        """Return ``family:Field``. The family lookup is case-insensitive; the case of ``field`` is preserved."""
        family = self.families_by_lower_name.get(field.lower())
        if family is None:
            raise ValueError(f"the family map of {self.name} does not list {field}")
        return f"{family}:{field}"

    def cell_names(self, family: str | None = None) -> list[str]:
        """Return the cell names of a complete record, optionally filtered to one column family."""
        return [
            f"{cf}:{field}"
            for field, cf in self.families.items()
            if family in (None, cf)
        ]


def _statistics_layout(
    name: str, key: Sequence[str], measures: Sequence[str]
) -> Layout:
    families = (
        dict.fromkeys(key, "id")
        | dict.fromkeys(measures, "stats")
        | dict.fromkeys(PROVENANCE_FIELDS, "meta")
    )
    return Layout(name, key, families)


_VEHICLE_KEYS = ("Date", "Lines", "VehicleNumber", "Brigade")
_VEHICLE_MEASURES = ("TotalDist_km", "TotalTime_h", "AvgSpeed_kmph")

VEH_STATS = _statistics_layout("veh_stats", _VEHICLE_KEYS, _VEHICLE_MEASURES)
LINE_STATS = _statistics_layout(
    "line_stats",
    ("Date", "Lines"),
    ("TotalDistLine_km", "TotalTimeLine_h", "AvgSpeedLine_kmph"),
)
BUS_WEATHER_STATS = _statistics_layout(
    "bus_weather_stats",
    ("Date", "Lines", "coco", "VehicleNumber", "Brigade"),
    _VEHICLE_MEASURES,
)
BUS_WEATHER_WIND_STATS = _statistics_layout(
    "bus_weather_wind_stats", (*_VEHICLE_KEYS, "Wind"), _VEHICLE_MEASURES
)
BUS_WEATHER_LINE_STATS = _statistics_layout(
    "bus_weather_line_stats",
    ("Date", "Lines", "Rain"),
    ("TotalDistLine_km", "AvgDistLine_km", "AvgTimeLine_h", "AvgSpeedLine_kmph"),
)

WEATHER_LAYOUTS = (BUS_WEATHER_STATS, BUS_WEATHER_WIND_STATS, BUS_WEATHER_LINE_STATS)
LAYOUTS = {layout.name: layout for layout in (VEH_STATS, LINE_STATS, *WEATHER_LAYOUTS)}

# Fallback layout for records from unknown tables: the union of the fields of all known tables.
ANY_TABLE = Layout(
    "other_tables",
    (),
    {
        field: family
        for layout in LAYOUTS.values()
        for field, family in layout.families.items()
    },
)


def common_measures(layout: Layout) -> dict[str, str]:
    """Map the shared distance, time and speed measure names to a table's own field names."""
    fields_by_table = {
        LINE_STATS.name: ("TotalDistLine_km", "TotalTimeLine_h", "AvgSpeedLine_kmph"),
        BUS_WEATHER_LINE_STATS.name: (
            "TotalDistLine_km",
            "AvgTimeLine_h",
            "AvgSpeedLine_kmph",
        ),
    }
    return dict(
        zip(
            ("dist_km", "time_h", "speed_kmph"),
            fields_by_table.get(layout.name, _VEHICLE_MEASURES),
        )
    )
