"""Column layouts of the fixed safety feeds, described as data.

A feed spec names the raw columns that carry the event id, date, description
and coordinates, the shape a usable date must have, the pattern that parses
it, and the constant city and event type of the feed. The three fixed feeds
are presets; a publisher file described by a manifest is the same idea with
per-row values (see ``operators.manifest``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeedSpec:
    name: str
    columns: tuple[str, ...]
    id_column: str
    date_column: str
    description_column: str
    latitude_column: str
    longitude_column: str
    date_like: str
    date_format: str
    event_type: int
    city: str
    date_prefix: int = 10
    time_column: str | None = None  # without one, the time follows the date in its text
    half_days: bool = False  # times end in AM or PM


# Layout of the current police incident export (26 columns, 2018 onwards).
CURRENT_INCIDENT_COLUMNS = (
    "incident_datetime", "incident_date", "incident_time", "incident_year", "incident_day_of_week",
    "report_datetime", "row_id", "incident_id", "incident_number", "cad_number", "report_type_code",
    "report_type_description", "filed_online", "incident_code", "incident_category",
    "incident_subcategory", "incident_description", "resolution", "intersection", "cnn",
    "police_district", "analysis_neighborhood", "supervisor_district", "latitude", "longitude", "point",
)

# Layout of the historical police incident export (13 columns; longitude before latitude).
HISTORICAL_INCIDENT_COLUMNS = (
    "incident_number", "category", "incident_description", "incident_day_of_week", "incident_date",
    "incident_time", "police_district", "resolution", "address", "longitude", "latitude", "point", "pd_id",
)

# Layout of the 311 complaint export (20 columns).
COMPLAINT_COLUMNS = (
    "caseid", "opened", "closed", "updated", "status", "status_notes", "responsible_agency", "Category",
    "Request_type", "Request_Details", "Address", "Street", "Supervisor_District", "Neighborhood",
    "Police_District", "latitude", "longitude", "point", "Source", "Media_URL",
)

CURRENT_INCIDENTS = FeedSpec(
    name="incident_reports", columns=CURRENT_INCIDENT_COLUMNS,
    id_column="incident_number", date_column="incident_date", description_column="incident_description",
    latitude_column="latitude", longitude_column="longitude",
    date_like="20__/__/__", date_format="yyyy/MM/dd", event_type=1, city="sf", time_column="incident_time",
)

HISTORICAL_INCIDENTS = FeedSpec(
    name="incident_history", columns=HISTORICAL_INCIDENT_COLUMNS,
    id_column="incident_number", date_column="incident_date", description_column="incident_description",
    latitude_column="latitude", longitude_column="longitude",
    date_like="__/__/20__", date_format="MM/dd/yyyy", event_type=1, city="sf", time_column="incident_time",
)

COMPLAINTS = FeedSpec(
    name="service_requests", columns=COMPLAINT_COLUMNS,
    id_column="caseid", date_column="opened", description_column="Request_type",
    latitude_column="latitude", longitude_column="longitude",
    date_like="__/__/20__%", date_format="MM/dd/yyyy", event_type=2, city="sf", half_days=True,
)

FIXED_FEEDS = (CURRENT_INCIDENTS, HISTORICAL_INCIDENTS, COMPLAINTS)


class LayoutError(ValueError):
    """A raw feed does not have the column layout its spec describes."""


def check_layout(raw: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fail fast when a feed's width or column names differ from its layout.

    Columns are bound by name, so reordered exports are fine; a feed given the
    wrong layout (for example a 13-column file under the 26-column spec) is
    rejected instead of silently producing no rows. Uses only the schema; no
    data is read.
    """
    present = [c for c in raw.columns if c not in extra]
    if len(present) != len(spec.columns):
        raise LayoutError(f"{spec.name}: expected {len(spec.columns)} columns, found {len(present)}")
    missing = sorted(set(spec.columns) - set(present))
    if missing:
        raise LayoutError(f"{spec.name}: missing columns {missing}")
    return raw
