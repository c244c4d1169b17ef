"""Warehouse table definitions and load options."""

from dataclasses import dataclass
from datetime import date
from enum import Enum

from waybill.operators.constraints import Field, TableDefinition
from waybill.plans.lifecycle import DURATIONS, MILESTONE_DEFINITIONS


class Link(Enum):
    """Strategy for joining services to sites and incidents.

    ``REFERENCE`` joins on the customer's reference number, for source systems with no better join
    key: a service matches the site and the incident whose ID equals its customer ID. ``SERVICE``
    joins on ``services.site_id`` and ``incidents.service_id``, and is preferred whenever those
    columns are populated.
    """

    REFERENCE = "reference"
    SERVICE = "service"


@dataclass(frozen=True)
class LoadOptions:
    """Parameters for a warehouse load.

    The default load date is fixed so that calls with defaults are reproducible; the CLI uses today.
    """

    load_date: date = date(2025, 2, 1)
    link: Link = Link.REFERENCE
    first_day: date = date(2023, 1, 1)
    last_day: date = date(2024, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError("The calendar ends before it begins")

    def to_record(self) -> dict[str, str]:
        """Serialize the options as strings for the journal."""
        date_fields = {
            name: str(value)
            for name, value in vars(self).items()
            if isinstance(value, date)
        }
        return {**date_fields, "link": self.link.value}

    @classmethod
    def from_record(cls, record: dict[str, str]) -> "LoadOptions":
        date_fields = {
            name: date.fromisoformat(value)
            for name, value in record.items()
            if name != "link"
        }
        return cls(link=Link(record["link"]), **date_fields)


DEFAULT_OPTIONS = LoadOptions()
BY_SERVICE_OPTIONS = LoadOptions(link=Link.SERVICE)


def _table(name: str, primary_key: str, *fields: Field) -> TableDefinition:
    load_date = Field("load_date", "date", required=True)
    return TableDefinition(name, (Field(primary_key, "bigint"), *fields, load_date))


def _text(name: str, max_length: int | None = None) -> Field:
    return Field(name, "string", max_length=max_length)


def _keys(*dimensions: str) -> list[Field]:
    return [Field(f"{name}_key", "bigint", parent=f"dim_{name}") for name in dimensions]


_SERVICE_ID_FIELD = Field("service_id", "bigint", required=True)
_SERVICE_COUNT_FIELD = Field("service_count", "bigint", required=True)

_TABLE_DEFINITIONS = (
    _table(
        "dim_date",
        "date_key",
        Field("date", "date", required=True),
        *(
            Field(part, "int", required=True)
            for part in ("year", "month", "day", "weekday")
        ),
    ),
    _table(
        "dim_hour",
        "hour_key",
        Field("hour", "int", required=True),
        Field("day_period", "string", required=True, max_length=50),
    ),
    _table(
        "dim_customer",
        "customer_key",
        Field("customer_id", "bigint", required=True),
        _text("customer_name", 255),
        _text("tax_id", 50),
        _text("customer_type", 100),
        _text("sector", 100),
        _text("email", 255),
        _text("phone", 50),
        _text("address"),
        _text("contact_name", 255),
        _text("city", 100),
    ),
    _table(
        "dim_courier",
        "courier_key",
        Field("courier_id", "bigint"),
        Field("joined_on", "date"),
        Field("left_on", "date"),
        _text("operating_city", 100),
        Field("active", "boolean"),
    ),
    _table(
        "dim_site",
        "site_key",
        Field("site_id", "bigint"),
        _text("site_name", 255),
        _text("site_address"),
        _text("site_city", 100),
        _text("site_department", 100),
    ),
    _table(
        "dim_incident",
        "incident_key",
        Field("incident_id", "bigint", required=True),
        Field("incident_type_id", "bigint"),
        _text("description"),
    ),
    _table(
        "dim_status",
        "status_key",
        Field("status_id", "bigint", required=True),
        _text("status_name", 100),
        _text("description"),
    ),
    _table(
        "fact_service_snapshot",
        "snapshot_key",
        _SERVICE_ID_FIELD,
        *_keys("date", "customer", "courier", "hour"),
        *(Field(name, "timestamp_ntz") for name in MILESTONE_DEFINITIONS),
        *(Field(name, "bigint") for name in DURATIONS),
        Field("incident_count", "bigint"),
    ),
    _table(
        "fact_service_hourly",
        "hourly_key",
        *_keys("date", "customer", "site", "courier", "hour"),
        _SERVICE_ID_FIELD,
        _SERVICE_COUNT_FIELD,
    ),
    _table(
        "fact_service_daily",
        "daily_key",
        *_keys("date", "customer", "site", "courier"),
        _SERVICE_ID_FIELD,
        _SERVICE_COUNT_FIELD,
    ),
    _table(
        "fact_service_incident",
        "service_incident_key",
        *_keys("date", "customer", "incident"),
        Field("incident_date", "date"),
        _text("description"),
    ),
)

TABLES = {definition.name: definition for definition in _TABLE_DEFINITIONS}
DIMENSIONS = tuple(name for name in TABLES if name.startswith("dim_"))
SNAPSHOT, HOURLY, DAILY, INCIDENTS = (
    name for name in TABLES if name.startswith("fact_")
)
