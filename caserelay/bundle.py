"""Tables and columns included in the metadata bundle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

LookupFields = Mapping[str, tuple[str, ...]]

# Lookup tables expected by the receiver. Spellings match the source database.
LOOKUPS = (
    "actions_to_safeguard_clients",
    "age_brackets",
    "case_categories",
    "case_sub_categories",
    "crisis_related_survivor_statuses",
    "displacement_statuses",
    "domestic_relations",
    "gb_crises",
    "gbv_crises",
    "gbv_crisis_abductions",
    "gbv_locations",
    "gbvrc_contacts",
    "health_centers_contacts",
    "health_states",
    "impacts_of_violences",
    "incident_details_statuses",
    "medical_facilities",
    "medical_service_referrals",
    "perpetrator_statuses",
    "perptrator_occupations",
    "places_of_incidents",
    "political_events",
    "psychosocial_facilities",
    "psychosocial_referrals",
    "referral_types",
    "referrals",
    "roles_of_gbv_perpetrators",
    "safe_house_referrals",
    "security_service_referrals",
    "survivor_emotional_states_ends",
    "survivor_emotional_states_starts",
    "survivor_statuses",
    "survivors_of_gbv_crises",
    "vulnerabilities",
)

# Default columns exported for each lookup, and per-table overrides ("-x" removes column x).
DEFAULT_FIELDS = ("id", "name", "created_at", "updated_at")
FIELD_OVERRIDES = {
    "age_brackets": ("-name", "min", "max"),
    "case_sub_categories": ("-name", "sub_category_name", "case_category_id"),
    "gbvrc_contacts": (
        "-name",
        "gbv_name",
        "phone_number_1",
        "phone_number_2",
        "email_address",
    ),
    "health_centers_contacts": (
        "-name",
        "center_name",
        "county_id",
        "phone_number_1",
        "phone_number_2",
        "email_address",
    ),
}

COUNTY_FIELDS = (
    "id",
    "name",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
    "subcounties",
)

# The fields that can hold a row's display name, in order of preference.
LABEL_FIELDS = ("name", "sub_category_name", "gbv_name", "center_name")


def apply_field_overrides(
    overrides: Iterable[str], defaults: Iterable[str] = DEFAULT_FIELDS
) -> tuple[str, ...]:
    """Apply overrides to the default columns in order.

    ``-x`` removes ``x`` if present; any other override appends that column if it is missing.
    """
    fields = dict.fromkeys(defaults)
    for override in overrides:
        if override.startswith("-"):
            fields.pop(override.removeprefix("-"), None)
        else:
            fields.setdefault(override)
    return tuple(fields)


LOOKUP_FIELDS: LookupFields = {
    name: apply_field_overrides(FIELD_OVERRIDES.get(name, ())) for name in LOOKUPS
}
BUNDLE_FIELDS: LookupFields = {"counties": COUNTY_FIELDS, **LOOKUP_FIELDS}
BUNDLE_KEYS = tuple(BUNDLE_FIELDS)
FEED_TABLES = {"data": ("incident_reports",), "meta": BUNDLE_KEYS}


def get_display_name(row: Column) -> Column:
    """Return the first non-null label of a bundle row, given as a struct with all label fields."""
    return coalesce(*(row[field] for field in LABEL_FIELDS))
