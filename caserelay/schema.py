"""Schemas for the case database tables, the related logs and the outbound feed records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TIMESTAMP = TimestampNTZType()
STRING = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


REPORT_TYPES = {
    "id": BIGINT,
    "client_referred": STRING,
    "survivor_access_justice": STRING,
    "survivor_status_id": BIGINT,
    "crisis_related_survivor_status_id": BIGINT,
    "health_state_id": BIGINT,
    "gbv_related_case": STRING,
    "type_of_non_gbv_related": STRING,
    "non_intervention": STRING,
    "incident_date": DATE,
    "category_id": BIGINT,
    "sub_category_id": BIGINT,
    "gbv_crisis_id": BIGINT,
    "place_of_incident_id": BIGINT,
    "details_of_incident_id": BIGINT,
    "has_vulnerability": STRING,
    "survivor_emotional_state_start_id": BIGINT,
    "survivor_emotional_state_end_id": BIGINT,
    "client_safe": STRING,
    "explained_possible_consequence": STRING,
    "client_consent_share_data": STRING,
    "tlc_id": BIGINT,
    "status": STRING,
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
}
REPORT_COLUMNS = tuple(REPORT_TYPES)

# Report columns that are stored as yes/no strings and exported as booleans.
FLAGS = (
    "client_referred",
    "survivor_access_justice",
    "gbv_related_case",
    "has_vulnerability",
    "client_safe",
    "explained_possible_consequence",
    "client_consent_share_data",
)

# Maps each coded report column to the lookup table that holds its labels.
CODED_COLUMNS = {
    "survivor_status_id": "survivor_statuses",
    "crisis_related_survivor_status_id": "crisis_related_survivor_statuses",
    "health_state_id": "health_states",
    "category_id": "case_categories",
    "sub_category_id": "case_sub_categories",
    "gbv_crisis_id": "gbv_crises",
    "place_of_incident_id": "places_of_incidents",
    "details_of_incident_id": "incident_details_statuses",
    "survivor_emotional_state_start_id": "survivor_emotional_states_starts",
    "survivor_emotional_state_end_id": "survivor_emotional_states_ends",
}

SURVIVOR_TYPES = {
    "age_estimate": INT,
    "gender": STRING,
    "county_id": BIGINT,
    "sub_county_id": BIGINT,
    "ward_id": BIGINT,
}
SURVIVOR_COLUMNS = tuple(SURVIVOR_TYPES)

RECORD_TYPES = {
    **REPORT_TYPES,
    **dict.fromkeys(FLAGS, BOOLEAN),
    **SURVIVOR_TYPES,
    "nature_of_violence_id": BIGINT,
    "nature_of_violences": ArrayType(BIGINT),
    "survivor_statuses": ArrayType(BIGINT),
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

_TIMESTAMP_TYPES = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}
_COORDINATE_TYPES = {"latitude": DOUBLE, "longitude": DOUBLE}
_CONTACT_TYPES = {
    "phone_number_1": STRING,
    "phone_number_2": STRING,
    "email_address": STRING,
}

TABLE_SCHEMAS = {
    "incident_reports": build_schema(**REPORT_TYPES),
    "survivor_details": build_schema(
        case_id=BIGINT, **SURVIVOR_TYPES, **_TIMESTAMP_TYPES
    ),
    "case_natures": build_schema(case_id=BIGINT, nature_of_violence_id=BIGINT),
    "case_statuses": build_schema(case_id=BIGINT, survivor_status_id=BIGINT),
    "counties": build_schema(
        id=BIGINT, name=STRING, **_COORDINATE_TYPES, **_TIMESTAMP_TYPES
    ),
    "sub_counties": build_schema(
        id=BIGINT,
        subcounty=STRING,
        county_id=BIGINT,
        **_COORDINATE_TYPES,
        **_TIMESTAMP_TYPES,
    ),
    "lookup_entries": build_schema(
        table_name=STRING,
        id=BIGINT,
        name=STRING,
        **_TIMESTAMP_TYPES,
        min=INT,
        max=INT,
        sub_category_name=STRING,
        case_category_id=BIGINT,
    ),
    "gbvrc_contacts": build_schema(
        id=BIGINT, gbv_name=STRING, **_CONTACT_TYPES, **_TIMESTAMP_TYPES
    ),
    "health_centers_contacts": build_schema(
        id=BIGINT,
        center_name=STRING,
        county_id=BIGINT,
        **_CONTACT_TYPES,
        **_TIMESTAMP_TYPES,
    ),
    "report_changes": build_schema(
        change_id=BIGINT, landed_at=TIMESTAMP, **REPORT_TYPES
    ),
    "delivery_log": build_schema(
        page_id=BIGINT,
        chunk_no=INT,
        chunk_count=INT,
        feed=STRING,
        table_name=STRING,
        case_id=BIGINT,
        row_updated_at=TIMESTAMP,
        sent_at=TIMESTAMP,
        http_status=INT,
    ),
    "posted_envelopes": build_schema(
        envelope_id=BIGINT, received_at=TIMESTAMP, feed=STRING, body=STRING
    ),
    "erasure_notices": build_schema(
        notice_id=BIGINT,
        received_at=TIMESTAMP,
        source=STRING,
        case_id=BIGINT,
        reason=STRING,
    ),
}

CASE_TABLES = ("incident_reports", "survivor_details", "case_natures", "case_statuses")
CONTACT_TABLES = ("gbvrc_contacts", "health_centers_contacts")

# Sort key for a report's change records. The highest value is the latest change.
CHANGE_ORDER = ("updated_at", "change_id")

# Initial cursor for each feed, used before its first delivery.
DATA_START = datetime(2021, 1, 1)
META_START = datetime(2000, 1, 1)
FEED_STARTS = {"data": DATA_START, "meta": META_START}

# Maximum number of rows the receiver accepts per request.
RECORD_CAP = 5_000
GEOGRAPHY_CAP = 5_000
LOOKUP_CAP = 50_000

# Ages outside the range 0 to MAX_AGE are treated as data entry errors.
MAX_AGE = 120
