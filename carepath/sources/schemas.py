"""Declared schemas of the eight tracker extracts.

Every extract is read with these column names and types; a file whose columns
differ fails the load instead of being silently coerced.  Timestamps are
wall-clock values without a time zone (``TIMESTAMP_NTZ``); ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROGRAM = _schema(
    ("programid", LongType()),
    ("uid", StringType()),
    ("name", StringType()),
    ("programtype", StringType()),
)

PROGRAMSTAGE = _schema(
    ("programstageid", LongType()),
    ("uid", StringType()),
    ("name", StringType()),
    ("programid", LongType()),
    ("repeatable", BooleanType()),
)

DATAELEMENT = _schema(
    ("dataelementid", LongType()),
    ("uid", StringType()),
    ("code", StringType()),
    ("name", StringType()),
    ("valuetype", StringType()),
)

PROGRAMINSTANCE = _schema(
    ("programinstanceid", LongType()),
    ("uid", StringType()),
    ("programid", LongType()),
    ("enrollmentdate", TimestampNTZType()),
    ("status", StringType()),
    ("created", TimestampNTZType()),
    ("lastupdated", TimestampNTZType()),
    ("deleted", BooleanType()),
)

PROGRAMSTAGEINSTANCE = _schema(
    ("programstageinstanceid", LongType()),
    ("uid", StringType()),
    ("programinstanceid", LongType()),
    ("programstageid", LongType()),
    ("executiondate", TimestampNTZType()),
    ("status", StringType()),
    ("storedby", StringType()),
    ("created", TimestampNTZType()),
    ("lastupdated", TimestampNTZType()),
    ("deleted", BooleanType()),
)

TRACKEDENTITYDATAVALUE = _schema(
    ("programstageinstanceid", LongType()),
    ("dataelementid", LongType()),
    ("value", StringType()),
    ("providedelsewhere", BooleanType()),
    ("storedby", StringType()),
    ("created", TimestampNTZType()),
    ("lastupdated", TimestampNTZType()),
)

# Changes to events as they arrive: each row holds the whole event after a change.
EVENT_FEED = _schema(
    ("changeid", LongType()),
    ("delivered", TimestampNTZType()),
    ("programstageinstanceid", LongType()),
    ("programinstanceid", LongType()),
    ("programstageid", LongType()),
    ("executiondate", TimestampNTZType()),
    ("created", TimestampNTZType()),
    ("lastupdated", TimestampNTZType()),
    ("deleted", BooleanType()),
)

RULE_RUNS = _schema(
    ("id", LongType()),
    ("executiondate", TimestampNTZType()),
)

RULE_SETTINGS = _schema(
    ("name", StringType()),
    ("value", StringType()),
)

# Table name -> declared schema, in load order (metadata before facts).
TABLES: dict[str, StructType] = {
    "program": PROGRAM,
    "programstage": PROGRAMSTAGE,
    "dataelement": DATAELEMENT,
    "programinstance": PROGRAMINSTANCE,
    "programstageinstance": PROGRAMSTAGEINSTANCE,
    "trackedentitydatavalue": TRACKEDENTITYDATAVALUE,
    "rule_runs": RULE_RUNS,
    "rule_settings": RULE_SETTINGS,
}

# Key of each table: rows equal in the key are exact copies (or conflicts).
KEYS: dict[str, list[str]] = {
    "program": ["programid"],
    "programstage": ["programstageid"],
    "dataelement": ["dataelementid"],
    "programinstance": ["programinstanceid"],
    "programstageinstance": ["programstageinstanceid"],
    "trackedentitydatavalue": ["programstageinstanceid", "dataelementid"],
    "rule_runs": ["id"],
    "rule_settings": ["name"],
}

# Change set produced by every rule: one row per target cell.
CHANGE_SET = StructType([
    StructField("programstageinstanceid", LongType(), True),
    StructField("dataelementid", LongType(), True),
    StructField("op", StringType(), True),
    StructField("value", StringType(), True),
    StructField("storedby", StringType(), True),
    StructField("created", TimestampNTZType(), True),
    StructField("lastupdated", TimestampNTZType(), True),
])

CHANGE_COLUMNS = [f.name for f in CHANGE_SET.fields]
