"""Declared schemas of the ledger and its ingest side tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ledger (bonus_registry): 52 columns in declared order, with the flag for
# columns the table declares NOT NULL.
LEDGER_COLUMNS: list[tuple[str, T.DataType, bool]] = [
    ("id", T.StringType(), False),
    ("date", T.TimestampNTZType(), False),
    ("registrar_type_id", T.StringType(), False),
    ("registrar_id", T.StringType(), False),
    ("row", T.IntegerType(), False),
    ("manager_id", T.IntegerType(), False),
    ("bs_profile_id", T.StringType(), True),
    ("accounted_for_bs_profile_id", T.StringType(), True),
    ("first_name", T.StringType(), False),
    ("first_name_latin", T.StringType(), False),
    ("last_name", T.StringType(), False),
    ("last_name_latin", T.StringType(), False),
    ("departure_id", T.IntegerType(), False),
    ("arrival_id", T.IntegerType(), False),
    ("departure_date", T.DateType(), False),
    ("currency_entry_id", T.IntegerType(), False),
    ("bonus_type_id", T.StringType(), True),
    ("action_source_id", T.StringType(), True),
    ("bs_bonus_ticket_id", T.StringType(), False),
    ("validity_time", T.IntegerType(), False),
    ("date_of_expire", T.DateType(), False),
    ("car_type_id", T.StringType(), False),
    ("express_carrier_id", T.IntegerType(), False),
    ("carrier_id", T.StringType(), False),
    ("bs_partner_id", T.IntegerType(), False),
    ("bs_train_number_id", T.StringType(), False),
    ("bs_tourism_train_id", T.StringType(), False),
    ("accounted_in_calculation", T.BooleanType(), False),
    ("cancelled", T.BooleanType(), False),
    ("bs_quota_id", T.IntegerType(), False),
    ("doc_to_track_type_id", T.StringType(), True),
    ("doc_to_track_id", T.StringType(), True),
    ("doc_to_track_date", T.DateType(), False),
    ("active_date", T.DateType(), False),
    ("trip_for_another_person", T.BooleanType(), False),
    ("ticket_number", T.StringType(), False),
    ("currency_amount", T.IntegerType(), False),
    ("amount", T.IntegerType(), True),
    ("bs_partner_bonus_type_id", T.StringType(), False),
    ("express_service_class_id", T.IntegerType(), False),
    ("date_to_cancelled", T.TimestampNTZType(), False),
    ("prolongable", T.BooleanType(), False),
    ("active_by_trips", T.BooleanType(), False),
    ("is_empty", T.BooleanType(), False),
    ("amount_calculation", T.StringType(), False),
    ("distance", T.IntegerType(), False),
    ("addition_amount", T.IntegerType(), False),
    ("operation_doc_type_id", T.StringType(), False),
    ("is_merged", T.BooleanType(), False),
    ("merged_date", T.DateType(), False),
    ("created_at", T.TimestampNTZType(), False),
    ("ingested_at", T.TimestampNTZType(), False),
]

LEDGER_FIELDS: list[str] = [name for name, _, _ in LEDGER_COLUMNS]
LEDGER_TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in LEDGER_COLUMNS}

# Columns the ledger declares NOT NULL in its table definition.
LEDGER_DECLARED_REQUIRED: list[str] = [name for name, _, req in LEDGER_COLUMNS if req]

# Columns a loaded ledger row must carry: the declared ones plus the id and the
# two timestamps the writers always set.
LEDGER_REQUIRED: list[str] = [
    "id", "bs_profile_id", "accounted_for_bs_profile_id", "bonus_type_id",
    "action_source_id", "doc_to_track_type_id", "doc_to_track_id", "amount",
    "created_at", "ingested_at",
]

# Strings a decoded outbox payload must carry; missing ones become ''.
LEDGER_REQUIRED_STRINGS: list[str] = [
    "id", "bs_profile_id", "accounted_for_bs_profile_id", "bonus_type_id",
    "action_source_id", "doc_to_track_type_id", "doc_to_track_id",
]


def ledger_schema(declared_nullability: bool = False) -> T.StructType:
    """The ledger schema; all columns nullable unless ``declared_nullability``."""
    return T.StructType([
        T.StructField(name, dtype, not (declared_nullability and req))
        for name, dtype, req in LEDGER_COLUMNS
    ])


KEY_REGISTRY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name_of_uniqueness", T.StringType()),
    T.StructField("key_fields_hash", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("saga_id", T.StringType()),
])

AMOUNT_CHECKS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("amount", T.DecimalType(20, 2)),
    T.StructField("saga_id", T.StringType()),
])

SAGA_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WRITE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("saga_id", T.StringType()),
    T.StructField("registrar_type_id", T.StringType()),
    T.StructField("registrar_id", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("bs_profile_id", T.StringType()),
    T.StructField("accounted_for_bs_profile_id", T.StringType()),
    T.StructField("bonus_type_id", T.StringType()),
])

BROKER_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("delivery_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The ingest tables a deployment needs, with their declared schemas.
INGEST_TABLES: dict[str, T.StructType] = {
    "bonus_registry": ledger_schema(),
    "outbox": OUTBOX_SCHEMA,
    "key_registry": KEY_REGISTRY_SCHEMA,
    "amount_checks": AMOUNT_CHECKS_SCHEMA,
    "saga_log": SAGA_LOG_SCHEMA,
}

# Uniqueness constraint name under which request keys are claimed.
REGISTRAR_UNIQUE = "registrar_unique"
