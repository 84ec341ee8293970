"""Table specs: the ledger's bulk and realistic generators and the benchmark tables.

Time ranges are resolved from one explicit ``as_of`` per run: "past" is
2020-01-01 up to ``as_of``, "future" is ``as_of`` up to a year later. The
clock is never read, so a seed always reproduces the same rows.
"""

from __future__ import annotations

import datetime as dt

from ledgerforge.functions.generators import (
    ALPHANUMERIC, Boolean, Choice, ColumnSpec, Constant, CopyOf, DateTime, JsonObject, RandomFloat,
    RandomInt, RandomString, Sequence, TableSpec, Uuid,
)

DEFAULT_AS_OF = "2026-01-01 00:00:00"
PAST_START = "2020-01-01 00:00:00"

# Document types a ledger row is registered by (the bulk loader's 13 values).
DOCUMENT_TYPES = (
    "bsBonusReceiveForTrip",
    "bsRecoveryRequestDoc",
    "bsTripForBonusDoc",
    "bsBonusDocument",
    "bsCustomTransaction",
    "bsCharityDocument",
    "bsExpirationDocument",
    "bsReturnDocument",
    "bsSurveyDoc",
    "bsCompensationDoc",
    "bsSouvenirRequest",
    "bsAdvanceDoc",
    "bsReturnAdvanceDoc",
)
# Bonus types, action sources, carriers and operation document types of the bulk loader.
BONUS_TYPES = ("premial", "qualification")
ACTION_SOURCES = ("operator", "auto")
CARRIERS = ("fpk", "tver", "rzd")
OPERATION_DOC_TYPES = ("operation_transfer", "operation_status_assignment", "operation_manual_bonus")

STATUSES = ("active", "pending", "inactive")


def _as_datetime(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime.combine(as_of, dt.time())
    return dt.datetime.fromisoformat(str(as_of))


def past(as_of) -> DateTime:
    return DateTime(PAST_START, _as_datetime(as_of))


def future(as_of) -> DateTime:
    start = _as_datetime(as_of)
    return DateTime(start, start + dt.timedelta(days=365))


def recent(as_of, days: int = 30) -> DateTime:
    end = _as_datetime(as_of)
    return DateTime(end - dt.timedelta(days=days), end)


def _c(name, type_, gen, p=0.0):
    return ColumnSpec(name, type_, gen, nullable=p > 0, null_probability=p)


def ledger_bulk_spec(as_of=DEFAULT_AS_OF) -> TableSpec:
    """The sparse bulk ledger: per-column NULL rates and value domains of the mass loader."""
    uuid, past_, future_ = Uuid(), past(as_of), future(as_of)
    alnum = ALPHANUMERIC
    return TableSpec("bonus_registry", (
        _c("id", "string", uuid),
        _c("date", "timestamp_ntz", past_, 0.2),
        _c("registrar_type_id", "string", Choice(DOCUMENT_TYPES), 0.2),
        _c("registrar_id", "string", uuid, 0.2),
        _c("row", "int", RandomInt(1, 10), 0.2),
        _c("manager_id", "int", RandomInt(1, 1000), 0.3),
        _c("bs_profile_id", "string", uuid),
        _c("accounted_for_bs_profile_id", "string", uuid),
        _c("first_name", "string", uuid, 0.4),
        _c("first_name_latin", "string", uuid, 0.4),
        _c("last_name", "string", uuid, 0.4),
        _c("last_name_latin", "string", uuid, 0.4),
        _c("departure_id", "int", RandomInt(1, 100), 0.5),
        _c("arrival_id", "int", RandomInt(1, 100), 0.5),
        _c("departure_date", "date", past_, 0.5),
        _c("currency_entry_id", "int", RandomInt(1, 10), 0.5),
        _c("bonus_type_id", "string", Choice(BONUS_TYPES)),
        _c("action_source_id", "string", Choice(ACTION_SOURCES)),
        _c("bs_bonus_ticket_id", "string", uuid, 0.8),
        _c("validity_time", "int", RandomInt(30, 365), 0.6),
        _c("date_of_expire", "date", future_, 0.6),
        _c("car_type_id", "string", RandomString(5, 10, alnum), 0.8),
        _c("express_carrier_id", "int", RandomInt(1, 50), 0.7),
        _c("carrier_id", "string", Choice(CARRIERS), 0.6),
        _c("bs_partner_id", "int", RandomInt(1, 20), 0.7),
        _c("bs_train_number_id", "string", RandomString(5, 15, alnum), 0.8),
        _c("bs_tourism_train_id", "string", RandomString(5, 15, alnum), 0.8),
        _c("accounted_in_calculation", "boolean", Boolean(), 0.7),
        _c("cancelled", "boolean", Boolean(), 0.7),
        _c("bs_quota_id", "int", RandomInt(1, 100), 0.8),
        _c("doc_to_track_type_id", "string", Choice(DOCUMENT_TYPES)),
        _c("doc_to_track_id", "string", uuid),
        _c("doc_to_track_date", "date", past_, 0.5),
        _c("active_date", "date", past_, 0.7),
        _c("trip_for_another_person", "boolean", Boolean(), 0.7),
        _c("ticket_number", "string", RandomString(10, 20, alnum), 0.8),
        _c("currency_amount", "int", RandomInt(100, 10000), 0.8),
        _c("amount", "int", RandomInt(-1000, 10000)),
        _c("bs_partner_bonus_type_id", "string", RandomString(5, 15, alnum), 0.8),
        _c("express_service_class_id", "int", RandomInt(1, 5), 0.8),
        _c("date_to_cancelled", "timestamp_ntz", future_, 0.9),
        _c("prolongable", "boolean", Boolean(), 0.7),
        _c("active_by_trips", "boolean", Boolean(), 0.7),
        _c("is_empty", "boolean", Boolean(), 0.7),
        _c("amount_calculation", "string", uuid, 0.7),
        _c("distance", "int", RandomInt(100, 5000), 0.7),
        _c("addition_amount", "int", RandomInt(10, 500), 0.8),
        _c("operation_doc_type_id", "string", Choice(OPERATION_DOC_TYPES), 0.3),
        _c("is_merged", "boolean", Boolean(), 0.7),
        _c("merged_date", "date", past_, 0.9),
        _c("created_at", "timestamp_ntz", past_),
        _c("ingested_at", "timestamp_ntz", Constant(str(_as_datetime(as_of)))),
    ), "Sparse bulk ledger rows")


def ledger_checked_spec(least_amount: int = 0, as_of=DEFAULT_AS_OF) -> TableSpec:
    """Bulk ledger rows whose key is never NULL and whose amount starts at ``least_amount``."""
    bulk = ledger_bulk_spec(as_of).replace(amount=RandomInt(least_amount, 10000))
    key = ("registrar_type_id", "registrar_id", "row")
    return TableSpec(bulk.name, tuple(
        ColumnSpec(c.name, c.type, c.generator) if c.name in key else c for c in bulk.columns))


# Calculation methods named in a realistic row's amount_calculation JSON.
CALCULATION_METHODS = ("fixed", "percent", "tier", "promo")


def ledger_realistic_spec(as_of=DEFAULT_AS_OF) -> TableSpec:
    """Realistic rows: recent dates, expiry within a year, JSON calculations, equal profile columns.

    Person-name columns are placeholders here; ``scenarios.ledger_realistic``
    fills them from a name dictionary.
    """
    bulk = ledger_bulk_spec(as_of)
    recent_, future_ = recent(as_of), future(as_of)
    calc = JsonObject((("method", Choice(CALCULATION_METHODS)), ("value", RandomInt(1, 10000))))
    replaced = bulk.replace(
        date=recent_, departure_date=recent_, doc_to_track_date=recent_, active_date=recent_,
        merged_date=recent_, date_of_expire=future_, date_to_cancelled=future_,
        amount=RandomInt(100, 10000), amount_calculation=calc,
        accounted_for_bs_profile_id=CopyOf("bs_profile_id"),
    )
    cols = tuple(c for c in replaced.columns if c.name not in ("created_at", "ingested_at"))
    return TableSpec("bonus_registry", cols, "Realistic ledger rows")


def simple_spec(as_of=DEFAULT_AS_OF) -> TableSpec:
    """The five-column benchmark table."""
    return TableSpec("simple", (
        _c("id", "bigint", Sequence()),
        _c("name", "string", RandomString(10)),
        _c("value", "double", RandomFloat(0, 1000, 2)),
        _c("status", "string", Choice(STATUSES)),
        _c("created_at", "timestamp_ntz", past(as_of)),
    ))


def departments_spec() -> TableSpec:
    return TableSpec("departments", (
        _c("id", "bigint", Sequence()),
        _c("name", "string", RandomString(12)),
        _c("budget", "double", RandomFloat(100000, 10000000, 2)),
    ))


def sample_spec() -> TableSpec:
    """A small test spec: id sequence, random name, value, category and a constant flag."""
    return TableSpec("test_samples", (
        _c("id", "bigint", Sequence()),
        _c("name", "string", RandomString(10)),
        _c("value", "double", RandomFloat(0, 1000, 2)),
        _c("category", "string", Choice(("A", "B", "C"))),
        _c("active", "boolean", Constant(True)),
    ))


# Registrar types of the dense ledger scenario.
DENSE_REGISTRAR_TYPES = ("TYPE_1", "TYPE_2", "TYPE_3", "TYPE_4", "TYPE_5")


def ledger_dense_spec(as_of=DEFAULT_AS_OF) -> TableSpec:
    """A dense ledger (no NULLs) with a float amount; person names are filled from a dictionary.

    Every datetime runs from 2020-01-01 to ``as_of``; codes are lowercase hex.
    """
    when = past(as_of)
    flag = Choice((True, False))
    cols = [
        ("id", "string", Uuid()),
        ("registrar_type_id", "string", Choice(DENSE_REGISTRAR_TYPES)),
        ("registrar_id", "string", RandomString(10)),
        ("row", "int", RandomInt(1, 1000)),
        ("amount", "double", RandomFloat(0, 10000, 2)),
        ("created_at", "timestamp_ntz", when),
        ("date", "timestamp_ntz", when),
        ("manager_id", "int", RandomInt(1, 1000)),
        ("bs_profile_id", "string", RandomString(10)),
        ("accounted_for_bs_profile_id", "string", RandomString(10)),
        ("first_name", "string", Constant("")),
        ("first_name_latin", "string", Constant("")),
        ("last_name", "string", Constant("")),
        ("last_name_latin", "string", Constant("")),
        ("departure_id", "int", RandomInt(1, 100)),
        ("arrival_id", "int", RandomInt(1, 100)),
        ("departure_date", "timestamp_ntz", when),
        ("currency_entry_id", "int", RandomInt(1, 10)),
        ("bonus_type_id", "string", RandomString(8)),
        ("action_source_id", "string", RandomString(8)),
        ("bs_bonus_ticket_id", "string", RandomString(12)),
        ("validity_time", "int", RandomInt(30, 365)),
        ("date_of_expire", "timestamp_ntz", when),
        ("car_type_id", "string", RandomString(5)),
        ("express_carrier_id", "int", RandomInt(1, 50)),
        ("carrier_id", "string", RandomString(8)),
        ("bs_partner_id", "int", RandomInt(1, 100)),
        ("bs_train_number_id", "string", RandomString(10)),
        ("bs_tourism_train_id", "string", RandomString(10)),
        ("accounted_in_calculation", "boolean", flag),
        ("cancelled", "boolean", flag),
        ("bs_quota_id", "int", RandomInt(1, 1000)),
        ("doc_to_track_type_id", "string", RandomString(5)),
        ("doc_to_track_id", "string", RandomString(10)),
        ("doc_to_track_date", "timestamp_ntz", when),
        ("active_date", "timestamp_ntz", when),
        ("trip_for_another_person", "boolean", flag),
        ("ticket_number", "string", RandomString(15)),
        ("currency_amount", "int", RandomInt(100, 10000)),
        ("bs_partner_bonus_type_id", "string", RandomString(8)),
        ("express_service_class_id", "int", RandomInt(1, 5)),
        ("date_to_cancelled", "timestamp_ntz", when),
        ("prolongable", "boolean", flag),
        ("active_by_trips", "boolean", flag),
        ("is_empty", "boolean", flag),
        ("amount_calculation", "string", RandomString(20)),
        ("distance", "int", RandomInt(100, 5000)),
        ("addition_amount", "int", RandomInt(0, 1000)),
        ("operation_doc_type_id", "string", RandomString(5)),
        ("is_merged", "boolean", flag),
        ("merged_date", "timestamp_ntz", when),
    ]
    return TableSpec("bonus_registry_dense", tuple(ColumnSpec(n, t, g) for n, t, g in cols))
