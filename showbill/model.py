"""The data model: six stored tables with constraints, three request logs, the bulk import feed and migrated copies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
NUMBER = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()

# The two gig statuses that jobs write, and the price type of an adult ticket.
GOING_AHEAD = "GoingAhead"
CANCELLED = "Cancelled"
ADULT = "A"

# There is no customer table; customers are identified by an exact match on these two ticket columns.
CUSTOMER = ("customername", "customeremail")

# Sort key for performances within a gig.
RUNNING_ORDER = ("ontime", "duration", "actid")


@dataclass(frozen=True)
class Field:
    """A required column of a stored table and its constraints."""

    type: DataType
    minimum: int | None = None
    max_length: int | None = None
    parent: str | None = None

    def out_of_range(self, value: Column) -> Column:
        return F.lit(False) if self.minimum is None else value < self.minimum

    def too_long(self, value: Column) -> Column:
        return (
            F.lit(False)
            if self.max_length is None
            else F.length(value) > self.max_length
        )

    def accepts(self, value: Column) -> Column:
        """Return whether the value passes the not-null, range and length checks. The result is never null."""
        return value.isNotNull() & ~self.out_of_range(value) & ~self.too_long(value)


STORED_TABLES: dict[str, dict[str, Field]] = {
    "venue": {
        "venueid": Field(ID),
        "venuename": Field(TEXT, max_length=100),
        "hirecost": Field(NUMBER, minimum=0),
        "capacity": Field(NUMBER, minimum=0),
    },
    "act": {
        "actid": Field(ID),
        "actname": Field(TEXT, max_length=100),
        "genre": Field(TEXT, max_length=20),
        "members": Field(NUMBER, minimum=1),
        "standardfee": Field(NUMBER, minimum=0),
    },
    "gig": {
        "gigid": Field(ID),
        "venueid": Field(ID),
        "gigtitle": Field(TEXT, max_length=100),
        "gigdate": Field(TIME),
        "gigstatus": Field(TEXT, max_length=10),
    },
    "act_gig": {
        "actid": Field(ID, parent="act"),
        "gigid": Field(ID, parent="gig"),
        "actfee": Field(NUMBER, minimum=0),
        "ontime": Field(TIME),
        "duration": Field(NUMBER, minimum=0),
    },
    "gig_ticket": {
        "gigid": Field(ID, parent="gig"),
        "pricetype": Field(TEXT, max_length=2),
        "cost": Field(NUMBER, minimum=0),
    },
    "ticket": {
        "ticketid": Field(ID),
        "gigid": Field(ID),
        "pricetype": Field(TEXT, max_length=2),
        "cost": Field(NUMBER, minimum=0),
        "customername": Field(TEXT, max_length=100),
        "customeremail": Field(TEXT, max_length=100),
    },
}

# Performances and prices have no primary key, so duplicate rows are allowed in those tables.
PRIMARY_KEYS = {
    "venue": "venueid",
    "act": "actid",
    "gig": "gigid",
    "ticket": "ticketid",
}

# Maps each parent table to the tables that reference it. A foreign key has the same name as the parent's primary key.
CHILD_TABLES = {
    parent: children
    for parent in PRIMARY_KEYS
    if (
        children := [
            table
            for table, fields in STORED_TABLES.items()
            if any(f.parent == parent for f in fields.values())
        ]
    )
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    **{
        table: _build_schema(**{name: field.type for name, field in fields.items()})
        for table, fields in STORED_TABLES.items()
    },
    "gig_request": _build_schema(
        seq=ID,
        venuename=TEXT,
        gigtitle=TEXT,
        lineup=ArrayType(
            _build_schema(actid=ID, actfee=NUMBER, ontime=TIME, duration=NUMBER)
        ),
        adult_price=NUMBER,
        requested_at=TIME,
    ),
    "booking_request": _build_schema(
        seq=ID,
        gigid=ID,
        customername=TEXT,
        customeremail=TEXT,
        pricetype=TEXT,
        requested_at=TIME,
    ),
    "cancel_request": _build_schema(seq=ID, gigid=ID, actname=TEXT, requested_at=TIME),
    "import_line": _build_schema(lineid=ID, tablename=TEXT, payload=TEXT),
}

# The request logs, in the order used to process requests with the same `seq`.
REQUEST_TABLES = ("gig_request", "booking_request", "cancel_request")

# Tables in which each row belongs to a single gig.
TABLES_WITH_GIGID = tuple(
    table for table, schema in SCHEMAS.items() if "gigid" in schema.names
)

# A migration produces a copy of each stored table, with row numbers and no constraints.
MIGRATED_TABLES = {table: f"migrated_{table}" for table in STORED_TABLES}
SCHEMAS |= {
    copy: StructType([StructField("rowno", ID), *SCHEMAS[table]])
    for table, copy in MIGRATED_TABLES.items()
}
