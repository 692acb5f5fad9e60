"""Declared schemas of the delivered tables and of the activity rows made from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DAY = DateType()
INSTANT = TimestampType()
# Money is decimal so that a sum does not depend on the order of its terms.
AMOUNT = DecimalType(28, 8)
TOTAL = DecimalType(38, 8)

# A column of one of these names has the same type in every table.
COLUMN_TYPES = {
    "id": BIGINT,
    "event_timestamp": INSTANT,
    "user_id": TEXT,
    "amount": AMOUNT,
    "interface": TEXT,
    "currency": TEXT,
    "tx_status": TEXT,
    "login_type": TEXT,
    "event_name": TEXT,
}


def struct(**types: DataType) -> StructType:
    """A schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def standard(*names: str) -> StructType:
    """A schema of well-known columns."""
    return struct(**{name: COLUMN_TYPES[name] for name in names})


USERS = standard("user_id")
EVENT = standard("id", "event_timestamp", "user_id", "event_name")
DEPOSIT = standard(
    "id", "event_timestamp", "user_id", "amount", "currency", "tx_status"
)
WITHDRAWAL = standard(
    "id", "event_timestamp", "user_id", "amount", "interface", "currency", "tx_status"
)

BY_TABLE = {
    "USERS": USERS,
    "EVENT": EVENT,
    "DEPOSIT": DEPOSIT,
    "WITHDRAWAL": WITHDRAWAL,
    "REFUND": DEPOSIT,
    "BONUS": DEPOSIT,
}

# A clean deposit, withdrawal or login. ``seq`` is its place in the arrival order of its own table.
ACTIVITY = struct(seq=BIGINT, **COLUMN_TYPES)

# One landed answer to an order-book request; ``status`` is the HTTP status.
RESPONSE = struct(seq=BIGINT, captured_at=INSTANT, book=TEXT, status=INT, body=TEXT)
