"""Fixed layouts: the customer record, the broker frame and the six target tables.

Tables are described once, as data, so that the split, the conformance checks and the writers
all read the same description.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Topic that carries the customer feed.
FEED_TOPIC = "telco.customer-profiles"

# The customer record: customer_id plus six structs, 24 nullable leaves.
RECORD_STRUCTS: list[tuple[str, list[tuple[str, T.DataType]]]] = [
    ("personal_info", [("age", T.IntegerType()), ("gender", T.StringType()), ("location", T.StringType())]),
    ("subscription", [("plan_type", T.StringType()), ("tenure_months", T.IntegerType()),
                      ("monthly_charges", T.DoubleType()), ("billing_cycle", T.StringType())]),
    ("usage", [("total_call_minutes", T.IntegerType()), ("data_usage_gb", T.DoubleType()),
               ("num_sms_sent", T.IntegerType()), ("streaming_services", T.StringType()),
               ("roaming_usage", T.DoubleType())]),
    ("customer_support", [("customer_service_calls", T.IntegerType()), ("customer_feedback_score", T.DoubleType()),
                          ("network_quality_score", T.DoubleType())]),
    ("payments", [("payment_method", T.StringType()), ("payment_failures", T.IntegerType()),
                  ("discount_applied", T.DoubleType())]),
    ("additional_features", [("device_type", T.StringType()), ("multiple_lines", T.StringType()),
                             ("family_plan", T.StringType()), ("premium_support", T.StringType()),
                             ("churn", T.IntegerType())]),
]

RECORD_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.IntegerType())]
    + [T.StructField(name, T.StructType([T.StructField(n, t) for n, t in leaves])) for name, leaves in RECORD_STRUCTS]
)

# Leaf name -> (struct or None, type). Leaf names are unique across the record.
LEAVES: dict[str, tuple[str | None, T.DataType]] = {"customer_id": (None, T.IntegerType())}
for _struct, _leaves in RECORD_STRUCTS:
    for _name, _type in _leaves:
        LEAVES[_name] = (_struct, _type)
LEAF_NAMES: list[str] = list(LEAVES)

# Spark's Kafka source frame.
KAFKA_FRAME_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Spark's binaryFile frame, one row per landing file.
FILE_FRAME_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Parse statuses of a message.
OK = "ok"
EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"

# Rejection reasons, in order of precedence for one table row.
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"


@dataclass(frozen=True)
class ColumnSpec:
    """One loaded column.

    leaf: record leaf it comes from. convert: how the split turns the leaf into the column
    ("as_is", "yes_flag", "churn_flag", "discount_flag", "truncate"). db_type: the stored type,
    ("varchar", n), ("decimal", p, s), ("int",) or ("boolean",); conformance follows it.
    """

    name: str
    leaf: str
    convert: str = "as_is"
    db_type: tuple = ()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    id_column: str | None = None          # surrogate key column of a child table
    defaults: tuple[tuple[str, str], ...] = field(default=())  # (column, "load_ts" | "load_date" | "null_date")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def stored_type(column: ColumnSpec) -> str:
    """The Spark type of a stored column."""
    kind, *size = column.db_type
    return {"varchar": "string", "decimal": "decimal({},{})"}.get(kind, kind).format(*size)


def _c(name, convert="as_is", db_type=()):
    return ColumnSpec(name, name, convert, db_type)


CUSTOMERS = TableSpec(
    "customers",
    (_c("customer_id", db_type=("int",)), _c("age", db_type=("int",)),
     _c("gender", db_type=("varchar", 10)), _c("location", db_type=("varchar", 50))),
    defaults=(("created_at", "load_ts"),),
)

CHILD_TABLES: tuple[TableSpec, ...] = (
    TableSpec("subscriptions",
              (_c("customer_id", db_type=("int",)), _c("plan_type", db_type=("varchar", 50)),
               _c("tenure_months", db_type=("int",)), _c("monthly_charges", db_type=("decimal", 10, 2)),
               _c("billing_cycle", db_type=("varchar", 20))),
              id_column="subscription_id", defaults=(("start_date", "null_date"),)),
    TableSpec("usage_data",
              (_c("customer_id", db_type=("int",)), _c("total_call_minutes", db_type=("int",)),
               _c("data_usage_gb", db_type=("decimal", 10, 2)), _c("num_sms_sent", db_type=("int",)),
               _c("streaming_services", "yes_flag", ("boolean",)), _c("roaming_usage", db_type=("decimal", 10, 2))),
              id_column="usage_id", defaults=(("usage_month", "load_date"),)),
    TableSpec("customer_support",
              (_c("customer_id", db_type=("int",)), _c("customer_service_calls", db_type=("int",)),
               _c("customer_feedback_score", "truncate", ("int",)),
               _c("network_quality_score", db_type=("decimal", 3, 1))),
              id_column="support_id", defaults=(("interaction_date", "load_date"),)),
    TableSpec("payments",
              (_c("customer_id", db_type=("int",)), _c("payment_method", db_type=("varchar", 30)),
               _c("payment_failures", db_type=("int",)), _c("discount_applied", "discount_flag", ("boolean",))),
              id_column="payment_id", defaults=(("payment_date", "load_date"),)),
    TableSpec("additional_features",
              (_c("customer_id", db_type=("int",)), _c("device_type", db_type=("varchar", 30)),
               _c("multiple_lines", "yes_flag", ("boolean",)), _c("family_plan", "yes_flag", ("boolean",)),
               _c("premium_support", "yes_flag", ("boolean",)), _c("churn", "churn_flag", ("boolean",))),
              id_column="feature_id"),
)

TABLES: tuple[TableSpec, ...] = (CUSTOMERS,) + CHILD_TABLES
TABLE_BY_NAME = {t.name: t for t in TABLES}
CHILD_NAMES = [t.name for t in CHILD_TABLES]
ERRORS_TABLE = "data_quality_errors"
WRITTEN_TABLES = [t.name for t in TABLES] + [ERRORS_TABLE]

# Slot of each table inside a message's id range, so that one message's rows never share an id.
TABLE_SLOT = {name: i for i, name in enumerate(WRITTEN_TABLES)}
ID_SLOTS = 8

# The nine flat export fields, in order.
FLAT_FIELDS = ["customer_id", "age", "gender", "location", "plan_type", "monthly_charges", "churn",
               "customer_service_calls", "customer_feedback_score"]

FLAT_SCHEMA = T.StructType([T.StructField(n, LEAVES[n][1]) for n in FLAT_FIELDS])

# Columns of the churn view, in order, with the table each comes from.
VIEW_COLUMNS: list[tuple[str, str]] = [
    ("customer_id", "customers"), ("age", "customers"), ("gender", "customers"), ("location", "customers"),
    ("plan_type", "subscriptions"), ("tenure_months", "subscriptions"), ("monthly_charges", "subscriptions"),
    ("total_call_minutes", "usage_data"), ("data_usage_gb", "usage_data"),
    ("customer_service_calls", "customer_support"), ("customer_feedback_score", "customer_support"),
    ("payment_failures", "payments"),
    ("device_type", "additional_features"), ("multiple_lines", "additional_features"),
    ("family_plan", "additional_features"), ("premium_support", "additional_features"),
    ("churn", "additional_features"),
]
