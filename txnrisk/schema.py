"""Schemas for transaction records and related tables."""

# The ten fields of a transaction record, in file order. All are nullable, and no combination is a unique key.
FIELD_TYPES = {
    "address": "string",
    "year": "int",
    "day": "int",
    "length": "int",
    "weight": "double",
    "count": "int",
    "looped": "int",
    "neighbors": "int",
    "income": "double",
    "label": "string",
}
FIELDS = tuple(FIELD_TYPES)

# Model input columns, in feature vector order.
FEATURES = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type != "string"
)

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
TRANSACTION_SCHEMA = f"txn_id bigint, {RECORD_SCHEMA}"
LINE_SCHEMA = "file_name string, line_no bigint, line string"
MESSAGE_KEY = ("partition_id", "msg_offset")
MESSAGE_KEY_SCHEMA = "partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, sent_at timestamp, value binary"
SCORE_SCHEMA = (
    "score_id bigint, scored_at timestamp, model_name string, address string, label string, "
    "probability array<double>"
)
