"""Column names and types of the click log."""

# Encoded ids of the client IP address, the advertised app, the device model, its OS version and
# the ad publisher.
ID_COLUMNS = ("ip", "app", "device", "os", "channel")

# 1 if the click led to an install, else 0. Score files use the same name for the probability.
LABEL = "is_attributed"

# Spark has no unsigned integers, so the ids use the next wider signed type.
COLUMN_TYPES = {
    "row_id": "bigint",
    "click_id": "bigint",
    "ip": "bigint",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp_ntz",
    "attributed_time": "timestamp_ntz",
    LABEL: "int",
}

# Columns read from labelled and unlabelled files. `attributed_time` is excluded to avoid label leakage.
LABELLED_COLUMNS = (*ID_COLUMNS, "click_time", LABEL)
UNLABELLED_COLUMNS = ("click_id", *ID_COLUMNS, "click_time")
