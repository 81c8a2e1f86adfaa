"""Fixed schemas of the raw snapshot files, the cleaned table and the keyed store."""

from __future__ import annotations

from pyspark.sql import types as T

# Customers file of one snapshot, as the source system defines it. The file's
# header spells names with underscores; binding is by position.
CUSTOMERS_FILE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# Accounts file of one snapshot.
ACCOUNTS_FILE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("type_of_account", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Named file schemas accepted by the CSV snapshot reader.
FILE_SCHEMAS = {"customers": CUSTOMERS_FILE, "accounts": ACCOUNTS_FILE}

# Raw snapshot tables: every delivered line, tagged with its snapshot.
CUSTOMER_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

ACCOUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("type_of_account", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The cleaned customer-account table, one row per joined account row.
CLEANED = T.StructType(
    [
        T.StructField("snapshot_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("type_of_account", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at_year", T.StringType()),
    ]
)

# The keyed account store. Key: (account_number, created_at_year).
STORE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("type_of_account", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at_year", T.LongType()),
        T.StructField("deleted_at", T.StringType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE.fields]
STORE_KEY = ["account_number", "created_at_year"]

# Staged rows: store columns tagged with the snapshot they came from.
STAGED = T.StructType([T.StructField("snapshot_id", T.IntegerType())] + STORE.fields)

# Change records of a keyed table, as a change stream delivers them.
CHANGE_RECORDS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_source", T.StringType()),
        T.StructField("approx_created_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField(
            "keys",
            T.StructType(
                [
                    T.StructField("account_number", T.StringType()),
                    T.StructField("created_at_year", T.LongType()),
                ]
            ),
        ),
        T.StructField("old_image", STORE),
        T.StructField("new_image", STORE),
    ]
)

CLUSTER_STATUS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("cluster_id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("state", T.StringType()),
                    T.StructField("message", T.StringType()),
                ]
            ),
        ),
    ]
)

SNAPSHOT_MANIFESTS = T.StructType(
    [
        T.StructField("snapshot_id", T.IntegerType()),
        T.StructField("customers_path", T.StringType()),
        T.StructField("accounts_path", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

PERSON_FEED_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Current account types; anything else is retired or malformed.
CURRENT_ACCOUNT_TYPES = ["checking", "forex", "retirement", "saving", "trading"]
