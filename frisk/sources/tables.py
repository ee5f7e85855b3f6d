"""Reading the source tables.

Every job takes the folder that holds the tables (``<name>.parquet`` per table) and reads only the columns it
uses; Catalyst prunes the Parquet scan to those columns and pushes filters into it.

Delivery is at-least-once: in charges, payment_intents and checkouts a row delivered twice is an identical copy
with the same ``id``.  :func:`unique_by_id` removes such copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = ("customers", "checkouts", "charges", "payment_intents", "addresses", "stores")
FACT_TABLES = ("charges", "payment_intents", "checkouts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table as delivered (repeats included)."""
    return spark.read.parquet(table_path(data_dir, name))


def unique_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: repeated deliveries are identical copies, so any one of them may stay."""
    return df.dropDuplicates([key])


def read_unique(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A fact table with repeated deliveries removed."""
    return unique_by_id(read_table(spark, data_dir, name))


def customer_emails(customers: DataFrame) -> DataFrame:
    """(customer id, email) for customers whose email is known; ids are unique in customers."""
    return customers.where(F.col("email").isNotNull()).select(F.col("id").alias("_cust_id"), "email")


def attach_email(df: DataFrame, customers: DataFrame, customer_col: str = "customer") -> DataFrame:
    """Inner-join the customer's email by exact id; rows with null/unknown customer or null email drop out.

    The join is an equi-join on the customer id.  Spark broadcasts the customer side only when its measured size
    is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled by the id.
    """
    emails = customer_emails(customers)
    return df.join(emails, df[customer_col] == emails["_cust_id"], "inner").drop("_cust_id")


# Declared schemas of the source tables, for reading text exports (never inferred).
SCHEMAS = {
    "customers": "id string, email string, created timestamp, fiscal_code string, gender string, birth_date string, "
                 "birth_province string, birth_country string, birth_continent string, residential_address_id string, "
                 "shipping_address_id string, dunning_days double, "
                 "card_owner_names_card_owner_names_match_score double, doc_name_email_match_score double, "
                 "email_emails_match_score double, account_card_names_match_score double, high_end_count bigint, "
                 "high_end_rate double",
    "checkouts": "id string, created timestamp, status string, payment_intent string, mode string, customer string, "
                 "subscription_value double, grade string, store_id string, sku string, has_linked_products boolean, "
                 "has_vetrino boolean, has_protezione_totale boolean, has_protezione_furto boolean, "
                 "product_description string, category string, condition string",
    "payment_intents": "id string, amount double, amount_received double, canceled_at timestamp, "
                       "cancellation_reason string, created timestamp, customer string, latest_charge string, "
                       "status string, payment_error_code string, subscription_value double, n_failures int",
    "charges": "id string, created timestamp, customer string, failure_code string, paid boolean, "
               "payment_intent string, status string, email string, is_recurrent boolean, outcome_status string, "
               "outcome_risk string, outcome_risk_level string, outcome_risk_score double, outcome_type string, "
               "card_fingerprint string, card_brand string, card_funding string, card_issuer string, "
               "card_cvc_check string",
    "addresses": "id string, locality string, city string, state string, administrative_area_level_1 string, "
                 "country string, postal_code string",
    "stores": "idx bigint, name string, store_id string, partner_name string, store_name string, address string, "
              "zip string, state string, province string, area string",
}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source table exported as headed CSV, read with its declared schema.

    A leading unnamed index column (as some exports carry) is matched by the ``idx`` field of ``stores`` or,
    for other tables, dropped when the file has one more column than the schema.  Timestamps may carry a
    ``+00:00`` offset or none (read as UTC under the session time zone).
    """
    schema = SCHEMAS[name]
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    header = reader.csv(path).columns
    if name != "stores" and len(header) == len(schema.split(",")) + 1:
        df = reader.schema(f"_index string, {schema}").csv(path).drop("_index")
    else:
        df = reader.schema(schema).csv(path)
    return df


def read_blacklist_json(spark: SparkSession, path: str) -> DataFrame:
    """Blocked-email documents stored as JSON objects ``{"emails": [...]}`` (one document per file)."""
    docs = spark.read.option("multiLine", True).schema("emails array<string>").json(path)
    return docs.select(F.xxhash64(F.input_file_name()).alias("doc_id"), F.current_timestamp().alias("loaded_at"),
                       F.coalesce("emails", F.array().cast("array<string>")).alias("emails"))
