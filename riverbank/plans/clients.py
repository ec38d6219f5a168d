"""Client records: nested documents landed as JSON, one folder per batch.

Flat client rows are shaped into five nested groups and written as JSON
Lines under ``batch=<yyyyMMdd_HHmmss>`` folders.  Landing overwrites only
the batch folders present in the new data (dynamic partition overwrite),
so a batch landed again is replaced while other batches stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.scalars import batch_label
from riverbank.session import run_dir, use_utc
from riverbank.sources.files import read_json_documents, read_source

# Nested group -> (field name, flat column) pairs.
CLIENT_GROUPS = {
    "personal_info": [
        ("name", "name"), ("last_name", "last_name"), ("username", "username"), ("birthday", "birthday"),
        ("email", "email"), ("telephone_number", "telephone_number"), ("is_active", "is_active"),
        ("verified", "verified"),
    ],
    "address": [("country", "country"), ("city", "city"), ("street", "street"), ("postal_code", "postal_code")],
    "company": [("name", "company_name"), ("type", "company_type")],
    "finance": [("bank", "bank"), ("bank_account", "bank_account")],
    "metadata": [("registration_date", "registration_date")],
}
DOCUMENT_SCHEMA = (
    "record_id bigint, "
    "personal_info struct<name:string,last_name:string,username:string,birthday:string,email:string,"
    "telephone_number:string,is_active:boolean,verified:boolean>, "
    "address struct<country:string,city:string,street:string,postal_code:string>, "
    "company struct<name:string,type:string>, "
    "finance struct<bank:string,bank_account:string>, "
    "metadata struct<registration_date:string>, "
    "batch string"
)
BATCH_COLUMN = "batch"
BATCH_FILE_NAME = r"clients_data_([0-9]{8}_[0-9]{6})\.json"


def nest_clients(flat: DataFrame, id_column: str = "record_id", keep: list[str] | None = None) -> DataFrame:
    """Shape flat client columns into the nested document groups.

    ``keep`` lists flat columns carried along unchanged.
    """
    groups = [
        F.struct(*[F.col(column).alias(field) for field, column in fields]).alias(group)
        for group, fields in CLIENT_GROUPS.items()
    ]
    return flat.select(F.col(id_column), *groups, *(keep or []))


def land_batches(documents: DataFrame, root: str) -> None:
    """Write documents as JSON Lines under ``root/batch=<name>``.

    Only the batch folders present in ``documents`` are replaced.  NULL
    attributes are written as JSON null.  Rows are gathered by batch first, so
    there are few files; a large batch is still split over several tasks.
    """
    (
        documents.hint("rebalance", BATCH_COLUMN).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy(BATCH_COLUMN)
        .json(root)
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document, with its batch name (JSON Lines, not one array)."""
    df = read_json_documents(spark, root, DOCUMENT_SCHEMA, multiline=False)
    return df.select("record_id", BATCH_COLUMN, *CLIENT_GROUPS)


def land_clients(flat: DataFrame, root: str, batch_time: str = "batch_time") -> DataFrame:
    """Nest the clients, name each batch by its time and land it."""
    docs = nest_clients(flat, keep=[batch_label(batch_time).alias(BATCH_COLUMN)])
    land_batches(docs, root)
    return read_landed(flat.sparkSession, root)


def read_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Client documents from files that each hold one JSON array, however it is printed.

    ``batch`` is the time in the file's name, ``clients_data_<time>.json``.
    """
    schema = DOCUMENT_SCHEMA.removesuffix(", batch string")
    name = F.regexp_extract("_metadata.file_path", BATCH_FILE_NAME, 1)
    return read_json_documents(spark, root, schema, multiline=True).select("*", name.alias(BATCH_COLUMN))


def client_directory(documents: DataFrame) -> DataFrame:
    """The latest record of each username as flat columns, and how many records it has.

    Latest means the greatest batch, then the greatest ``record_id``.  Its NULL
    attributes stay NULL.  The maximum is taken in every task first, so a name
    with very many records is never gathered.
    """
    flat = [F.col(f"latest.{group}.{field}").alias(column)
            for group, fields in CLIENT_GROUPS.items() for field, column in fields if column != "username"]
    latest = F.max(F.struct(BATCH_COLUMN, "record_id", *CLIENT_GROUPS)).alias("latest")
    return documents.groupBy(F.col("personal_info.username").alias("username")).agg(
        latest, F.count(F.lit(1)).alias("records")).select(
        "username", "latest.record_id", f"latest.{BATCH_COLUMN}", *flat, "records")


def clients_batch_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land every client batch and read the landing back."""
    use_utc(spark)
    root = root or run_dir(spark, "clients_landing")
    return land_clients(read_source(spark, source_dir, "client_profiles"), root)
