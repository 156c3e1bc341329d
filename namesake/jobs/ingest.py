"""Jobs that ingest deliveries and convert their rows into keyed, searchable records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesake.functions.text import as_json, build_content
from namesake.jobs.inputs import JobInputs, union_side_reports
from namesake.operators import keys
from namesake.plans.master import MasterTable
from namesake.plans.settings import DEFAULT_MASTER_TABLE, require
from namesake.runtime import repartition_if_small
from namesake.sources.datasets import ATTRIBUTES
from namesake.sources.deliveries import LINE_KEY


def read_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Convert each valid line of the incoming CSV files into a record's searchable text.

    With an explicit `schema`, only its columns are read, using its types and column order.
    """
    inputs = JobInputs(spark, data_dir, work_dir)
    delivery = inputs.incoming_delivery()
    delivery.quarantine(inputs.folder("quarantine/incoming"))
    if schema is None:
        df, values = delivery.records(), F.map_values("metadata")
    else:
        df = delivery.table(schema)
        values = F.array(
            *(df[name].cast("string") for name in df.drop(*LINE_KEY).columns)
        )
    n_values = F.size(F.array_compact(values))
    return df.select(
        *LINE_KEY, n_values.alias("n_values"), build_content([values]).alias("content")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column of every incoming CSV file from all its values."""
    return JobInputs(spark, data_dir).incoming_delivery().column_types()


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sanitized column name for each CSV header and flag name collisions."""
    inputs = JobInputs(spark, data_dir)
    reserved = ("id", "content")
    return union_side_reports(
        inputs.master_delivery().column_names(reserved),
        inputs.incoming_delivery().column_names(reserved),
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid data lines from the master and incoming deliveries, with the reason."""
    inputs = JobInputs(spark, data_dir, work_dir)
    quarantined = union_side_reports(
        inputs.master_delivery().quarantine(inputs.folder("quarantine/master")),
        inputs.incoming_delivery().quarantine(inputs.folder("quarantine/incoming")),
    )
    return quarantined.filter(F.col("line_no") > 0)


def ingest_master_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = DEFAULT_MASTER_TABLE,
) -> DataFrame:
    """Create or replace the master table from trusted CSV files, assigning keys to valid lines."""
    require(table=table)
    inputs = JobInputs(spark, data_dir, work_dir)
    master = MasterTable(spark, inputs.folder("master"), table)
    master.load(inputs.master_lines(), ATTRIBUTES)
    return master.read()


def write_master(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = DEFAULT_MASTER_TABLE,
) -> DataFrame:
    """Create or replace the master table from keyed records, and read it through the catalog."""
    require(table=table)
    inputs = JobInputs(spark, data_dir, work_dir)
    MasterTable(spark, inputs.folder("master"), table).replace(
        inputs.table("master_records")
    )
    return spark.table(table)


def append_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append newly delivered, unkeyed rows to the master table with new surrogate keys."""
    inputs = JobInputs(spark, data_dir, work_dir)
    master = inputs.master_table()
    is_existing = F.col("id") <= master.highest_key
    master.append(inputs.master_lines())
    previous_id = F.when(is_existing, F.col("id")).alias("previous_id")
    return master.read().select("id", previous_id, *LINE_KEY, "content")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic keys, starting at 1, to all revised master rows, including duplicates."""
    return keys.assign_ids(
        JobInputs(spark, data_dir).table("master_revision").drop("id"), "new_id"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the revised master before it is loaded."""
    return keys.check_primary_key(JobInputs(spark, data_dir).table("master_revision"))


def serialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a searchable text column to every master row."""
    return JobInputs(spark, data_dir).with_content("master_records")


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each incoming record to searchable text and JSON metadata for match evaluation."""
    return repartition_if_small(JobInputs(spark, data_dir).records()).select(
        F.col("id").alias("record_id"), "content", as_json("metadata").alias("metadata")
    )
