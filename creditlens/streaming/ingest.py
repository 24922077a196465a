"""Structured Streaming jobs over files as they land.

All three run as restartable queries: a checkpoint folder records which files
each micro-batch consumed, and every batch is written by ``foreachBatch`` to a
folder named by its batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of duplicating it (exactly-once end
to end). ``trigger(availableNow=True)`` processes whatever has landed and stops,
so the same code runs as a scheduled job or, with a processing-time trigger,
continuously.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.plans import quality as Q
from creditlens.plans import series as S
from creditlens.session import newest_version, path_exists, sized_broadcast
from creditlens.sources.sinks import LOAN_FILE_COLUMNS

LANDED_OBJECTS_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp, etag string, head binary"
LOAN_RECORDS_SCHEMA = "object_key string, record_no bigint, borrname string, grossapproval string"
SERIES_DOCS_SCHEMA = "object_key string, last_modified timestamp, body string"


def parquet_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or a single file watched in its folder."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)


def _batch_writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # a batch that runs again after a stop becomes a newer attempt, which readers take
        batch.write.parquet(f"{table_path}/batch_id={batch_id}/attempt={time.time_ns()}")
    return write


def _run(stream: DataFrame, table_path: str, checkpoint: str, transform) -> None:
    writer = _batch_writer(table_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        writer(transform(batch, batch_id), batch_id)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Everything the stream has written so far (batch folders are an implementation detail)."""
    return newest_version(spark.read.parquet(table_path), ["batch_id"], "attempt").drop("batch_id")


# ---------------------------------------------------------------- loan records

def _loan_file_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    frames = []
    for prefix, cols in LOAN_FILE_COLUMNS.items():
        schema = ", ".join(f"`{c}` string" for c in cols)
        df = (spark.readStream.schema(schema).option("header", True).option("multiLine", True)
              .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .csv(f"{landing_root.rstrip('/')}/{prefix}/dataset=*/asof=*/run_date=*/"))
        frames.append(df.select(*cols, F.col("_metadata.file_path").alias("file_path")))
    return frames[0].unionByName(frames[1], allowMissingColumns=True)


def _with_lineage():
    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        # a multi-line CSV file is read whole by one task, in order, so the
        # increasing id gives each record its position within its file
        ordered = batch.withColumn("_seq", F.monotonically_increasing_id())
        key = F.regexp_replace("file_path", r"^.*?/(sba-(7a|504)-raw/)", "$1")
        rn = F.row_number().over(Window.partitionBy("file_path").orderBy("_seq"))
        return ordered.select(
            key.alias("object_key"), rn.cast("bigint").alias("record_no"),
            F.regexp_extract("file_path", r"dataset=([^/]+)", 1).alias("dataset"),
            F.to_date(F.regexp_extract("file_path", r"asof=([0-9-]+)", 1)).alias("asof"),
            F.to_date(F.regexp_extract("file_path", r"run_date=([0-9-]+)", 1)).alias("run_date"),
            "borrname", "grossapproval")
    return transform


def auto_ingest_stream(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str) -> DataFrame:
    """Move newly landed loan CSV records into the raw table once each, with file lineage."""
    _run(_loan_file_stream(spark, landing_root), table_path, checkpoint, _with_lineage())
    return read_table(spark, table_path)


def loan_record_stream(spark: SparkSession, records_path: str, table_path: str, checkpoint: str) -> DataFrame:
    """Move the loan records of newly arrived Parquet files into the raw table once each, keys and text unchanged."""
    stream = parquet_stream(spark, records_path, LOAN_RECORDS_SCHEMA)

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select("object_key", "record_no", K.loan_dataset().alias("dataset"), K.loan_asof().alias("asof"),
                            K.loan_run_date().alias("run_date"), "borrname", "grossapproval")

    _run(stream, table_path, checkpoint, transform)
    return read_table(spark, table_path)


# ---------------------------------------------------------------- landed objects

def streaming_file_audit(spark: SparkSession, listing_path: str, table_path: str, checkpoint: str) -> DataFrame:
    """Audit each arriving CSV object once: header, column count, size and missing loan columns."""
    stream = parquet_stream(spark, listing_path, LANDED_OBJECTS_SCHEMA)

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        objs = batch.dropDuplicates(["object_key"])
        if batch_id and path_exists(spark, table_path):
            # a batch that runs again after a stop replaces what it wrote before, so that doesn't count as seen
            seen = spark.read.parquet(table_path).filter(F.col("batch_id") != batch_id)
            objs = objs.join(seen.select("object_key"), "object_key", "left_anti")
        headers = Q.csv_headers(objs)
        missing = Q.missing_columns(headers)
        return (headers.join(objs.select("object_key", F.col("size_bytes").alias("length")), "object_key")
                .join(missing, "object_key", "left")
                .select("object_key", "length", "readable", "n_columns", "missing", "schema_ok"))

    _run(stream, table_path, checkpoint, transform)
    return read_table(spark, table_path)


# ---------------------------------------------------------------- series documents

def streaming_series_latest(spark: SparkSession, docs_path: str, catalog: DataFrame, table_path: str,
                            checkpoint: str) -> DataFrame:
    """Keep each catalog series' latest observation date, first pull holding it and documents seen.

    A stateful aggregation per series (state lives in the checkpoint); the
    result does not depend on the order documents arrive in.
    """
    stream = parquet_stream(spark, docs_path, SERIES_DOCS_SCHEMA)
    cols = ["key_id", "source", "run_date", "latest_date"]
    fred = S.fred_document_metrics(S.series_documents(stream, "fred").filter("is_object")).select(*cols)
    bls = S.bls_document_metrics(S.series_documents(stream, "bls").filter("is_object")).select(*cols)
    cat = sized_broadcast(S.catalog_ids(catalog).select(F.col("key_id").alias("cat_key"), "dataset", "cat_source"))
    valid = (fred.unionByName(bls).filter(F.col("latest_date").isNotNull())
             .join(cat, (F.col("key_id") == F.col("cat_key")) & (F.col("source") == F.col("cat_source")))
             .select(F.col("dataset").alias("series_id"), "latest_date", "run_date"))
    best = F.max(F.struct(F.col("latest_date"), (-F.datediff("run_date", F.lit("1970-01-01"))).alias("neg_run")))
    agg = (valid.groupBy("series_id").agg(best.alias("b"), F.count("*").alias("n_documents"))
           .select("series_id", F.col("b.latest_date").alias("latest_date"),
                   F.date_add(F.lit("1970-01-01"), -F.col("b.neg_run")).alias("first_seen_run_date"),
                   F.col("n_documents").cast("bigint")))

    q = (agg.writeStream.outputMode("complete").foreachBatch(_batch_writer(table_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    written = spark.read.parquet(table_path)  # every batch holds all series
    last = written.agg(F.max(F.struct("batch_id", "attempt")).alias("last"))
    return written.join(F.broadcast(last), F.struct("batch_id", "attempt") == F.col("last"), "left_semi").drop("batch_id", "attempt")
