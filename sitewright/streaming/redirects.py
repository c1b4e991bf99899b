"""Redirect lookup over the request log as a stream.

Request files are read as a file stream with the declared schema and joined, row by row,
with the static redirect index (stream-static join, no state, no watermark: a late request
is looked up like any other).  Results are appended to a Parquet sink; the checkpoint makes a
restart continue where the last run stopped, without duplicating or losing rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.plans.serving import redirect_index
from sitewright.session import checkpoint_root
from sitewright.sources.tables import read_table, schema_of

OUTPUT_COLUMNS = ("request_id", "ts", "path", "status", "location")


def redirect_lookup_stream(spark: SparkSession, requests_path: str, redirects: DataFrame,
                           max_files_per_trigger: int | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """Streaming DataFrame of looked-up requests (not started).

    ``requests_path`` is the folder new request files arrive in; ``file_glob`` keeps only
    matching file names.
    """
    reader = spark.readStream.schema(schema_of("request_log"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(requests_path)
    looked = requests.join(redirect_index(redirects), ["website_id", "path"], "left")
    return looked.select(F.col("id").alias("request_id"), "ts", "path", "status", "location")


def run_redirect_stream(spark: SparkSession, requests_path: str, redirects: DataFrame,
                        sink: str, checkpoint: str, timeout_s: int | None = None,
                        file_glob: str | None = None) -> None:
    """Process every request file available now, append to ``sink``, then stop."""
    stream = redirect_lookup_stream(spark, requests_path, redirects, file_glob=file_glob)
    query = (stream.writeStream
             .format("parquet").outputMode("append").option("path", sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("redirect stream did not drain in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def redirect_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """The request log of ``root`` run through the streaming lookup until drained; the rows
    of the sink afterwards."""
    run_dir = os.path.join(checkpoint_root(spark), "sitewright", f"redirect-stream-{uuid.uuid4().hex}")
    sink, checkpoint = os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")
    # As a pattern, the path names the log whether it is one file or a folder of files.
    run_redirect_stream(spark, f"{root}/request_log.parque[t]", read_table(spark, root, "site_redirects"),
                        sink, checkpoint)
    return spark.read.parquet(sink).select(*OUTPUT_COLUMNS)
