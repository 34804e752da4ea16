"""Streaming versions of the product counts and of batch scoring.

Both read their input with Structured Streaming and keep progress in a
checkpoint below the shared folder, so a stopped query resumes where it
stopped.  Every micro-batch writes under its own batch id and skips a batch
id that is already complete, so a replayed batch after a restart is neither
lost nor counted twice.

* Product counts are a streaming aggregation in update mode: each batch
  writes the new totals of the products it touched; the current total of a
  product is its value from the latest batch that touched it.
* Upload scoring stages each batch's rows, then re-scores only the uploads
  the batch touched, over all their staged rows, and writes their current
  per-type counts (or their rejection).  An upload is judged on every row
  received so far.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import ModelConfig
from cartlens.operators import order_types as OT
from cartlens.operators import products as P
from cartlens.operators import scoring as SCO
from cartlens.schemas import ORDER_LINES, SHOPPER_UPLOADS
from cartlens.session import run_dir
from cartlens.sources.tables import load_table

log = logging.getLogger(__name__)

# Input that one micro-batch reads. Each batch also pays for its state and logs, however small it is.
BATCH_BYTES = 512 * 1024**2


class BatchLog:
    """Per-batch outputs below ``folder``: each batch writes a fresh folder, then logs it.

    A batch id already in the log is skipped, so a replayed batch writes
    nothing twice; a write that failed half way is never logged and never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/_batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def done(self, batch_id: int) -> bool:
        log_df = self._log()
        return log_df is not None and log_df.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        path = f"{self.folder}/batch_id={batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(
            f"{self.folder}/_batches"
        )

    def read(self) -> DataFrame:
        log_df = self._log()
        paths = [r["path"] for r in log_df.groupBy("batch_id").agg(F.min("path").alias("path")).collect()]
        return self.spark.read.parquet(*paths)


def run_product_counts(spark: SparkSession, lines_path: str, folder: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Stream the line files at ``lines_path`` into per-batch product totals below ``folder``."""
    lines = spark.readStream.schema(ORDER_LINES).option("maxBytesPerTrigger", batch_bytes).parquet(lines_path)
    counts = P.line_counts_by_product(lines)

    updates = BatchLog(spark, f"{folder}/updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch.withColumn("batch", F.lit(batch_id)), batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``product_id, n_orders``: each product's total from the latest batch that touched it."""
    updates = BatchLog(spark, f"{folder}/updates").read()
    return updates.groupBy("product_id").agg(F.max_by("n_orders", "batch").alias("n_orders"))


def top_products_stream(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Department top-``n`` products over the streamed line files of ``data_dir``."""
    folder = run_dir(spark, "product-stream")
    run_product_counts(spark, f"{data_dir.rstrip('/')}/order_products_{{prior,train}}.parquet", folder)
    products = load_table(spark, data_dir, "products")
    counts = products.select("product_id").join(current_product_counts(spark, folder), "product_id")
    return P.top_products(products, counts, n)


def run_upload_scoring(spark: SparkSession, uploads_path: str, model, folder: str, k: int = 6,
                       batch_bytes: int = BATCH_BYTES) -> None:
    """Stream uploaded rows, keeping each touched upload's per-type counts current below ``folder``."""
    rows = spark.readStream.schema(SHOPPER_UPLOADS).option("maxBytesPerTrigger", batch_bytes).parquet(uploads_path)

    staged_log = BatchLog(spark, f"{folder}/rows")
    current_log = BatchLog(spark, f"{folder}/current")

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged_log.write(batch.drop("label").withColumn("batch", F.lit(batch_id)), batch_id)
        staged = staged_log.read()
        touched = staged.where(F.col("batch") == batch_id).select("upload_id").distinct()
        mine = staged.join(touched, "upload_id", "left_semi").drop("batch")
        scored, rejected = SCO.score_batch(mine, model)
        counts = SCO.upload_label_counts(scored, k).withColumn("rejected", F.lit(False))
        marks = rejected.select(
            "upload_id",
            F.lit(None).cast("int").alias("label"),
            F.lit(None).cast("bigint").alias("n"),
            F.col("n_rows").alias("total"),
            F.lit(True).alias("rejected"),
        )
        for r in rejected.collect():
            log.warning("rejected upload %s: %s", r["upload_id"], r["reason"])
        current_log.write(counts.unionByName(marks).withColumn("batch", F.lit(batch_id)), batch_id)

    query = (
        rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_upload_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload and label: counts from the latest batch that touched the upload."""
    current = BatchLog(spark, f"{folder}/current").read()
    latest = current.groupBy("upload_id").agg(F.max("batch").alias("batch"))
    return current.join(latest, ["upload_id", "batch"]).where(~F.col("rejected")).drop("rejected", "batch")


def score_uploads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed version of the batch scoring job; the final counts equal the batch job's."""
    from cartlens.plans.jobs import SavedModel, train_and_save

    _, model_path = train_and_save(spark, data_dir)
    model = SavedModel.load(spark, model_path).model
    folder = run_dir(spark, "upload-stream")
    # A brace pattern lets the file stream source watch a single file.
    run_upload_scoring(spark, f"{data_dir.rstrip('/')}/{{shopper_uploads}}.parquet", model, folder,
                       ModelConfig().n_classes)
    desc = OT.latest_descriptions(load_table(spark, data_dir, "order_type_descriptions"))
    return current_upload_counts(spark, folder).join(F.broadcast(desc), "label", "left").select(
        "upload_id", "label", "n", "total", "desc"
    )
