"""A product count that is stopped half way and started again ends with the totals of one batch run."""

from collections import Counter

from cartlens.schemas import ORDER_LINES
from cartlens.streaming import stream_jobs


def test_product_counts_resume_where_they_stopped(spark, tmp_path):
    lines, folder = tmp_path / "lines", str(tmp_path / "stream")
    products = [[1, 1, 2], [2, 3], [3, 3, 3, 1]]
    for number, part in enumerate(products):
        rows = [tuple({"order_id": 10 * number + i, "product_id": p}.get(c, 1) for c in ORDER_LINES.fieldNames()) for i, p in enumerate(part)]
        spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.mode("append").parquet(str(lines))
        # The first run ends after one file; the last one finds nothing new.
        if number != 1:
            stream_jobs.run_product_counts(spark, str(lines), folder)
    stream_jobs.run_product_counts(spark, str(lines), folder)
    found = {r["product_id"]: r["n_orders"] for r in stream_jobs.current_product_counts(spark, folder).collect()}
    assert found == Counter(p for part in products for p in part)


def test_small_files_share_a_batch(spark, tmp_path):
    lines, folder = tmp_path / "lines", str(tmp_path / "stream")
    rows = [tuple({"order_id": i, "product_id": i % 3}.get(c, 1) for c in ORDER_LINES.fieldNames()) for i in range(12)]
    spark.createDataFrame(rows, ORDER_LINES).repartition(6).write.parquet(str(lines))
    stream_jobs.run_product_counts(spark, str(lines), folder)
    assert len(list((tmp_path / "stream" / "updates").glob("batch_id=*"))) == 1
    assert {r["n_orders"] for r in stream_jobs.current_product_counts(spark, folder).collect()} == {4}
