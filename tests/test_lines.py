"""Raw-line jobs agree with each other and with their laws."""

from pyspark.sql import functions as F
from lodlens.plans import jobs

from .conftest import data_dir


def test_stream_ingest_equals_batch_load(spark):
    folder = data_dir("odd")
    batch = jobs.load_ntriples(spark, folder)
    stream = jobs.stream_ingest_lines(spark, folder)
    assert batch.count() == stream.count()
    assert batch.exceptAll(stream.select(batch.columns)).count() == 0


def test_file_summary_law_and_catalog(spark):
    folder = data_dir("sf0.001")
    summary = jobs.file_line_summary(spark, folder)
    bad = summary.where(F.col("blank") + F.col("comments") + F.col("statements") + F.col("rejected")
                        != F.col("lines"))
    assert bad.count() == 0
    per_dump = {r.dump_id: (r.statements, r.rejected, r.files) for r in summary.groupBy("dump_id").agg(
        F.sum("statements").alias("statements"), F.sum("rejected").alias("rejected"),
        F.count(F.lit(1)).alias("files")).collect()}
    cat = {r.dump_id: r for r in jobs.dataset_catalog(spark, folder).collect()}
    triples = spark.read.parquet(f"{folder}/triples.parquet")
    loaded = {r.dump_id: r["count"] for r in triples.groupBy("dump_id").count().collect()}
    for d, r in cat.items():
        if r.delivery == "lines":
            assert (r.triples, r.rejected, r.files) == per_dump.get(d, (0, 0, 0))
        else:
            assert (r.triples, r.rejected, r.files) == (loaded.get(d, 0), 0, None)
    raw = {r.dump_id: r.triples for r in jobs.raw_dump_summary(spark, folder).collect()}
    assert raw == {d: v[0] for d, v in per_dump.items() if v[0] > 0}
