"""Streaming ingestion: order, division into arrivals and restarts do not change the final tables."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockplan.operators import series as sr
from stockplan.plans import streams
from stockplan.sources import exports as ex
from stockplan.sources.sales import dated_lines, parse_sale_lines
from stockplan.streaming import daily, sales, uploads
from stockplan.streaming.sales import read_parquet_stream
from tests.helpers import assert_same_rows


def _land(df, folder, parts, order, prefix="part"):
    """Write ``df`` as ``parts`` Parquet folders in the given order, one per landing."""
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).persist()
    for i in range(1, parts + 1):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{prefix}-{i:03d}")


def _with_future_line(raw):
    # Made up for the test: the first line again under a number of its own, dated far ahead.
    return raw.unionByName(raw.limit(1).withColumn("line_no", F.lit(10**9).cast("long"))
                           .withColumn("sale_date", F.lit("01/02/2042")))


@pytest.mark.parametrize("newest_first", [True, False])
def test_sales_streams_do_not_depend_on_order_and_restarts(spark, tiny, scratch_dir, newest_first):
    raw = _with_future_line(spark.read.parquet(f"{tiny}/sale_history.parquet")).persist()
    landing = f"{scratch_dir}/landing"
    order = [F.desc("received_at")] * newest_first + ["source_file", "line_no"]

    def run():
        stream = read_parquet_stream(spark, f"{landing}/*", raw.schema, max_files_per_trigger=1)
        sales.start_sales_ingest(stream, f"{scratch_dir}/table", f"{scratch_dir}/sales").awaitTermination()
        daily.start_daily_demand(stream, f"{scratch_dir}/sums", f"{scratch_dir}/daily").awaitTermination()

    _land(raw, landing, 3, order)
    run()
    # After a stop, copies of lines from every earlier arrival come in.
    copies = raw.where("line_no % 40 = 3")
    _land(copies, landing, 1, order, "copies")
    run()

    got = sales.ingested_sales(spark, f"{scratch_dir}/table")
    expected = dated_lines(parse_sale_lines(raw)).select(*sales.INGESTED_COLUMNS).distinct()
    assert_same_rows(got.toPandas(), expected.toPandas())

    lines = dated_lines(parse_sale_lines(raw.unionByName(copies))).dropna(subset=list(sr.DAILY_KEYS))
    on_time = F.col("received_at") < F.to_timestamp(F.date_add("day", 36))
    expected = lines.where(on_time).groupBy(*sr.DAILY_KEYS).agg(F.sum("qty").cast("long").alias("qty"))
    assert_same_rows(daily.current_totals(spark, f"{scratch_dir}/sums").toPandas(), expected.toPandas())
    late = daily.late_line_count(spark, f"{scratch_dir}/sums").first()["late_lines"]
    assert late == lines.where(~on_time).count() and late > 0


def test_repeated_batches_change_nothing(spark, tiny, scratch_dir):
    raw = spark.read.parquet(f"{tiny}/sale_history.parquet").limit(300)
    spark.createDataFrame([], sales.INGESTED_SCHEMA).write.partitionBy("source_file").parquet(f"{scratch_dir}/t")
    for _ in range(2):
        sales.add_new_lines(raw, f"{scratch_dir}/t")
        (daily.batch_sums(raw).withColumn("batch_id", F.lit(0).cast("long"))
         .write.mode("append").parquet(f"{scratch_dir}/s"))
    got = sales.ingested_sales(spark, f"{scratch_dir}/t")
    assert got.count() == got.select("source_file", "line_no").distinct().count() > 0
    whole = daily.batch_sums(raw).agg(F.sum("qty")).first()[0]
    assert daily.current_totals(spark, f"{scratch_dir}/s").agg(F.sum("qty")).first()[0] == whole


def test_files_split_over_uploads_equal_the_batch_load(spark, tiny, scratch_dir):
    lines = spark.read.parquet(f"{tiny}/export_lines.parquet")
    landing, folder = f"{scratch_dir}/landing", f"{scratch_dir}/tables"
    # Headers come last, and every file's lines are spread over all landings.
    _land(lines, landing, 3, [F.col("line_no") == 1, F.xxhash64("line_no")])
    for _ in range(2):
        stream = read_parquet_stream(spark, f"{landing}/*", lines.schema, max_files_per_trigger=1)
        uploads.start_upload_ingest(stream, folder, f"{scratch_dir}/ckpt").awaitTermination()
    # The last lines again, as a batch repeated after a failure would bring them.
    uploads.add_new_lines(lines.where("line_no = 1"), folder)
    tables = uploads.publish(spark, folder)
    assert_same_rows(tables.lines.toPandas(), ex.load_exports(lines).toPandas())
    assert_same_rows(tables.rejects.toPandas(), ex.line_rejects(lines).toPandas())
    assert_same_rows(tables.headers.drop("missing", "duplicated").toPandas(),
                     ex.header_report(lines).drop("missing", "duplicated").toPandas())


def _parquet_files(folder):
    return {str(path) for path in Path(folder).rglob("*.parquet")}


def test_an_upload_reads_and_parses_only_its_own_files(spark, tiny, scratch_dir):
    lines = spark.read.parquet(f"{tiny}/export_lines.parquet").persist()
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    folder, late = f"{scratch_dir}/tables", F.col("file_name") == names[0]
    uploads.add_new_lines(lines.where(~late | (F.col("line_no") < 50)), folder)
    uploads.publish(spark, folder)

    # Deliberately damaged for the test: a lookup that read another file's lines would fail.
    stored = spark.read.parquet(f"{folder}/raw").where(F.col("file_name") == names[1])
    other = stored.select("_metadata.file_path").first()[0].removeprefix("file:")
    whole = Path(other).read_bytes()
    checksum = Path(other).with_name(f".{Path(other).name}.crc")
    checksum.unlink()
    Path(other).write_bytes(b"x" * len(whole))
    uploads.add_new_lines(lines.where(late), folder)
    Path(other).write_bytes(whole)

    before = _parquet_files(folder)
    tables = uploads.publish(spark, folder)
    parsed = spark.read.parquet(*(path for path in _parquet_files(folder) - before if "/lines/rows/" in path))
    assert {r[0] for r in parsed.select("file_name").distinct().collect()} == {names[0]}
    assert_same_rows(tables.lines.toPandas(), ex.load_exports(lines).toPandas())
    before = _parquet_files(folder)
    uploads.publish(spark, folder)
    assert _parquet_files(folder) == before


def test_many_small_uploads_are_stored_in_few_pieces(spark, scratch_dir):
    names = F.format_string("upload-%03d.csv", "id")
    lines = spark.range(300).select(names.alias("file_name"), F.lit(1).cast("long").alias("line_no"),
                                    F.lit("DT_VENDA,CD_PRODUTO").alias("line"))
    for _ in range(2):
        uploads.add_new_lines(lines, scratch_dir)
    assert len(_parquet_files(f"{scratch_dir}/raw")) <= uploads.PARTS + 1  # and the empty one that starts the table
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/raw").select(*lines.columns).toPandas(), lines.toPandas())


def test_registered_streams_resume_in_the_configured_folder(spark, tiny, scratch_dir):
    spark.conf.set(streams.STREAMING_DIR_CONF, scratch_dir)
    try:
        first = streams.streaming_daily_demand(spark, tiny).agg(F.sum("qty")).first()[0]
        assert streams.streaming_daily_demand(spark, tiny).agg(F.sum("qty")).first()[0] == first > 0
    finally:
        spark.conf.unset(streams.STREAMING_DIR_CONF)
