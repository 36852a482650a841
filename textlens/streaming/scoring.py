"""Structured Streaming jobs: scoring, de-duplication and per-user hourly counts.

Each job reads a folder of submission files as a stream with the declared
schema and keeps a checkpoint, so a stopped job resumes where it left off.
Micro-batches are written by batch id with overwrite, which makes a replayed
batch harmless; the current result is derived from those parts on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.incremental import KeyedTable
from textlens.operators.sentiment import SentimentModel
from textlens.sources.schemas import SUBMISSIONS


def submission_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream a folder of submission files with the declared schema.

    ``glob`` limits the stream to matching file names inside the folder.
    """
    reader = spark.readStream.schema(SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def score_stream(
    spark: SparkSession,
    model: SentimentModel,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    glob: str | None = None,
):
    """Score arriving submissions; the output keeps one current row per submission_id."""
    table = KeyedTable(spark, output, key="submission_id", order_col="received_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("text").isNull(), F.lit("no_text")).otherwise(F.lit("ok")).alias("status")
        rows = batch.select("submission_id", "received_at", status)
        scored = rows.dropDuplicates(["submission_id"]).join(model.predictions(batch, "submission_id"), "submission_id", "left")
        scored = scored.select("submission_id", "received_at", "score", "sentiment", "status")
        table.merge(scored, batch_id=f"{batch_id:012d}")

    writer = submission_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(
        write_batch
    ).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_scored(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, key="submission_id", order_col="received_at").read()


def dedupe_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    glob: str | None = None,
):
    """Emit each submission once; later copies are dropped, however late they or the first arrive.

    The state holds every id seen. A watermark would bound it, but it would also
    drop first arrivals from files that are read after newer ones.
    """
    stream = submission_stream(spark, source, files_per_batch, glob)
    deduped = stream.dropDuplicates(["submission_id"]).select(
        "submission_id", "user_handle", "submitted_at", "received_at", "text"
    )
    writer = deduped.writeStream.format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    return _run(writer, available_now)


def user_hour_counts(
    spark: SparkSession,
    model: SentimentModel,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    glob: str | None = None,
):
    """Per user and posting hour: counts by label and of late arrivals, late rows included.

    Copies are dropped by the ids in the streaming state; each micro-batch then
    scores its rows and writes partial counts under its batch id. Late rows
    (posted long before they arrive) still land in their posting hour.
    """
    stream = submission_stream(spark, source, files_per_batch, glob)
    deduped = stream.dropDuplicates(["submission_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.score(
            batch.select("submission_id", "user_handle", "submitted_at", "received_at", "text"),
            "submission_id",
        )
        late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
        s = F.col("sentiment")
        partial = scored.groupBy(
            F.lower(F.trim("user_handle")).alias("user"),
            F.date_trunc("hour", F.col("submitted_at")).cast("timestamp_ntz").alias("hour"),
        ).agg(
            F.count(F.lit(1)).alias("n_total"),
            F.count_if(s == "positive").alias("n_positive"),
            F.count_if(s == "negative").alias("n_negative"),
            F.count_if(s == "na").alias("n_na"),
            F.count_if(late).alias("n_late"),
        )
        partial.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_user_hour_counts(spark: SparkSession, output: str) -> DataFrame:
    parts = spark.read.parquet(output)
    return parts.groupBy("user", "hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_total", "n_positive", "n_negative", "n_na", "n_late")]
    )
