"""Publishing messages to a topic, or to a folder standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_messages(encoded: DataFrame, destination: str, kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish rows with a ``value`` text column.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) the
    rows go to a Kafka topic; otherwise they are appended as Parquet to the
    ``destination`` folder, which is then read back and returned.
    """
    if kafka_options:
        encoded.write.format("kafka").options(**kafka_options).save()
        return encoded
    encoded.write.mode("append").parquet(destination)
    return encoded.sparkSession.read.parquet(destination)


def stream_messages(encoded: DataFrame, checkpoint: str, destination: str | None = None,
                    kafka_options: dict[str, str] | None = None, available_now: bool = True):
    """Publish a stream of encoded messages (a ``value`` text column) to a
    Kafka topic, or to a Parquet folder with Spark's exactly-once file sink.
    """
    writer = encoded.writeStream.option("checkpointLocation", checkpoint)
    if kafka_options:
        writer = writer.format("kafka").options(**kafka_options)
    else:
        writer = writer.format("parquet").option("path", destination)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
