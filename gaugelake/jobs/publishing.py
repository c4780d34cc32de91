"""Publish readings to the topic, either from POST requests or by replaying curated history."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from gaugelake.operators import offsets, posts, zones
from gaugelake.operators.readings import decode_records, record_key_text
from gaugelake.rules import STANDARD_RULES, Rules
from gaugelake.sources.storage import Location
from gaugelake.sources.topic import FolderTopic, PartitionOffsets, Topic


def publish_posts(
    posts_df: DataFrame, topic: Topic, rules: Rules = STANDARD_RULES
) -> None:
    """Publish valid requests, deduplicating any that were logged more than once."""
    topic.publish(posts.convert_posts_to_records(posts_df, rules))


def publish_with_receipts(
    posts_df: DataFrame, topic: Topic, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Publish like ``publish_posts`` and return each request's ``outcome`` and ``status``.

    Spark's writer does not report partitions or offsets, so the new records are read back, decoded
    and joined to the accepted requests.
    """
    records_df = posts.convert_posts_to_records(posts_df, rules)
    if isinstance(topic, FolderTopic):
        # There is no broker to assign offsets, so only one publisher may run at a time.
        Location(topic.spark, topic.path).make_folder()
        records_df = offsets.assign_partitions_and_offsets(
            records_df, topic.read(), "received_at", "request_id"
        )
    end_offsets = {
        partition: offset_range.stop
        for partition, offset_range in topic.extents().items()
    }
    topic.publish(records_df)
    published_df = read_posted_records(topic, end_offsets).filter(
        col("record_offset").isNotNull()
    )
    status_map = create_map(
        *map(lit, chain.from_iterable(posts.HTTP_STATUS_CODES.items()))
    )
    outcomes_df = posts.validate_posts(posts_df, rules).select("request_id", "outcome")
    responses_df = outcomes_df.withColumn("status", status_map[col("outcome")])
    return responses_df.join(published_df, "request_id", "left")


def read_posted_records(
    topic: Topic, start_offsets: PartitionOffsets | None = None
) -> DataFrame:
    """Read and decode topic records that came from POST requests, adding their ``request_id``."""
    records_df = topic.read(True, start_offsets).withColumn(
        "request_id", posts.extract_request_id()
    )
    return format_records(records_df.filter(col("request_id").isNotNull()))


def republish_history(curated_df: DataFrame, topic: Topic) -> None:
    """Publish every curated row unchanged, including duplicates."""
    topic.publish(zones.convert_curated_to_records(curated_df))


def format_records(records_df: DataFrame) -> DataFrame:
    """Decode records for display, with ``record_key`` and ``payload`` as strings."""
    string_cols = {
        "record_key": record_key_text(),
        "payload": col("record_value").cast("string"),
    }
    return decode_records(records_df).withColumns(string_cols)
