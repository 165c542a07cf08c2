"""Backfill a new stream by replaying a stored table in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx

from swathbook.streaming.outputs import Outputs, StartStreams, await_queries

DEFAULT_NUM_DELIVERIES = 2


def replay(
    df: DataFrame,
    arrival: Column,
    outputs: Outputs,
    start_streams: StartStreams,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a table in deliveries of roughly equal size, ordered by the numeric ``arrival`` column with nulls first.

    The streams are started after each delivery and resume from their checkpoints, as a scheduled job would.
    """
    input_path = f"{outputs.root}/inbox"
    probabilities = [index / deliveries for index in range(1, deliveries + 1)]
    (quantiles,) = df.agg(percentile_approx(arrival, probabilities)).first()
    boundaries = sorted(set((quantiles or [])[:-1]))
    delivery_index = coalesce(
        sum(((arrival > boundary).cast("int") for boundary in boundaries), lit(0)),
        lit(0),
    )
    for index in range(len(boundaries) + 1):
        df.where(delivery_index == index).write.mode("append").parquet(input_path)
        await_queries(
            start_streams(
                outputs.spark.readStream.schema(df.schema).parquet(input_path), outputs
            )
        )
