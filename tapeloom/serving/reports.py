"""Batch text generation: one report per active symbol."""

import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapeloom import settings
from tapeloom.functions.times import timestamp_literal
from tapeloom.serving.clients import GenerationConfig, TextClient
from tapeloom.serving.context import build_context, with_json, with_prompt
from tapeloom.sources.logs import append_run
from tapeloom.warehouse import Warehouse

FAILURE_PREFIX = "Unable to generate report: "
DEFAULT_GENERATION_CONFIG = GenerationConfig()
DEFAULT_CONCURRENCY = 4


def complete_prompts(
    prompts: DataFrame,
    client: TextClient,
    sampling: GenerationConfig = DEFAULT_GENERATION_CONFIG,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Add a ``report`` column with the completion for each ``prompt``, or an error message on failure or timeout.

    At most ``concurrency`` requests are awaited at once, regardless of cluster size; set it to the server's capacity.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be at least 1")
    num_partitions = min(concurrency, settings.parallelism(prompts.sparkSession))
    threads_per_partition = concurrency // num_partitions

    def complete_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads_per_partition) as pool:
            for batch in batches:
                yield batch.assign(
                    report=list(
                        pool.map(
                            partial(_complete_with_timeout, client, sampling),
                            batch["prompt"],
                        )
                    )
                )

    schema = StructType([*prompts.schema, StructField("report", StringType())])
    return prompts.repartition(num_partitions).mapInPandas(complete_batches, schema)


def generate_reports(
    warehouse: Warehouse, client: TextClient, **completion_options
) -> DataFrame:
    """Generate a report for each active symbol and return the rows appended to the log, including their context.

    ``completion_options`` are passed to :func:`complete_prompts`.
    """
    prompts = with_prompt(with_json(build_context(warehouse))).select(
        "symbol", "prompt", "data_snapshot"
    )
    reports = complete_prompts(prompts, client, **completion_options).drop("prompt")
    output_df = reports.withColumns(
        {
            "model": F.lit(client.model),
            "generated_at": timestamp_literal(warehouse.as_of),
        }
    )
    return append_run(
        warehouse.reports, warehouse.run_name("generate_reports"), output_df, ["symbol"]
    )


def _complete_with_timeout(
    client: TextClient, sampling: GenerationConfig, prompt: str
) -> str:
    """Call the client on a daemon thread that can be abandoned, since a client may ignore its timeout."""
    future: Future[str] = Future()

    def call_client() -> None:
        try:
            future.set_result(client.complete(prompt, sampling).strip())
        except Exception as error:
            future.set_result(f"{FAILURE_PREFIX}{error}")

    threading.Thread(target=call_client, daemon=True).start()
    try:
        return future.result(sampling.timeout_seconds)
    except TimeoutError:
        return f"{FAILURE_PREFIX}no answer within {sampling.timeout_seconds:g} seconds"
