"""Five-stage pipeline that curates raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input schema and column values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    sharding,
    toxicity,
)
from tillwatch.sources.workspace import run_materialized_steps


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept. If the labels lack either class, no documents are dropped.
    Texts are not truncated, scores of 0.5 or higher are rejected, and duplicate rows get the same
    result. Other columns pass through, and empty input returns an empty DataFrame.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_machine(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping each group's lowest ID.

    Duplicate rows are reduced to one. Null texts and texts without words never count as duplicates
    and are all kept. Texts are not truncated. Other columns pass through, and empty input returns
    an empty DataFrame.
    """
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``.

    Null and empty texts are kept, texts are not truncated, and duplicate rows get the same result.
    Other columns pass through, and empty input returns an empty DataFrame.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source mixture.

    Documents with a null source are treated as a separate source. Null and empty texts have a word
    count of zero, and texts are never split. Duplicate rows get the same random draw and are
    sampled equally often. Other columns pass through, and empty input returns an empty DataFrame.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    return mixing.mix(docs, weights, queries.MIXTURE)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, assigning each copy of a document independently.

    Every row gets one slot, including rows with null IDs or null, empty or long texts. Other
    columns pass through, and empty input returns an empty DataFrame.
    """
    return sharding.assign_copies(docs, queries.RING)


CURATION_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input returns an empty DataFrame.

    Each stage's output is materialized as Parquet in the session's shared directory, so losing an
    executor only recomputes part of one stage. Only the final stage's table is retained.
    """
    steps = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in CURATION_STAGES
    ]
    return run_materialized_steps(queries.read_table(spark, sf_dir, "documents"), steps)
