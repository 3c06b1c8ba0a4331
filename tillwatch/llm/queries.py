"""Predefined corpus queries that run each operator on a data directory with production settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_lookup, join_summary
from tillwatch.llm import (
    decontamination,
    extraction,
    mixing,
    near_duplicates,
    pseudonyms,
    search,
    sharding,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from tillwatch.llm.archive import Archive
from tillwatch.llm.string_kernel import KernelMachine
from tillwatch.llm.url_filter import ALLOW, BLOCK, SiteRule
from tillwatch.sources.workspace import materialize, new_scratch_path, written

RING = sharding.Ring(shards=8)
MIXTURE = mixing.Mixture(budget=1.5, max_epochs=2)
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# The pseudonymization key is read from this Spark config, falling back to the environment variable.
PSEUDONYM_KEY_SETTING = "spark.tillwatch.pseudonymSecret"
PSEUDONYM_KEY_VARIABLE = "TILLWATCH_PSEUDONYM_KEY"

# Placeholder, since the pages table has no crawl timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    examples = extraction.composed_pages(spark).union(
        extraction.self_labelled_pages(pages)
    )
    return extraction.extract_main_text(pages, extraction.fit_extractor(examples)).drop(
        "html"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one.

    The text is the shard key, so identical texts share a shard unless it reaches capacity.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(
        materialize(digests), RING, key_column="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_machine(spark: SparkSession, data_dir: str) -> KernelMachine:
    """Train the toxicity classifier on the documents and labels in ``data_dir``."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out())
    )
    examples = toxicity.labelled_sample(
        read_table(spark, data_dir, "documents"), labels
    )
    return toxicity.fit_toxicity(examples)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_machine(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, based on 80% word bigram overlap."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        documents, near_duplicates.SimilarityConfig(words=2)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, even with a few words changed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flagged.drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(documents, weights, MIXTURE).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "source",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by integer inner product for every hundredth vector."""
    vectors = search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    hits = search.top_k(
        vectors, vectors.filter("id % 100 = 0"), k=10, exclude_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through the archive and WARC export, and return their record metadata."""
    workspace = new_scratch_path(spark, "crawl")
    archive = Archive(spark, f"{workspace}/archive")
    pages = read_table(spark, data_dir, "pages")
    archive.add_apart(
        *warc.build_headers_and_payloads(pages, UNKNOWN_CAPTURE_TIME), batch="pages"
    )
    warc.write_warc(archive.records(), f"{workspace}/warc")

    records = warc.read_warc(spark, f"{workspace}/warc").select(
        warc.field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field("WARC-Record-ID").alias("record_id"),
        warc.field("WARC-Refers-To").alias("original_id"),
    )
    records = written(records, "warc-listing")
    responses = records.filter("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.first("bytes").alias("bytes"),
        F.first("digest").alias("digest"),
        F.first("page_id").alias("refers_to"),
    )
    revisits = records.filter("record_type = 'revisit'").drop("bytes", "digest")
    return responses.unionByName(
        join_summary(revisits, originals, "original_id"), allowMissingColumns=True
    ).select(
        "page_id",
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms. Requires a configured secret key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or os.environ.get(
        PSEUDONYM_KEY_VARIABLE
    )
    if not key:
        raise ValueError(
            f"set {PSEUDONYM_KEY_SETTING} or {PSEUDONYM_KEY_VARIABLE} to a secret key"
        )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, key)


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a token count histogram with totals, quantiles and retention at each context limit.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {TOKENIZER}, or name it in TOKENIZER_DIR"
        )
    tokenizer_path = Path(tokenizer_dir, TOKENIZER)
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the URLs of labelled documents, flagged ``unwanted`` if toxic or low quality.

    The join key, ``doc_id``, is the first number that starts a segment of the URL path.
    """
    doc_id = F.regexp_extract(url_filter.extract_path(F.col("url")), "/([0-9]++)", 1)
    page_urls = pages.select("url", doc_id.try_cast("long").alias("doc_id")).distinct()
    unwanted = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    return join_lookup(
        page_urls, labels.select("doc_id", unwanted), "doc_id", ["url"], "inner"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_url_rules(
        labelled_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES).drop("url")
