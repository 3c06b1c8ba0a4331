"""Generate candidate pairs from inverted lists of hashed values, avoiding a full self-join.

Two sets that share at least ``needed`` values must share one outside the ``needed - 1`` most
frequent values of each (the prefix filter; Chaudhuri, Ganti and Kaushik, 2006). Frequent values are
therefore left out of the index, and the remaining values produce few false positives.

An inverted list is the set of rows for one ``value``, each with a ``node``. Rows are kept narrow
for as long as possible. ``profiles`` is joined last to prune most pairs, using each node's
``n_shingles``, its sketch ``signature``, the number of sketch values a match may lack
(``spare_values``), and ``outline``, a bitmap of its full set (the bitmap filter; Sandes, Teodoro
and Melo, 2020).

Each pair has the nodes ``one`` and ``other``, and an ``anchor`` key shared by related pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.distributed.joins import join_summary
from tillwatch.llm.shingles import OUTLINE_WORDS, SIGNATURE_WORDS
from tillwatch.sources.workspace import written

# Longer lists are salted into blocks of about this many members.
_BLOCK_SIZE = 256

# Maximum number of a node's earlier lists tracked per row, to bound the row width.
_EARLIER_LISTS = 32

# A node's profile, as a struct column or a mapping of field names to columns.
Profile = Column | dict[str, Column | list[Column]]


def build_prefix_index(sets: DataFrame) -> DataFrame:
    """Index each ``node`` by the ``values`` that pass the prefix filter for overlap ``needed``.

    ``reach`` is the value's rank among the node's ``size`` values, most frequent first.
    ``typicality`` is the frequency-weighted fraction of its values shared with other nodes, and is
    highest for the original in a group of near-duplicates. Values unique to one node cannot produce
    a pair and are dropped.
    """
    sized = sets.withColumn("size", F.size("values"))
    postings = sized.select(
        "node", "needed", "size", F.explode("values").alias("value")
    )
    value_counts = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("holders"), "value")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typicality = F.sum(1 - 1 / F.col("holders")).over(node_window) / F.col("size")
    return (
        join_summary(postings, value_counts, "value", "inner")
        .withColumns(
            {
                "reach": F.row_number().over(rank_window),
                "typicality": typicality.cast("float"),
            }
        )
        .filter(F.col("reach") >= F.col("needed"))
        .select("value", "node", "size", "reach", "typicality")
    )


def find_pivot_pairs(lists: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Return at most one candidate pair per node, with the pivot it co-occurs with most often.

    A list's pivot is the node with the highest ``typicality``.
    """
    pivot_node = F.max(F.struct("typicality", "node"))["node"]
    pivots = lists.groupBy("value").agg(pivot_node.alias("other"))
    pairs = (
        join_summary(lists, pivots, "value", "inner")
        .filter("node != other")
        .groupBy(F.col("node").alias("one"), "other")
        .count()
        .groupBy("one")
        .agg(F.max(F.struct("count", "other"))["other"].alias("other"))
    )
    enriched = join_node_column(
        pairs, profiles.withColumn("profile", F.struct("*")), "profile"
    )
    candidates = enriched.filter(
        _is_candidate_pair(F.col("one_profile"), F.col("other_profile"), percent)
    )
    return candidates.select("one", "other", F.col("other").alias("anchor"))


def find_remaining_pairs(
    lists: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Return distinct candidate pairs that share a list but not a ``group``, with ``distance``."""
    return (
        first_meetings(lists, profiles, percent)
        .groupBy("one", "other")
        .agg(F.min("anchor").alias("anchor"), F.min("distance").alias("distance"))
    )


def first_meetings(lists: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Generate the candidate pairs for :func:`find_remaining_pairs`, before deduplication.

    Every cross-group pair includes a node outside the list's largest group. Only those nodes probe
    the list, so a single-group list needs no comparisons regardless of its length.

    A non-null ``reach`` is an upper bound on the shingle overlap with any node first encountered in
    this list. Such rows are paired only in their first shared list, and again only if the previous
    shared list is outside the ``_EARLIER_LISTS`` lookback window. Pairs of two ``relisted`` rows
    are skipped because other lists cover them.
    """
    multi_group = written(
        _filter_multi_group_lists(lists, profiles, percent), "mixed-lists"
    )
    members = multi_group.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    probes = multi_group.filter(F.col("group") != F.col("main_group")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    (members, member), (probes, probe) = _flatten_join_side(
        members, "member"
    ), _flatten_join_side(probes, "stray")
    joined = members.join(probes.hint("merge"), ["value", "block"])
    sizes = member["n_shingles"], probe["n_shingles"]
    max_overlap = F.least(*sizes, member["reach"], probe["reach"])
    return joined.filter(
        ((member["group"] == member["main_group"]) | (member["group"] < probe["group"]))
        & ~(member["relisted"] & probe["relisted"])
        & (max_overlap * (100 + percent) >= sum(sizes) * percent)
        & _is_candidate_pair(member, probe, percent)
        & ~F.arrays_overlap(member["earlier"], probe["earlier"])
    ).select(
        member["node"].alias("one"),
        probe["node"].alias("other"),
        member["main_group"].alias("anchor"),
        F.coalesce(
            _outline_distance(member, probe), _signature_distance(member, probe)
        ).alias("distance"),
    )


def _flatten_join_side(rows: DataFrame, name: str) -> tuple[DataFrame, Profile]:
    """Return one join side with flat, prefixed columns, and those columns keyed by original name.

    Flattening avoids unpacking arrays for every joined pair. The join is far more expensive than
    its input size suggests, so the partition count is fixed to prevent adaptive query execution
    (AQE) from coalescing partitions.
    """
    widths = {"signature": SIGNATURE_WORDS, "outline": OUTLINE_WORDS}
    flat_cols = {
        f"{name}_{field}": F.col(field) for field in rows.columns if field not in widths
    }
    profile = {field: F.col(f"{name}_{field}") for field in rows.columns}
    for field, width in widths.items():
        words = {f"{name}_{field}{i}": F.col(field)[i] for i in range(width)}
        flat_cols, profile[field] = flat_cols | words, list(map(F.col, words))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flattened = rows.withColumns(flat_cols).select("value", "block", *flat_cols)
    return flattened.repartition(n_partitions, "value", "block"), profile


def _filter_multi_group_lists(
    lists: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Keep lists that span multiple groups and join in the node profiles.

    Rows are dropped if their ``reach`` is too low to match even the smallest set in the list.
    """
    list_stats = (
        lists.groupBy("value", "group")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("value")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("main_group"),
            F.ceil(F.sum("count") / _BLOCK_SIZE).alias("blocks"),
            F.count("*").alias("groups"),
            F.min("size").cast("long").alias("least_size"),
        )
        .filter("groups > 1")
    )
    scaled_min_overlap = (F.col("size") + F.col("least_size")) * percent
    lookback = (
        Window.partitionBy("node")
        .orderBy(F.desc("reach"))
        .rowsBetween(-_EARLIER_LISTS, -1)
    )
    earlier = F.when(F.isnull("reach"), F.array()).otherwise(
        F.collect_list("value").over(lookback)
    )
    return (
        join_summary(lists, list_stats, "value", "inner")
        .filter(
            F.isnull("reach") | (F.col("reach") * (100 + percent) >= scaled_min_overlap)
        )
        .drop("typicality", "groups", "size", "least_size")
        .withColumn("earlier", earlier)
        .join(profiles, "node")
    )


def select_closest_pairs(pairs: DataFrame, n_buckets: int) -> DataFrame:
    """Hash pairs into ``n_buckets`` buckets and keep the lowest ``distance`` per node and bucket."""
    bucket = F.pmod(F.hash("one", "other"), F.lit(n_buckets)).alias("lot")
    pair = F.struct("distance", "one", "other", "anchor").alias("pair")
    exploded = pairs.select(
        F.explode(F.array("one", "other")).alias("node"), bucket, pair
    )
    return (
        exploded.groupBy("node", "lot")
        .agg(F.min("pair").alias("pair"))
        .select("pair.*")
        .distinct()
    )


def join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column from ``nodes`` onto each pair, as ``one_<column>`` and ``other_<column>``."""
    for join_key in ("one", "other"):
        lookup = nodes.select(
            F.col("node").alias(join_key), F.col(column).alias(f"{join_key}_{column}")
        )
        pairs = pairs.join(lookup, join_key)
    return pairs


def _is_candidate_pair(one: Profile, other: Profile, percent: int) -> Column:
    total_size = one["n_shingles"] + other["n_shingles"]
    min_symmetric_diff = F.coalesce(_outline_distance(one, other), F.lit(0))
    return (min_symmetric_diff * (100 + percent) <= total_size * (100 - percent)) & (
        _signature_distance(one, other) <= one["spare_values"] + other["spare_values"]
    )


def _outline_distance(one: Profile, other: Profile) -> Column:
    return _hamming_distance(one, other, "outline", OUTLINE_WORDS)


def _signature_distance(one: Profile, other: Profile) -> Column:
    return _hamming_distance(one, other, "signature", SIGNATURE_WORDS)


def _hamming_distance(one: Profile, other: Profile, field: str, words: int) -> Column:
    return sum(
        F.bit_count(one[field][i].bitwiseXOR(other[field][i])) for i in range(words)
    )
