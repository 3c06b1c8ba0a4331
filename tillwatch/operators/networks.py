"""Graph analysis of employees connected by shared terminals.

Both operators use bipartite employee-terminal edges instead of enumerating employee pairs, so
even a terminal shared by all employees adds only one edge per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.distributed.components import connected_components
from tillwatch.distributed.joins import join_lookup, join_summary
from tillwatch.functions.signals import is_suspicious
from tillwatch.operators.labels import offenders
from tillwatch.settings import FeatureRules
from tillwatch.sources.workspace import materialize

_EDGE_KEY = ["employee_id", "pos_terminal_id"]


def shared_terminal_groups(
    lines: DataFrame, min_lines: int = 3, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Find connected components of employees linked by suspicious activity on shared terminals.

    An edge requires at least ``min_lines`` distinct suspicious lines. Each component's
    ``group_id`` is its smallest employee ID.
    """
    edges = materialize(
        lines.filter(is_suspicious(rules))
        .dropna(subset=_EDGE_KEY)
        .groupBy(*_EDGE_KEY)
        .agg(F.count_distinct("transaction_id").alias("lines"))
        .filter(F.col("lines") >= min_lines)
        .select(*_EDGE_KEY)
    )
    # Represent each terminal by its smallest employee ID to get an employee-only graph.
    hubs = edges.groupBy("pos_terminal_id").agg(
        F.min("employee_id").alias("first_employee")
    )
    employee_edges = materialize(join_summary(edges, hubs, "pos_terminal_id", "inner"))
    components = connected_components(employee_edges, "employee_id", "first_employee")
    members = materialize(
        employee_edges.groupBy("employee_id")
        .agg(
            F.count_if(F.col("employee_id") == F.col("first_employee")).alias(
                "terminals"
            )
        )
        .join(
            components.withColumnRenamed("node", "employee_id"), "employee_id", "left"
        )
        .select(
            "employee_id",
            F.coalesce("root", "employee_id").alias("group_id"),
            "terminals",
        )
    )
    sizes = members.groupBy("group_id").agg(
        F.count("*").alias("employee_count"), F.sum("terminals").alias("terminal_count")
    )
    return join_summary(members, sizes, "group_id", "inner").select(
        "employee_id", *sizes.columns
    )


def propagate_risk(
    lines: DataFrame, labels: DataFrame, iterations: int = 10, label_weight: float = 0.5
) -> DataFrame:
    """Propagate risk from confirmed offenders through the employee-terminal graph.

    Each iteration sets a terminal's exposure to the mean over its employees, weighted by line
    count. An employee's exposure then blends their label (weighted by ``label_weight``) with the
    weighted mean exposure of their terminals.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    weighted = (
        lines.dropna(subset=_EDGE_KEY)
        .groupBy(*_EDGE_KEY)
        .agg(F.count("*").alias("weight"))
    )
    labelled = join_summary(weighted, offenders(labels), "employee_id")
    edges = materialize(labelled.fillna({"label": 0}))
    mean_exposure = F.sum(F.col("weight") * F.col("exposure")) / F.sum("weight")
    blended_exposure = F.max("label") * label_weight + mean_exposure * (
        1 - label_weight
    )

    edge_exposures = edges.withColumn("exposure", F.col("label").cast("double"))
    for _ in range(iterations):
        terminals = materialize(
            edge_exposures.groupBy("pos_terminal_id").agg(
                mean_exposure.alias("exposure")
            )
        )
        employees = (
            join_lookup(edges, terminals, "pos_terminal_id", ["employee_id"], "inner")
            .groupBy("employee_id")
            .agg(blended_exposure.alias("exposure"))
        )
        edge_exposures = join_summary(edges, employees, "employee_id", "inner")

    def to_entities(entity_type: str, exposures: DataFrame) -> DataFrame:
        renamed = exposures.toDF("entity_id", "exposure")
        return renamed.select(F.lit(entity_type).alias("entity_type"), "*")

    return to_entities("employee", employees).unionByName(
        to_entities("terminal", terminals)
    )
