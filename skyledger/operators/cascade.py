"""Cascading deletes based on the declared foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from skyledger.operators.joins import lookup, union_all
from skyledger.sources.database import Database
from skyledger.sources.scratch import materialize


@dataclass
class DeletePlan:
    """The retained and deleted rows of each affected table.

    Each deleted row has a ``cause`` column: the id of the root row that triggered its deletion.
    """

    kept: dict[str, DataFrame] = field(default_factory=dict)
    removed: dict[str, DataFrame] = field(default_factory=dict)


def count_blocking_children(db: Database, parent: str) -> DataFrame | None:
    """Count the rows referencing each ``parent_id``, per non-cascading foreign key.

    Return None if no such key references ``parent``.
    """
    count_dfs = [
        db[child.name]
        .filter(isnotnull(fk.column))
        .groupBy(col(fk.column).alias("parent_id"))
        .agg(
            lit(child.name).alias("child_table"),
            lit(fk.column).alias("child_column"),
            count("*").alias("blocking_rows"),
        )
        for child, fk in db.model.foreign_keys(parent)
        if not fk.cascades
    ]
    return union_all(count_dfs) if count_dfs else None


def plan_delete(db: Database, table_name: str, condition: Column) -> DeletePlan:
    """Plan the deletion of the rows matching ``condition``, without modifying any table.

    Rows referenced by a non-cascading foreign key are retained. Rows that reference a deleted row
    through cascading keys are deleted too, so no orphans are created. Existing orphans are retained.
    """
    id_column = db.model[table_name].id
    to_delete_df = db[table_name].filter(condition)
    if (blockers_df := count_blocking_children(db, table_name)) is not None:
        blocked_ids_df = blockers_df.select(col("parent_id").alias(id_column))
        to_delete_df = materialize(
            lookup(to_delete_df, blocked_ids_df, id_column, "anti")
        )
        retained_df = lookup(
            db[table_name], to_delete_df.select(id_column), id_column, "anti"
        )
    else:
        to_delete_df = materialize(to_delete_df)
        retained_df = db[table_name].filter(~condition.eqNullSafe(True))
    cause = col(id_column) if id_column else lit(None).cast("bigint")
    plan = DeletePlan(
        {table_name: retained_df}, {table_name: to_delete_df.withColumn("cause", cause)}
    )
    _cascade_delete(db, table_name, plan.removed[table_name], plan)
    return plan


def _cascade_delete(
    db: Database, parent: str, deleted_parents_df: DataFrame, plan: DeletePlan
) -> None:
    for child, fk in db.model.foreign_keys(parent):
        if not fk.cascades:
            continue
        downstream_fks = [fk for _, fk in db.model.foreign_keys(child.name)]
        if not all(fk.cascades for fk in downstream_fks):
            raise ValueError(
                f"a delete can't cascade into {child.name}, which other rows protect"
            )
        deleted_keys_df = deleted_parents_df.select(
            col(db.model[parent].id).alias(fk.column), "cause"
        )
        child_df = plan.kept[child.name] if child.name in plan.kept else db[child.name]
        to_delete_df = lookup(child_df, deleted_keys_df, fk.column, "inner")
        if downstream_fks:
            to_delete_df = materialize(to_delete_df)
        plan.kept[child.name] = lookup(child_df, deleted_keys_df, fk.column, "anti")
        previous_df = plan.removed.get(child.name)
        plan.removed[child.name] = (
            to_delete_df
            if previous_df is None
            else previous_df.unionByName(to_delete_df)
        )
        _cascade_delete(db, child.name, to_delete_df, plan)
