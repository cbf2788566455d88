"""Referential integrity checks for the foreign keys declared within a set of tables.

Child rows are counted per key before the join to the parent, so a hot key is joined as one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode, struct, xxhash64

from tillhouse.functions.text import concat_key
from tillhouse.model.spec import ForeignKey, TableSpec
from tillhouse.operators.joins import lookup_join, prefilter_by_keys, union_all
from tillhouse.sources.scratch import materialize


def get_foreign_keys(specs: Sequence[TableSpec]) -> dict[TableSpec, list[ForeignKey]]:
    """Return the foreign keys whose parent table is also in `specs`, grouped by child table."""
    names = {spec.name for spec in specs}
    keys_by_child = {
        spec: [key for key in spec.foreign_keys if key.parent in names]
        for spec in specs
    }
    return {spec: keys for spec, keys in keys_by_child.items() if keys}


def find_missing_keys(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each `reference_name` and `missing_key` with no parent row, and its `child_rows` count."""
    return _find_missing_keys(specs, tables).drop("pointer")


def find_orphan_rows(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `reference_name`, `row_key` and `missing_key` of every foreign key violation.

    Missing keys are computed first. Child rows are then prefiltered, without a shuffle, on a hash of
    their typed keys, so key strings are built and shuffled only for candidate orphans.
    """
    missing_keys = materialize(_find_missing_keys(specs, tables))

    def find_candidates(child: TableSpec, keys: list[ForeignKey]) -> DataFrame:
        key_hashes = posexplode(array(*[_reference_hash(child, key) for key in keys]))
        exploded = tables[child.name].select(
            "*", key_hashes.alias("reference", "pointer")
        )
        reference = array(*[struct(*_reference_columns(child, key)) for key in keys])[
            col("reference")
        ]
        prefiltered = prefilter_by_keys(exploded, missing_keys, ["pointer"]).withColumn(
            "held", reference
        )
        return prefiltered.select("held.*", concat_key(*child.key).alias("row_key"))

    candidates = materialize(
        union_all(*[find_candidates(*pair) for pair in get_foreign_keys(specs).items()])
    )
    orphans = lookup_join(
        candidates, missing_keys, ["reference_name", "missing_key"], "left_semi"
    )
    return orphans.select("reference_name", "row_key", "missing_key")


def find_referenced_keys(
    deleted_df: DataFrame, child_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the parent keys in `deleted_df` that `child_df` references, with their `child_rows` counts."""
    return _count_child_rows(child_df, columns).join(
        deleted_df, list(columns), "left_semi"
    )


def _find_missing_keys(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    def find_unmatched(child: TableSpec, key: ForeignKey) -> DataFrame:
        counts = _count_child_rows(tables[child.name], key.columns)
        unmatched = counts.join(tables[key.parent], list(key.columns), "left_anti")
        return unmatched.select(
            *_reference_columns(child, key), "child_rows", _reference_hash(child, key)
        )

    keys_by_child = get_foreign_keys(specs)
    return union_all(
        *[
            find_unmatched(child, key)
            for child, keys in keys_by_child.items()
            for key in keys
        ]
    )


def _reference_hash(child: TableSpec, key: ForeignKey) -> Column:
    return xxhash64(lit(child.name), lit(key.parent), *key.columns).alias("pointer")


def _count_child_rows(child_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        child_df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(count("*").alias("child_rows"))
    )


def _reference_columns(child: TableSpec, key: ForeignKey) -> list[Column]:
    name = lit(f"{child.name}.{key.columns[0]}").alias("reference_name")
    return [name, concat_key(*key.columns).alias("missing_key")]
