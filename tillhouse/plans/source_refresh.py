"""Maintain a typed copy of the operational tables through full refreshes from their extracts."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit

from tillhouse.model.operational import OPERATIONAL_TABLES
from tillhouse.model.spec import TableSpec, group_by_dependency_level
from tillhouse.operators.foreign_keys import get_foreign_keys, find_orphan_rows
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.target import Snapshot, Target

ORPHAN_ROWS = "orphan_rows"


class InvalidExtractsError(ValueError):
    """Raised for missing extracts, duplicate keys or nulls in required columns.

    `problems` maps each violation to its count.
    """

    def __init__(self, problems: dict[str, int]):
        super().__init__(
            "; ".join(f"{kind} ({count})" for kind, count in sorted(problems.items()))
        )
        self.problems = problems


def refresh_source(
    extracts: Mapping[str, DataFrame], target: Target, empty_absent: bool = False
) -> Snapshot:
    """Atomically replace all nineteen operational tables; those without an extract are left empty.

    The entire refresh fails if there are no extracts, a key is duplicated or a required column
    contains a null. It also fails if a non-empty table has no extract, unless `empty_absent`
    allows truncating it. Foreign key violations do not fail the refresh, because extracts are
    taken sequentially from a live database: orphan rows are loaded and listed in `orphan_rows`.
    """
    extract_specs = [
        spec for spec in OPERATIONAL_TABLES.values() if spec.name in extracts
    ]
    if not extract_specs:
        raise InvalidExtractsError(
            {"tables without an extract": len(OPERATIONAL_TABLES)}
        )
    snapshot = target.published()
    missing_extracts = [
        name for name in OPERATIONAL_TABLES if name in snapshot and name not in extracts
    ]
    row_counts = {
        name: snapshot[name].count()
        for name in missing_extracts
        if snapshot.paths(name)
    }
    data_loss_problems = {
        f"{name}: rows without an extract": count
        for name, count in row_counts.items()
        if count
    }
    if data_loss_problems and not empty_absent:
        raise InvalidExtractsError(data_loss_problems)

    draft = target.draft(from_scratch=True)
    for spec in OPERATIONAL_TABLES.values():
        draft.create_empty(spec.name, spec.schema)

    def write_table(spec: TableSpec) -> None:
        draft.replace(
            spec.name, extracts[spec.name].select(*spec.columns).to(spec.schema)
        )

    for dependency_level in group_by_dependency_level(extract_specs):
        run_concurrently(target.spark, write_table, dependency_level)

    # Validate the staged copies so that an extract modified mid-run cannot bypass the checks.
    staged = {spec.name: draft[spec.name] for spec in extract_specs}
    table_problems = run_concurrently(
        target.spark, lambda s: _count_problems(s, staged[s.name]), extract_specs
    )
    if problems := dict(ChainMap(*table_problems)):
        draft.discard()
        raise InvalidExtractsError(problems)
    if get_foreign_keys(extract_specs):
        draft.replace(ORPHAN_ROWS, find_orphan_rows(extract_specs, staged))
    return draft.publish()


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and number of `null_cells` for each table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        cell_count = F.count("*") * len(df.columns)
        return df.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (cell_count - sum(map(F.count, df.columns))).alias("null_cells"),
        )

    return union_all(*[profile_table(name, df) for name, df in tables.items()])


def _count_problems(spec: TableSpec, df: DataFrame) -> dict[str, int]:
    """Count a table's duplicate keys and the nulls in each required column, in a single pass."""
    required_columns = [field.name for field in spec.fields if field.required]
    per_key = df.groupBy(*spec.key).agg(
        (F.count("*") > 1).cast("int").alias("repeated key"),
        *[
            count_if(isnull(column)).alias(f"null in {column}")
            for column in required_columns
        ],
    )
    totals = per_key.agg(
        *[F.sum(c).alias(c) for c in per_key.columns[len(spec.key) :]]
    ).first()
    return {
        f"{spec.name}: {problem}": count
        for problem, count in totals.asDict().items()
        if count
    }
