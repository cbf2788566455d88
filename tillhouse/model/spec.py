"""Classes and helpers for declaring table schemas.

Parquet does not enforce constraints, so keys and limits are stored as metadata. These specs define
the schemas for readers, the rules for validation and the dependency order for loads.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition.

    `width` is the maximum number of characters in a string or digits in an integer. Alternatively,
    `fits` names a narrower type that the values must fit.
    """

    name: str
    data_type: DataType
    required: bool = True
    width: int | None = None
    fits: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose non-null values must exist in the same-named columns of the `parent` table."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition with its primary key, unique columns, foreign keys and identity column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    identity: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every column is nullable so that unexpected nulls can be reported."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


def text(name: str, width: int | None = None, required: bool = True) -> Field:
    return Field(name, StringType(), required, width=width)


def integer_field(name: str, digits: int | None = None, required: bool = True) -> Field:
    return Field(name, LongType(), required, width=digits)


def decimal_field(
    name: str, precision: int, scale: int, required: bool = True
) -> Field:
    return Field(name, DecimalType(precision, scale), required)


def timestamp_field(name: str, required: bool = True) -> Field:
    return Field(name, TimestampNTZType(), required)


def make_foreign_keys(**parent_by_column: str) -> tuple[ForeignKey, ...]:
    """Declare single-column foreign keys, as in `make_foreign_keys(store_id="stores")`."""
    return tuple(
        ForeignKey((column,), parent) for column, parent in parent_by_column.items()
    )


def index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels so that each comes after all of its parents in `specs`."""
    specs_by_name = index_by_name(*specs)
    sorter = TopologicalSorter(
        {
            name: [
                key.parent for key in spec.foreign_keys if key.parent in specs_by_name
            ]
            for name, spec in specs_by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([specs_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
