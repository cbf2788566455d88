"""Read a folder of operational extracts with their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.operational import OPERATIONAL_TABLES, PRODUCT_ITEMS, SALE_FEED
from tillhouse.model.spec import index_by_name
from tillhouse.sources.files import Folder

EXTRACT_SPECS = OPERATIONAL_TABLES | index_by_name(PRODUCT_ITEMS, SALE_FEED)


class Extracts(Mapping[str, DataFrame]):
    """Mapping of the tables in a folder, each stored as a `NAME.parquet` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(EXTRACT_SPECS[name].schema)
        return reader.parquet(self._folder / f"{name}.parquet")

    def __contains__(self, name: object) -> bool:
        return name in EXTRACT_SPECS and self._folder.has(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in EXTRACT_SPECS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def pick(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables, all of which must exist."""
        return {name: self[name] for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream, picking up new files as they arrive."""
        reader = self._spark.readStream.schema(EXTRACT_SPECS[name].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob matching only it.
        return reader.parquet(self._folder / f"{name}[.]parquet")


def read_extracts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder and return them in the requested order."""
    return list(Extracts(spark, folder).pick(*names).values())
