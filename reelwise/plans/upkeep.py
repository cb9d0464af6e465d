"""Maintenance jobs: table import and export, model import and table compaction."""

from collections.abc import Mapping

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.model.factors import FactorModel
from reelwise.plans.loading import LoadCounts, load_table, verdict
from reelwise.session import inline_table
from reelwise.sources.connectors import Connector, conform_columns
from reelwise.sources.models import ModelStore
from reelwise.sources.tables import DATASET_TABLES, Namespace


def import_table(
    connector: Connector,
    tables: Namespace,
    table: str,
    rename: Mapping[str, str] | None = None,
) -> LoadCounts:
    """Upsert an external table into ``movies``, ``links``, ``ratings`` or ``tags``, after renaming its columns.

    Rows without a valid key are quarantined. Any other value that cannot be cast is stored as null.
    """
    spec = next((spec for spec in DATASET_TABLES if spec.name == table), None)
    if spec is None:
        raise ValueError(
            f"expected one of {[spec.name for spec in DATASET_TABLES]}, got {table}"
        )
    source_df = connector.read().withColumnsRenamed(dict(rename or {}))
    typed_cols = conform_columns(source_df, spec)
    reason = F.coalesce(
        *(F.when(typed_cols[name].isNull(), f"bad_{name}") for name in spec.key)
    )
    columns = [column.alias(name) for name, column in typed_cols.items()]
    return load_table(
        source_df.select(
            *columns, *verdict(reason, F.to_json(F.struct(source_df["*"])))
        ),
        tables,
        spec,
    )


def export_table(
    tables: Namespace,
    table: str,
    connector: Connector,
    rename: Mapping[str, str] | None = None,
) -> None:
    """Write all rows of a table to an external system, after renaming its columns."""
    connector.write(read_table(tables, table).withColumnsRenamed(dict(rename or {})))


def read_table(tables: Namespace, table: str) -> DataFrame:
    """Read the current rows of any table in the namespace."""
    return tables.open(table).read()


def import_mllib_model(
    mllib_dir: str, store: ModelStore, overwrite: bool = False
) -> None:
    """Import a saved MLlib ALS model, so that it can be served and trained further."""
    store.save(FactorModel.from_mllib(ALSModel.load(mllib_dir)), overwrite)


def compact_table(tables: Namespace, table: str) -> DataFrame:
    """Compact a table so that it can be read in a single scan, and return its obsolete paths.

    Nothing is deleted here, as jobs that started earlier may still be reading those paths.
    """
    keyed_table = tables.open(table)
    keyed_table.compact()
    return inline_table(
        tables.spark,
        [(path,) for path in keyed_table.log.obsolete_paths()],
        "obsolete_path string",
    )
