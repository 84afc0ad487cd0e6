"""The main job: build the three housing tables, publish two of them and load two into the warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.columns import get_double_columns
from hearthmart.operators.joins import union_all
from hearthmart.plans import ZIP_YEAR
from hearthmart.plans.appraisals import APPRAISAL_TABLE
from hearthmart.plans.facts import (
    ALL_SOURCES,
    FACT_TABLE,
    Sources,
    build_validated_yearly_tables,
    prepare_facts_for_write,
    read_sources,
)
from hearthmart.plans.postal import DIMENSION_TABLE, build_validated_dimension
from hearthmart.runtime.concurrency import run_concurrently
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.run import Run
from hearthmart.sinks.snapshots import SnapshotTable, Storage
from hearthmart.sinks.warehouse import FolderWarehouse, Warehouse, load_snapshots

BUILT_TABLES = (APPRAISAL_TABLE, FACT_TABLE, DIMENSION_TABLE)
PUBLISHED_TABLES = (DIMENSION_TABLE, APPRAISAL_TABLE)
LOADED_TABLES = (DIMENSION_TABLE, FACT_TABLE)

_UNIQUE_KEYS = {APPRAISAL_TABLE: ZIP_YEAR, FACT_TABLE: ZIP_YEAR}


@dataclass(frozen=True)
class LoadChoices:
    """Options for warehouse loads. Columns listed here are skipped for tables that do not have them.

    Attributes:
        snapshots: Which snapshots to load: all, the one with the greatest label, or those with the given labels.
        ignore: Columns to exclude when comparing rows for deduplication.
        replace: Overwrite the warehouse table instead of appending to it.
        storage: Partition columns and writer options for the warehouse tables.
    """

    snapshots: Literal["all", "newest"] | Sequence[str] = "all"
    ignore: Sequence[str] = ()
    replace: bool = False
    storage: Storage = Storage()


class Job:
    """A pipeline run and its output destinations.

    The bucket and the warehouse default to subdirectories of the run's output directory. ``publish`` and ``load``
    take a boolean, or table names to use instead of the two defaults; other tables in the destination are untouched.
    Every step is idempotent per run label, so an interrupted job can be resumed by rerunning it with the same label.
    """

    def __init__(
        self,
        run: Run,
        bucket: str | None = None,
        warehouse: Warehouse | None = None,
        *,
        publish: bool | Sequence[str] = True,
        load: bool | Sequence[str] = True,
        choices: LoadChoices = LoadChoices(),
    ):
        self.run = run
        self.bucket = bucket or f"{run.output_dir}/bucket"
        self.warehouse = warehouse or FolderWarehouse(
            run.spark, f"{run.output_dir}/warehouse"
        )
        self.published_tables = _resolve_table_names(publish, PUBLISHED_TABLES)
        self.loaded_tables = _resolve_table_names(load, LOADED_TABLES)
        self.choices = choices

    @passing_stages()
    def execute(self, open_sources: Callable[[], Sources]) -> None:
        """Build all tables, then write each to its destinations independently of the others.

        The sources are opened only if the run is still missing a snapshot.
        """
        run = self.run
        tables = (
            {} if all(map(run.has, BUILT_TABLES)) else build_tables(open_sources(), run)
        )

        def write_table(name: str) -> None:
            snapshot = run.save(name, tables[name]) if tables else run.read(name)
            steps = (
                [partial(run.table(name).publish, self.bucket)]
                if name in self.published_tables
                else []
            )
            if name in self.loaded_tables:
                steps.append(partial(self._load, run.table(name), snapshot.columns))
            run_concurrently(run.spark, *steps)

        run_concurrently(
            run.spark, *(partial(write_table, name) for name in BUILT_TABLES)
        )

    def summary(self) -> DataFrame:
        """Compute control totals for each table and destination by reading back the stored data."""
        tables = {("snapshot", name): self.run.table(name) for name in BUILT_TABLES}
        tables |= {
            ("bucket", name): SnapshotTable(self.run.spark, self.bucket, name)
            for name in self.published_tables
        }
        outputs = {
            key: table.read_all().drop(table.column) for key, table in tables.items()
        }
        outputs |= {
            ("warehouse", name): self.warehouse.read(name)
            for name in self.loaded_tables
        }
        values_sql = ", ".join(
            f"('{destination}', '{name}')" for destination, name in outputs
        )
        placeholder_rows = self.run.spark.sql(
            f"VALUES {values_sql} AS places(destination, table_name)"
        )
        return aggregate(
            union_all(
                [
                    *(_compute_row_metrics(df, *key) for key, df in outputs.items()),
                    placeholder_rows,
                ]
            ),
            ["destination", "table_name"],
            row_count="count(cells)",
            zip_count="count(DISTINCT zip)",
            filled_cells="coalesce(sum(cells), 0L)",
            value_sum="coalesce(sum(value), 0D)",
        )

    def _load(self, table: SnapshotTable, columns: Sequence[str]) -> None:
        labels = self.choices.snapshots
        storage = self.choices.storage
        if isinstance(labels, str):
            labels = {"all": table.labels(), "newest": table.labels()[-1:]}[labels]
        load_snapshots(
            table,
            self.warehouse,
            self.run.label,
            labels=labels,
            ignore=[name for name in self.choices.ignore if name in columns],
            unique_key=_UNIQUE_KEYS.get(table.name, ()),
            exact=table.name == DIMENSION_TABLE,
            replace=self.choices.replace,
            storage=Storage(
                tuple(name for name in storage.partition_by if name in columns),
                storage.options,
            ),
        )


def build_tables(sources: Sources, run: Run) -> dict[str, DataFrame]:
    """Build the three output tables. Appraisal aggregates are computed once and reused in the fact table."""
    yearly, dimension = run_concurrently(
        run.spark,
        lambda: build_validated_yearly_tables(sources, run),
        lambda: build_validated_dimension(
            sources["postal_codes"], sources["home_values"], run
        ),
    )
    return {
        APPRAISAL_TABLE: yearly["appraisals"],
        FACT_TABLE: prepare_facts_for_write(yearly, run),
        DIMENSION_TABLE: dimension,
    }


def full_job(spark: SparkSession, data_dir: str, job: Job | None = None) -> DataFrame:
    """Run the full job on the source tables and return its control totals."""
    job = job or Job(Run(spark))
    job.execute(partial(read_sources, spark, data_dir, ALL_SOURCES))
    return job.summary()


def _resolve_table_names(
    selection: bool | Sequence[str], defaults: tuple[str, ...]
) -> tuple[str, ...]:
    if isinstance(selection, bool):
        return defaults if selection else ()
    if unknown := set(selection) - set(BUILT_TABLES):
        raise ValueError(f"the job builds no table {', '.join(sorted(unknown))}")
    return tuple(selection)


def _compute_row_metrics(df: DataFrame, destination: str, table_name: str) -> DataFrame:
    double_columns = get_double_columns(df)
    non_null_count_sql = " + ".join(
        f"int(`{column}` IS NOT NULL)"
        for column in df.columns
        if column not in double_columns
    )
    return df.withColumn(
        "_values", F.array_compact(F.array(*double_columns))
    ).selectExpr(
        f"'{destination}' AS destination",
        f"'{table_name}' AS table_name",
        "zip",
        f"size(_values) + {non_null_count_sql} AS cells",
        "aggregate(_values, 0D, (total, value) -> total + value) AS value",
    )
