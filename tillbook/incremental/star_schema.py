"""Sales star schema with region, product and sales rep dimensions, and stable surrogate keys across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordering import with_global_row_number
from tillbook.operators.reshape import (
    project,
    align_by_keys,
    union_by_name,
    union_with_label,
)
from tillbook.reports.definitions import daily_sales
from tillbook.sinks.warehouse import register_partitioned_table
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder

DIMENSIONS = ["region", "product", "sales_rep"]

_FACT_COLUMNS = ["date", "quantity", "price"]
_MEMBER_KEYS = ["dimension", "member_key"]


class SalesStarSchema:
    """Manages the ``<name>_facts``, ``<name>_region``, ``<name>_product`` and ``<name>_sales_rep`` tables.

    Each numbered load writes one new partition per table, so existing facts and keys never change.
    Null is treated as a regular dimension member, so every fact row has all three foreign keys.
    """

    def __init__(
        self, spark: SparkSession, name: str, warehouse_dir: str | None = None
    ):
        self._spark = spark
        self._folder = paths.join(
            warehouse_dir or spark.conf.get("spark.sql.warehouse.dir"), name
        )

        def register_table(part: str, columns: str, partition: str) -> str:
            folder = paths.join(self._folder, part)
            return register_partitioned_table(
                spark,
                folder,
                f"{columns}, {partition} INT",
                partition,
                f"{name}_{part}",
            )

        keys_ddl = ", ".join(f"{dimension}_key BIGINT" for dimension in DIMENSIONS)
        self.facts = register_table(
            "facts", f"date DATE, quantity INT, price DOUBLE, {keys_ddl}", "load"
        )
        self.dimensions = {
            d: register_table(d, "member STRING, member_key BIGINT", "first_load")
            for d in DIMENSIONS
        }

    def load(self, sales: DataFrame, load_id: int) -> None:
        """Load sales under a sequential ID starting at 1. Completed loads are skipped; interrupted ones rerun.

        Surrogate keys are assigned to new members in name order, so a rerun produces the same keys.
        """
        if paths.exists(self._spark, self._marker(load_id)):
            return
        if load_id != 1 and not paths.exists(self._spark, self._marker(load_id - 1)):
            raise ValueError(f"Load {load_id - 1} has to finish before load {load_id}")
        paths.check_no_input_overlap(sales, self._folder)
        self._add_members(sales, load_id)
        for dimension, table in self.dimensions.items():
            members = project(
                self._spark.table(table),
                **{dimension: "member", f"{dimension}_key": "member_key"},
            )
            sales = join_null_safe(sales, members, [dimension], "left")
        facts = sales.select(*_FACT_COLUMNS, *(f"{name}_key" for name in DIMENSIONS))
        self._insert(facts, self.facts, "load", load_id)
        self._check_keys(load_id)
        paths.touch(self._spark, self._marker(load_id))

    def member_totals(self) -> DataFrame:
        """Return the transaction count, total quantity and total revenue for every dimension member."""
        totals = align_by_keys(
            [self._members(), daily_sales(self._facts_by_member(), _MEMBER_KEYS)],
            _MEMBER_KEYS,
        )
        measures = ["transaction_count", "total_quantity", "total_revenue"]
        return totals.select(
            "dimension", "member", "member_key", "first_load", *measures
        )

    def _add_members(self, sales: DataFrame, load_id: int) -> None:
        """Insert new members into all dimensions, using a single scan and a shared surrogate key sequence."""
        existing = self._members().filter(F.col("first_load") < load_id)
        incoming = sales.unpivot([], DIMENSIONS, "dimension", "member").distinct()
        key = F.col("position") + (
            collect_metrics(existing, last=F.max("member_key")).last or 0
        )
        with ScratchFolder(self._spark) as scratch:
            new_members = scratch.store(
                join_null_safe(incoming, existing, incoming.columns, "left_anti")
            )
            new_members = with_global_row_number(new_members, incoming.columns)
            for dimension, table in self.dimensions.items():
                rows = project(
                    new_members.filter(F.col("dimension") == dimension),
                    member="member",
                    member_key=key,
                )
                self._insert(rows, table, "first_load", load_id)

    def _check_keys(self, load_id: int) -> None:
        facts = self._facts_by_member().filter(F.col("load") == load_id)
        key_counts = aggregate(
            union_by_name([facts, self._members()]),
            _MEMBER_KEYS,
            rows=F.count("first_load"),
        )
        if violation := key_counts.filter("rows != 1").head():
            raise RuntimeError(
                f"The {violation.dimension} key {violation.member_key} has {violation.rows} dimension rows"
            )

    def _members(self) -> DataFrame:
        return union_with_label(
            "dimension",
            {name: self._spark.table(table) for name, table in self.dimensions.items()},
        )

    def _facts_by_member(self) -> DataFrame:
        facts = self._spark.table(self.facts).withColumnsRenamed(
            {f"{name}_key": name for name in DIMENSIONS}
        )
        return facts.unpivot([*_FACT_COLUMNS, "load"], DIMENSIONS, *_MEMBER_KEYS)

    def _insert(
        self, rows: DataFrame, table: str, partition: str, load_id: int
    ) -> None:
        insert_sql = (
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({partition} = :number) "
        )
        self._spark.sql(
            insert_sql + "SELECT * FROM {rows}",
            {"table": table, "number": load_id},
            rows=rows,
        )

    def _marker(self, load_id: int) -> str:
        return paths.join(self._folder, f"_LOAD_{load_id}_FINISHED")
