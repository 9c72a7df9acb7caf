"""Row-level data contract enforcement: publish valid rows and quarantine invalid rows with their failed checks."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators.combine import broadcast_if_small
from quayline.operators.concurrency import map_concurrently
from quayline.quality.contracts import (
    Contract,
    contract_files,
    flag_check_name,
    is_invalid_flag,
    read_contract,
    required_tables,
)
from quayline.sources import files
from quayline.sources.reports import Record
from quayline.sources.stored import StoredTable
from quayline.sources.tables import open_existing_tables

REPORT = "enforcement.json"
_PUBLISHED = "published"
_QUARANTINED = "quarantined"


def find_missing_inputs(
    tables: Mapping[str, DataFrame], contract: Contract
) -> list[str]:
    """Return the tables and columns (as ``table.column``) that the contract requires but are missing."""
    contract_columns = (
        contract.primary_key,
        *contract.required_columns,
        *contract.flags,
        *contract.foreign_keys,
    )
    required = [
        *((contract.table, column) for column in contract_columns),
        *contract.references().values(),
    ]
    missing_tables = {table for table, _ in required if table not in tables}
    available = {
        (table, column) for table, df in tables.items() for column in df.columns
    }
    return sorted(
        missing_tables.union(
            ".".join(ref)
            for ref in required
            if ref[0] in tables and ref not in available
        )
    )


def with_failed_checks(
    tables: Mapping[str, DataFrame], contract: Contract
) -> DataFrame:
    """Return the contract's table with a ``failed_checks`` column of sorted, comma-separated check names.

    Invalid keys are computed from single columns and joined back. As long as they are small enough to broadcast,
    full rows are never shuffled.
    """
    df = tables[contract.table]
    key = contract.primary_key
    violations = {
        "primary_key": (
            key,
            df.groupBy(F.col(key).alias("value"))
            .count()
            .where("count > 1")
            .drop("count"),
        )
    }
    for column, (ref_table, ref_column) in contract.references().items():
        fk_df = df.select(F.col(column).alias("value"))
        ref_df = tables[ref_table].select(F.col(ref_column).alias("value"))
        violations[f"fk_{column}"] = column, fk_df.distinct().join(
            ref_df.distinct(), "value", "left_anti"
        )

    flagged_df = df.select(F.struct("*").alias("row"))
    failure_conditions = {
        flag_check_name(flag): is_invalid_flag(F.col("row")[flag])
        for flag in contract.flags
    }
    for check, (column, invalid_df) in violations.items():
        flagged_df = flagged_df.join(
            broadcast_if_small(invalid_df.toDF(check)),
            F.col("row")[column] == F.col(check),
            "left",
        )
        failure_conditions[check] = F.col(check).isNotNull()
    failure_conditions["primary_key"] |= F.col("row")[key].isNull()
    failed_checks = F.concat_ws(
        ",",
        *(
            F.when(failure_conditions[check], check)
            for check in sorted(failure_conditions)
        ),
    )
    return flagged_df.select("row.*", failed_checks.alias("failed_checks"))


@dataclass(frozen=True)
class ContractGate:
    """Stores each contract's published and quarantined rows under ``folder``, overwriting both in one commit."""

    spark: SparkSession
    folder: str

    def published(self, name: str) -> DataFrame:
        return self._table(name).read([_PUBLISHED]).drop("failed_checks")

    def quarantined(self, name: str) -> DataFrame:
        return self._table(name).read([_QUARANTINED])

    def enforce(self, data_dir: str, contracts_dir: str) -> list[Record]:
        """Enforce every contract file, write the report and return one result per contract.

        A contract that cannot be read, or whose tables or columns are missing, fails without stopping the others.
        Its previously published data is left unchanged.
        """
        paths = contract_files(self.spark, contracts_dir)
        results = map_concurrently(
            self.spark, lambda path: self._enforce_file(data_dir, path), paths
        )
        files.write_json(
            self.spark, files.join(self.folder, REPORT), {"contracts": results}
        )
        return results

    def _enforce_file(self, data_dir: str, path: str) -> Record:
        name = posixpath.basename(path).removesuffix(".json")
        result = {
            "contract": name,
            "table_name": None,
            "passed": False,
            "problem": None,
            "row_counts": {},
        }
        try:
            contract = read_contract(self.spark, path)
        except ValueError as error:
            return {**result, "problem": str(error)}
        result["table_name"] = contract.table
        tables = open_existing_tables(self.spark, data_dir, required_tables([contract]))
        if missing := find_missing_inputs(tables, contract):
            return {**result, "problem": f"missing: {', '.join(missing)}"}
        partition_expr = F.when(F.col("failed_checks") == "", _PUBLISHED).otherwise(
            _QUARANTINED
        )
        table = self._table(name)
        table.replace_partitions(
            with_failed_checks(tables, contract),
            partition_expr,
            {_PUBLISHED, _QUARANTINED},
            regroup=False,
        )
        counts = dict(sorted(table.read().groupBy("failed_checks").count().collect()))
        return {**result, "passed": not any(counts), "row_counts": counts}

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, files.join(self.folder, name))
