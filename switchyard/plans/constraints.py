"""Checks that the stored tables keep their references, unique keys and value lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.joins import bounded, lookup_join
from switchyard.plans.accounts import ROLES
from switchyard.sources.store_writer import write_table
from switchyard.sources.tables import CallStore

# Columns that hold an id of another table, columns without repeated values, and columns with a fixed list of values.
REFERENCES = {
    "branches": {"dm_id": "district_managers"},
    "staff": {"dm_id": "district_managers", "branch_id": "branches"},
    "app_users": {"staff_id": "staff"},
    "cdr_records": {
        "dm_id": "district_managers", "branch_id": "branches", "staff_id": "staff", "batch_id": "ingestion_batches"},
    "ingestion_issues": {"batch_id": "ingestion_batches"},
}
UNIQUE = {"district_managers": ["key"], "app_users": ["email"], "cdr_records": ["dedup_key"]}
VALUES = {
    "cdr_records": {"direction": ["Inbound", "Outbound"]},
    "ingestion_batches": {"status": ["pending", "processing", "completed", "failed"]},
    "app_users": {"role": list(ROLES)},
}
TABLES = sorted({*REFERENCES, *UNIQUE, *VALUES})


def broken_rows(store: CallStore, table: str) -> DataFrame:
    """table_name, column_name, rule and id of each row that breaks a rule, once for each rule.

    References and value lists are checked in one pass over the table; only rows with a repeated
    value are looked up again. Null values break nothing.
    """
    rows = store.table(table).select("id", *{*REFERENCES.get(table, {}), *VALUES.get(table, {})} - {"id"})
    bad = lambda column, rule, broken: F.when(F.col(column).isNotNull() & broken, F.struct(
        F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
    checks = [bad(column, "value", ~F.col(column).isin(values)) for column, values in VALUES.get(table, {}).items()]
    for column, other in REFERENCES.get(table, {}).items():
        known = store.table(other).select(F.col("id").alias(column), F.lit(True).alias(f"_{column}")).distinct()
        rows = lookup_join(rows, known, column)
        checks.append(bad(column, "reference", F.col(f"_{column}").isNull()))
    head = F.lit(table).alias("table_name")
    name = F.col("id").cast("string").alias("id")
    none = F.array().cast("array<struct<column_name: string, rule: string>>")
    found = rows.select(head, F.explode(F.array_compact(F.array(*checks)) if checks else none).alias("c"), name)
    found = found.select("table_name", "c.column_name", "c.rule", "id")
    for column in UNIQUE.get(table, []):
        values = store.table(table).filter(F.col(column).isNotNull())
        repeated = values.groupBy(column).agg(F.count("*").alias("n")).filter("n > 1").select(column)
        found = found.unionByName(values.join(bounded(repeated), column, "left_semi").select(
            head, F.lit(column).alias("column_name"), F.lit("unique").alias("rule"), name))
    return found


def checked_values(store: CallStore, table: str) -> DataFrame:
    """How many values each rule of a table checks."""
    rules = [(c, "reference") for c in REFERENCES.get(table, {})] + [(c, "unique") for c in UNIQUE.get(table, [])]
    rules += [(c, "value") for c in VALUES.get(table, {})]
    counts = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.count(c).alias("checked"))
                       for c, rule in rules))
    return store.table(table).agg(counts.alias("c")).select(F.lit(table).alias("table_name"), F.inline("c"))


def check_store_constraints(store: CallStore, out_dir: str) -> DataFrame:
    """Write the ids of rows that break a rule to out_dir as broken_rows, and return one row per rule with
    the values checked and broken."""
    found, checked = broken_rows(store, TABLES[0]), checked_values(store, TABLES[0])
    for table in TABLES[1:]:
        found = found.unionByName(broken_rows(store, table))
        checked = checked.unionByName(checked_values(store, table))
    keys = ["table_name", "column_name", "rule"]
    broken = write_table(found, out_dir, "broken_rows").groupBy(*keys).agg(F.count("*").alias("broken"))
    return checked.join(broken, keys, "left").select(*keys, "checked", F.coalesce("broken", F.lit(0)).alias("broken"))
