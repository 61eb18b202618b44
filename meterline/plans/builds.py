"""Check finished warehouse builds and put only sound ones into service."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.warehouse import (
    WAREHOUSE_KEYS, WAREHOUSE_REFERENCES, audit_foreign_keys, audit_primary_keys, warehouse_keys, warehouse_references,
)
from meterline.releases import current_release, publish

log = logging.getLogger("meterline")

CHECKS = [*(f"key.{table}" for table in WAREHOUSE_KEYS), *(name for name, *_ in WAREHOUSE_REFERENCES)]


@dataclass(frozen=True)
class Verdict:
    """Number of different faulty values by check, and whether the build went into service."""

    faults: dict[str, int]
    accepted: bool


def count_faults(tables: dict[str, DataFrame]) -> dict[str, int]:
    """How many key values are repeated or missing, and how many references lead nowhere, by check."""
    keys = audit_primary_keys(warehouse_keys(tables)).select(F.concat(F.lit("key."), "table_name").alias("check_name"))
    references = audit_foreign_keys(warehouse_references(tables)).select(F.col("reference").alias("check_name"))
    found = {r.check_name: r["count"] for r in keys.unionByName(references).groupBy("check_name").count().collect()}
    return {check: found.get(check, 0) for check in CHECKS}


def publish_build(spark: SparkSession, root: str, tables: dict[str, DataFrame | str]) -> Verdict:
    """Write a build's ``tables`` to a place of their own, check them there, and put them into service if sound.

    ``tables`` holds the seven warehouse tables (see ``warehouse_tables``) and
    may hold more, which aren't checked but go into service with them. A table
    given as the path of its finished folder is used where it lies. Until
    all checks have passed nobody can read the build; a refused one leaves the
    warehouse at ``root`` as it was. Checks run on the written tables, so they
    see exactly what readers would.
    """
    folder = f"{root}/data/{uuid.uuid4().hex}"
    paths = {name: table if isinstance(table, str) else f"{folder}/{name}" for name, table in tables.items()}
    for name, table in tables.items():
        if not isinstance(table, str):
            table.write.parquet(paths[name])
    faults = count_faults({name: spark.read.parquet(paths[name]) for name in WAREHOUSE_KEYS})
    verdict = Verdict(faults, not any(faults.values()))
    if verdict.accepted:
        publish(spark, root, {name: {"all": path} for name, path in paths.items()}, current_release(spark, root))
    else:
        log.warning("warehouse build refused: %s", {check: n for check, n in faults.items() if n})
    return verdict


def table_in_service(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the build in service at ``root``; None before the first one."""
    parts = current_release(spark, root).parts(name)
    return spark.read.parquet(*parts.values()) if parts else None
