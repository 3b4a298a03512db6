"""An analyst's own job: SQL steps that build on each other, with published results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratelens.plans.storage_jobs import register_tables
from ratelens.session import run_folder
from ratelens.sinks import datasets


@dataclass(frozen=True)
class Step:
    """A query whose result later steps read by name."""

    name: str
    sql: str
    publish: bool = False


#: On how many days each panel had a 10-year yield, and which yields were negative.
YIELD_STEPS = (
    Step("yields", "SELECT entity, date, value FROM observations WHERE series_id = 'DGS10'"),
    Step(
        "yield_days",
        "SELECT entity, count(DISTINCT CASE WHEN value IS NOT NULL THEN date END) AS days FROM yields GROUP BY entity",
        publish=True,
    ),
    Step("yields", "SELECT * FROM yields WHERE value < 0", publish=True),
)

# Settings of the caller's session that the job's own session takes over.
KEPT_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")


def run_steps(
    spark: SparkSession, tables_dir: str, steps: Sequence[Step] = YIELD_STEPS, out_dir: str | None = None
) -> DataFrame:
    """Run the steps in order; one row (dataset, columns, rows) per published name.

    Steps run in a session of their own, so their names never replace the caller's
    views. A step may take the name of an earlier one and read what it replaces.
    Later steps read a published result from its files instead of computing it again.
    """
    session = spark.newSession()
    for setting in KEPT_SETTINGS:
        session.conf.set(setting, spark.conf.get(setting))
    register_tables(session, tables_dir)
    out_dir = out_dir or run_folder(spark, "sql_job")
    published: dict[str, tuple[str, list[str], int]] = {}
    for step in steps:
        result = session.sql(step.sql)
        if step.publish:
            rows = datasets.publish(result, out_dir, step.name).rows
            result = datasets.read(session, out_dir, step.name)
            published[step.name] = (step.name, result.columns, rows)
        result.createOrReplaceTempView(step.name)
    return spark.createDataFrame(list(published.values()), "dataset string, columns array<string>, rows bigint")
