"""The job that publishes the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellwatch.operators.grid import Grid
from wellwatch.plans.dashboard import board
from wellwatch.plans.samples.source import read_for_grid, read_grid
from wellwatch.sources.tables import Table
from wellwatch.sources.workspace import resolve_output_dir


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    end: datetime | None = None,
    job: str | None = None,
) -> DataFrame:
    """Compute all panels for every deployment over the hour ending at `end` (default: the latest sample).

    Overwrites the `panels` and `headlines` tables. `panels` is partitioned by panel and sorted
    by job, so reading one deployment skips the others' row groups. Returns the panels.
    """
    output = resolve_output_dir(spark, output)
    grid = (read_grid(spark, source) if end is None else Grid(end)).last(
        board.TIME_RANGE
    )
    samples = read_for_grid(spark, source, grid, job)
    table = Table(
        f"{output}/panels",
        ["panel"],
        ["job", "instance", "label_text", "legend", "tick"],
    )
    published = table.replace(board.all_panels(samples, grid))
    Table(f"{output}/headlines", sort_by=["job"]).replace(board.headlines(published))
    return published.select(*board.PANEL_COLUMNS)
