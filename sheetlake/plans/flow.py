"""The whole flow, raw to warehouse, and the publishing jobs.

Stages, each reading only what the previous one wrote:

    raw         delivered workbooks -> pipe-delimited text per product (WORKLOAD)
    landing     raw text + delivered text files + landed lines -> Parquet per product
    curated     missing-value marker replaced -> Parquet per product
    functional  fact and two dimensions -> Parquet
    publish     required-column check, then create-if-absent and load three tables

Every stage replaces its datasets whole, and a completed stage leaves a marker under the
run's id, so a run stopped at any point resumes after its last completed stage and ends
with the same zones and tables as one uninterrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import grid, star
from sheetlake.plans import warehouse as W
from sheetlake.plans.extraction import RAW_TEXT_SCHEMA, raw_text_frame
from sheetlake.plans.lake import (BANKS_FOLDER, CURATED, FACT_FOLDER, FUNCTIONAL, LANDING,
                                  PERIODS_FOLDER, RAW, Lake, close_run, open_run, path_exists,
                                  read_delimited, read_parquet, state_of, touch, write_by_product,
                                  write_delimited, write_parquet)
from sheetlake.plans.landing import delivered_records
from sheetlake.sources import tables as T

log = logging.getLogger(__name__)

STAGES = ("raw", "landing", "curated", "functional", "publish")
FUNCTIONAL_FOLDERS = (FACT_FOLDER, BANKS_FOLDER, PERIODS_FOLDER)


class FlowStopped(RuntimeError):
    """Raised when a run is asked to stop after a stage."""


WORKBOOK_TEXT = "workbooks"


def _raw(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """Extract every workbook in one pass; the text lands in one folder per product."""
    sheets = T.sheet_rows(spark, tables_dir)
    files = T.report_files(spark, tables_dir)
    layouts = T.report_layouts(spark, tables_dir)
    records = grid.extract_sections(grid.with_layout(grid.report_sheet_rows(sheets, files), layouts))
    write_delimited(raw_text_frame(records, F.col("product").alias("PRODUCT")),
                    lake.path(RAW, WORKBOOK_TEXT), folder_by="PRODUCT")
    write_parquet(grid.sheet_problems(sheets, files, layouts), lake.path(RAW, "rejected"))


def _landing(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    extracted = read_delimited(spark, lake.path(RAW, WORKBOOK_TEXT),
                               RAW_TEXT_SCHEMA + ", product string").select(*T.LINE_COLUMNS)
    records = (extracted.unionByName(delivered_records(spark, tables_dir))
               .unionByName(T.ranking_lines(spark, tables_dir)))
    write_by_product(records, lake.path(LANDING, "lines"))


def _curated(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    landed = read_parquet(spark, lake.path(LANDING, "lines")).select(*T.LINE_COLUMNS)
    write_by_product(star.curate(landed), lake.path(CURATED, "lines"))


def _functional(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    curated = read_parquet(spark, lake.path(CURATED, "lines"))
    write_parquet(star.star_fact(curated), lake.path(FUNCTIONAL, FACT_FOLDER))
    write_parquet(star.star_banks(curated), lake.path(FUNCTIONAL, BANKS_FOLDER))
    write_parquet(star.star_periods(curated), lake.path(FUNCTIONAL, PERIODS_FOLDER))


def functional_sources(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {f: read_parquet(spark, lake.path(FUNCTIONAL, f)) for f in FUNCTIONAL_FOLDERS}


def _publish(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    specs = W.table_specs(T.target_columns(spark, tables_dir))
    result = W.publish(spark, specs, functional_sources(spark, lake), lake.root)
    write_parquet(result, lake.scratch("publish_report"))
    return result


_STAGE_FUNCS = {"raw": _raw, "landing": _landing, "curated": _curated,
                "functional": _functional, "publish": _publish}


def _marker(lake: Lake, run_id: str, stage: str) -> str:
    return lake.scratch(f"runs/{run_id}/{stage}")


def run_flow(spark: SparkSession, tables_dir: str, lake: Lake, run_id: str,
             stop_after: str | None = None) -> list[str]:
    """Run (or resume) the flow under ``run_id``; returns the stages executed now."""
    done_now = []
    for stage in STAGES:
        marker = _marker(lake, run_id, stage)
        if path_exists(spark, marker):
            continue
        _STAGE_FUNCS[stage](spark, tables_dir, lake)
        touch(spark, marker)
        done_now.append(stage)
        if stage == stop_after:
            raise FlowStopped(f"stopped after {stage}")
    return done_now


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from delivered files to published tables; return the stored fact.

    A run that stopped, in this process or another, is taken up after its last whole stage.
    """
    lake = Lake.of(spark, system="refresh", source=tables_dir)
    run_id = open_run(spark, lake.scratch("open"), state_of(spark, tables_dir))
    run_flow(spark, tables_dir, lake, run_id)
    close_run(spark, lake.scratch("open"), run_id)
    return read_parquet(spark, lake.path(FUNCTIONAL, FACT_FOLDER))


def rerun_after_stop(spark: SparkSession, tables_dir: str, stop_after: str = "landing") -> DataFrame:
    """Stop a run after ``stop_after``, resume it, and count the functional datasets."""
    lake = Lake.of(spark, system="restart", source=tables_dir)
    run_id = open_run(spark, lake.scratch("open"), state_of(spark, tables_dir))
    try:
        run_flow(spark, tables_dir, lake, run_id, stop_after=stop_after)
    except FlowStopped:
        pass
    run_id = open_run(spark, lake.scratch("open"), state_of(spark, tables_dir))
    run_flow(spark, tables_dir, lake, run_id)
    close_run(spark, lake.scratch("open"), run_id)
    counts = None
    for folder in FUNCTIONAL_FOLDERS:
        c = read_parquet(spark, lake.path(FUNCTIONAL, folder)).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(folder).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _star_sources(spark: SparkSession, tables_dir: str, lake: Lake) -> dict[str, DataFrame]:
    """Build the star from landed lines into the functional zone and read it back."""
    lines = T.ranking_lines(spark, tables_dir)
    write_parquet(star.star_fact(lines), lake.path(FUNCTIONAL, FACT_FOLDER))
    write_parquet(star.star_banks(lines), lake.path(FUNCTIONAL, BANKS_FOLDER))
    write_parquet(star.star_periods(lines), lake.path(FUNCTIONAL, PERIODS_FOLDER))
    return functional_sources(spark, lake)


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column of the three publishable results."""
    lines = T.ranking_lines(spark, tables_dir)
    sources = {FACT_FOLDER: star.star_fact(lines), BANKS_FOLDER: star.star_banks(lines),
               PERIODS_FOLDER: star.star_periods(lines)}
    specs = W.table_specs(T.target_columns(spark, tables_dir))
    return W.required_null_counts(specs, sources)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the declared warehouse tables if absent and list their catalog columns."""
    lake = Lake.of(spark, source=tables_dir)
    specs = W.table_specs(T.target_columns(spark, tables_dir))
    W.create_tables(spark, specs, lake.root)
    return W.catalog_columns(spark, specs, lake.root)


def publish_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then publish it unless a required column holds a NULL."""
    lake = Lake.of(spark, system="publish", source=tables_dir)
    sources = _star_sources(spark, tables_dir, lake)
    specs = W.table_specs(T.target_columns(spark, tables_dir))
    return W.publish(spark, specs, sources, lake.root)


WAREHOUSE_COLUMNS = ("table_name", "banco", "tipo_entidad", "monto", "participacion", "ranking", "periodo", "tipoproducto")


def durable_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all complete rows of the star, and return the tables as a later process finds them.

    Rows with a NULL in a required column don't stop the load: they are kept per table in
    ``set_aside/<table>`` of the functional zone. ``load_report`` beside it says how many rows
    each table holds and lacks.
    """
    lake = Lake.of(spark, system="warehouse", source=tables_dir)
    specs = W.table_specs(T.target_columns(spark, tables_dir))
    stored = _star_sources(spark, tables_dir, lake)
    complete = {}
    for spec in specs:
        complete[spec.source_folder], incomplete = W.complete_rows(spec, stored[spec.source_folder])
        write_parquet(incomplete, lake.path(FUNCTIONAL, f"set_aside/{spec.name}"))
    loaded = W.load_tables(spark, specs, complete, lake.root)
    report = [(spec.name, loaded[spec.name], read_parquet(spark, lake.path(FUNCTIONAL, f"set_aside/{spec.name}")).count())
              for spec in specs]
    for name, rows, aside in report:
        log.info("%s: %d rows loaded, %d set aside", name, rows, aside)
    write_parquet(spark.createDataFrame(report, "table_name string, loaded_rows bigint, set_aside_rows bigint"),
                  lake.path(FUNCTIONAL, "load_report"))
    return W.table_rows(spark, specs, lake.root).select(*WAREHOUSE_COLUMNS)
