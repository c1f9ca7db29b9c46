"""What outlives a process or a stop: warehouse tables, runs, streams; and what must not be lost."""

import os
import shutil
import subprocess
import sys
import textwrap
import uuid
from decimal import Decimal

from sheetlake.plans import extraction, flow, sql_views, star
from sheetlake.plans import warehouse as W
from sheetlake.plans.lake import CURATED, Lake, close_run, open_run, read_delimited, state_of, write_delimited
from sheetlake.streaming import notices
from tests.conftest import data_root
from tests.test_publishing import TARGET_SCHEMA, TARGETS, _sources

PUBLISH = """
    import sys
    from pyspark.sql import SparkSession
    from sheetlake.plans import warehouse as W
    from tests.test_publishing import TARGET_SCHEMA, TARGETS, _sources
    from decimal import Decimal
    root = sys.argv[1]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", root + "/own").getOrCreate())
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    row = ("Gamma", Decimal("2.00"), Decimal("2.0000"), Decimal("1.00"), "P1", "depositos")
    report = W.publish(spark, specs, _sources(spark, [row]), root).collect()
    print("PUBLISHED", all(r.published for r in report), max(r.loaded_rows for r in report))
"""


def test_two_processes_publish_over_one_lake_root(spark, tmp_path):
    root = str(tmp_path / "lake")
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", textwrap.dedent(PUBLISH), root], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": os.pathsep.join([os.getcwd(), *sys.path])})
        assert "PUBLISHED True 2" in done.stdout, done.stderr[-2000:]
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    W.create_tables(spark, specs, root)
    database = W.warehouse_database(spark, root)
    assert [r.banco for r in spark.table(f"{database}.tbl_colocaciones_depositos").collect()] == ["Gamma"]


LOAD = """
    import sys
    from pyspark.sql import SparkSession
    from sheetlake.plans import flow, warehouse as W
    from sheetlake.plans.lake import Lake
    from sheetlake.sources import tables as T
    job, root, folder, result = sys.argv[1:]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", root + "/own").getOrCreate())
    spark.conf.set("sheetlake.lake.root", root)
    lake = Lake.of(spark, source=folder)
    rows = (flow.durable_warehouse(spark, folder) if job == "load" else
            W.table_rows(spark, W.table_specs(T.target_columns(spark, folder)), lake.root).select(*flow.WAREHOUSE_COLUMNS))
    rows.write.parquet(result)
"""


def test_later_processes_read_and_replace_what_was_loaded(spark, tmp_path):
    def in_new_process(job, folder):
        result = str(tmp_path / uuid.uuid4().hex)
        done = subprocess.run([sys.executable, "-c", textwrap.dedent(LOAD), job, str(tmp_path / "lake"), folder, result],
                              capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join([os.getcwd(), *sys.path])})
        assert done.returncode == 0, done.stderr[-2000:]
        return [tuple(r) for r in spark.read.parquet(result).collect()]

    def lines(*names):
        rows = [(1, "depositos", n, "1.5", "2", "3", "P", kind) for n in names for kind in ("", "T", None)]
        return spark.createDataFrame(rows, "file_id bigint, product string, banco string, cartera string, "
                                     "participacion string, ranking string, periodo string, tipo_entidad string")

    def expected(*names):
        found = [("tbl_periodo", None, None, None, None, None, "P", None)]
        for name in names:
            found += [("tbl_bancos", name, kind, None, None, None, None, None) for kind in ("", "T")]
            found.append(("tbl_colocaciones_depositos", name, None, Decimal("1.50"), Decimal("2.0000"), Decimal("3.00"), "P", "depositos"))
        return sorted(found, key=str)

    folder = _delivery(spark, tmp_path, ranking_lines=lines("Alfa", "Beta", None))
    for job in ("load", "read", "load"):
        assert sorted(in_new_process(job, folder), key=str) == expected("Alfa", "Beta")
    lines("Gamma").write.mode("overwrite").parquet(f"{folder}/ranking_lines.parquet")
    for job in ("load", "read"):
        assert sorted(in_new_process(job, folder), key=str) == expected("Gamma")


def test_load_stopped_between_two_tables_is_never_read(spark, tmp_path):
    root = str(tmp_path / "lake")
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    row = ("Alfa", Decimal("1.00"), Decimal("1.0000"), Decimal("1.00"), "P1", "depositos")
    W.publish(spark, specs, _sources(spark, [row]), root)
    version = W.write_version(spark, specs, _sources(spark, [row, row]), root)
    shutil.rmtree(f"{root}/warehouse/version={version}/{specs[-1].name}")
    os.remove(f"{root}/warehouse/version={version}/_SUCCESS")
    W.create_tables(spark, specs, root)
    assert spark.table(f"{W.warehouse_database(spark, root)}.{specs[-1].name}").count() == 1
    W.publish(spark, specs, _sources(spark, [row, row]), root)
    assert spark.table(f"{W.warehouse_database(spark, root)}.{specs[-1].name}").count() == 2


def test_open_run_is_taken_up_until_it_is_closed(spark, tmp_path):
    path = str(tmp_path / "open")
    first = open_run(spark, path)
    assert open_run(spark, path) == first
    close_run(spark, path, first)
    assert open_run(spark, path) != first


def test_batch_that_died_while_writing_is_passed_over(spark, tmp_path):
    base = str(tmp_path / "ledger")
    os.makedirs(f"{base}/batch_id=0/_temporary/0")
    assert notices.read_before(spark, base, 1) is None
    assert notices.latest_version(spark, base) is None
    spark.range(3).write.parquet(f"{base}/batch_id=1")
    assert notices.read_before(spark, base, 2).count() == 3
    assert notices.read_before(spark, base, 1) is None


def test_empty_text_null_and_space_stay_apart_in_delimited_files(spark, tmp_path):
    path = str(tmp_path / "text")
    write_delimited(spark.createDataFrame([("", 1), (None, 2), (" ", 3)], "a string, n int"), path)
    back = {r.n: r.a for r in read_delimited(spark, path, "a string, n int").collect()}
    assert back == {1: "", 2: None, 3: " "}


def _delivery(spark, tmp_path, **changed):
    """A copy of the smallest delivery with some tables replaced."""
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    for name in os.listdir(f"{data_root()}/sf0.001"):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(f"{data_root()}/sf0.001/{name}", folder / name)
    for name, df in changed.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_third_product_reaches_the_fact_written_in_sql(spark, tmp_path):
    lines = spark.createDataFrame([(1, "seguros", "Alfa", "1", "2", "3", "P", "T")], "file_id bigint, product string, "
                                  "banco string, cartera string, participacion string, ranking string, "
                                  "periodo string, tipo_entidad string")
    folder = _delivery(spark, tmp_path, ranking_lines=lines)
    assert [r.tipoproducto for r in sql_views.sql_over_views(spark, folder).collect()] == ["seguros"]


def test_all_workbooks_without_their_sheet_are_listed(spark, tmp_path):
    files = spark.read.parquet(f"{data_root()}/sf0.001/report_files.parquet")
    sample = files.where("format = 'xls'").limit(1).collect()[0].asDict()
    lost = spark.createDataFrame([sample | {"file_id": 10 ** 9 + i} for i in range(60)], files.schema)
    folder = _delivery(spark, tmp_path, report_files=lost)
    extraction.workbook_scan(spark, folder)
    listed = spark.read.parquet(Lake.of(spark, source=folder).path("WORKLOAD", "missing_report_sheets"))
    assert listed.count() == 60


def test_row_lost_between_zones_shows_in_the_counts(spark, tmp_path):
    folder = _delivery(spark, tmp_path)
    count = lambda: {(r.zone, r.product): r.rows for r in star.zone_row_counts(spark, folder).collect()}
    before = count()
    assert before["landing", "depositos"] == before["curated", "depositos"]
    path = Lake.of(spark, source=folder).path(CURATED, "lines") + "/product_folder=depositos"
    spark.read.parquet(path).limit(before["curated", "depositos"] - 1).write.parquet(str(tmp_path / "fewer"))
    shutil.rmtree(path)
    shutil.copytree(tmp_path / "fewer", path)
    assert count()["curated", "depositos"] == before["landing", "depositos"] - 1


def test_flow_stopped_in_one_call_is_finished_by_the_next(spark, tmp_path):
    folder = _delivery(spark, tmp_path)
    lake = Lake.of(spark, system="refresh", source=folder)
    run = open_run(spark, lake.scratch("open"), state_of(spark, folder))
    try:
        flow.run_flow(spark, folder, lake, run, stop_after="curated")
    except flow.FlowStopped:
        pass
    landed = os.path.getmtime(lake.path("LANDING", "lines") + "/_SUCCESS")
    assert flow.full_refresh(spark, folder).count() > 0
    assert os.path.getmtime(lake.path("LANDING", "lines") + "/_SUCCESS") == landed


def test_run_stopped_before_new_lines_came_is_not_taken_up(spark, tmp_path):
    lines = lambda *names: spark.createDataFrame([(1, n, "1", "2", "3", "P", "T", "depositos") for n in names], "file_id bigint, "
                                                 "banco string, cartera string, participacion string, ranking string, periodo string, "
                                                 "tipo_entidad string, product string")
    folder = _delivery(spark, tmp_path, ranking_lines=lines("Alfa"))
    lake = Lake.of(spark, system="refresh", source=folder)
    try:
        flow.run_flow(spark, folder, lake, open_run(spark, lake.scratch("open"), state_of(spark, folder)), stop_after="landing")
    except flow.FlowStopped:
        pass
    lines("Alfa", "Nueva").write.mode("overwrite").parquet(f"{folder}/ranking_lines.parquet")
    assert flow.full_refresh(spark, folder).where("banco = 'Nueva'").count() == 1
