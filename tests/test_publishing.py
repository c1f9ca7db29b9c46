"""Warehouse publishing: required columns, create-if-absent, refusal on NULLs, reruns."""

import uuid
from decimal import Decimal

import pytest

from sheetlake.plans import flow
from sheetlake.plans import warehouse as W
from sheetlake.plans.lake import Lake
from tests.conftest import dataset_dirs

TARGETS = [("tbl_bancos", 1, "banco", "string", True, "bancos", 1),
           ("tbl_bancos", 2, "tipo_entidad", "string", True, "bancos", 1),
           ("tbl_periodo", 1, "periodo", "string", True, "periodo", 2),
           ("tbl_colocaciones_depositos", 1, "banco", "string", True, "captaciones_depositos", 3),
           ("tbl_colocaciones_depositos", 2, "monto", "decimal(10,2)", True,
            "captaciones_depositos", 3),
           ("tbl_colocaciones_depositos", 3, "participacion", "decimal(10,4)", True,
            "captaciones_depositos", 3),
           ("tbl_colocaciones_depositos", 4, "ranking", "decimal(10,2)", True,
            "captaciones_depositos", 3),
           ("tbl_colocaciones_depositos", 5, "periodo", "string", True, "captaciones_depositos", 3),
           ("tbl_colocaciones_depositos", 6, "tipoproducto", "string", True,
            "captaciones_depositos", 3)]
TARGET_SCHEMA = ("table_name string, position int, column_name string, data_type string, "
                 "required boolean, source_folder string, load_order int")
FACT_SCHEMA = ("banco string, monto decimal(10,2), participacion decimal(10,4), "
               "ranking decimal(10,2), periodo string, tipoproducto string")


def _sources(spark, fact_rows):
    fact = spark.createDataFrame(fact_rows, FACT_SCHEMA)
    return {"captaciones_depositos": fact,
            "bancos": spark.createDataFrame([("Alfa", "Bancos"), ("Beta", "Cajas")],
                                            "banco string, tipo_entidad string"),
            "periodo": spark.createDataFrame([("P1",)], "periodo string")}


@pytest.fixture()
def isolated_db(spark):
    db = "t" + uuid.uuid4().hex[:10]
    spark.conf.set("sheetlake.warehouse.database", db)
    yield db
    spark.conf.unset("sheetlake.warehouse.database")


def test_publish_loads_in_order_when_clean(spark, isolated_db):
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    assert [s.name for s in specs] == ["tbl_bancos", "tbl_periodo", "tbl_colocaciones_depositos"]
    root = Lake.of(spark).root
    rows = [("Alfa", Decimal("1500.50"), Decimal("12.3457"), Decimal("1.00"), "P1", "depositos")]
    out = {r.table_name: r for r in W.publish(spark, specs, _sources(spark, rows), root).collect()}
    assert all(r.published and r.null_values == 0 for r in out.values())
    assert out["tbl_colocaciones_depositos"].loaded_rows == 1
    assert out["tbl_bancos"].loaded_rows == 2
    # a second run replaces rows instead of adding them, and reuses the tables
    out2 = {r.table_name: r for r in W.publish(spark, specs, _sources(spark, rows), root).collect()}
    assert out2["tbl_bancos"].loaded_rows == 2


def test_publish_refused_on_null_leaves_tables_unchanged(spark, isolated_db):
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    root = Lake.of(spark).root
    good = [("Alfa", Decimal("1.00"), Decimal("1.0000"), Decimal("1.00"), "P1", "depositos")]
    W.publish(spark, specs, _sources(spark, good), root).collect()
    bad = good + [(None, None, Decimal("1.0000"), Decimal("1.00"), "P1", "depositos")]
    out = {r.table_name: r for r in W.publish(spark, specs, _sources(spark, bad), root).collect()}
    assert out["tbl_colocaciones_depositos"].null_values == 2
    assert not any(r.published for r in out.values())
    assert all(r.loaded_rows is None for r in out.values())
    assert spark.table(f"{isolated_db}.tbl_colocaciones_depositos").count() == 1


def test_existing_table_with_other_columns_fails_by_name(spark, isolated_db):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {isolated_db}")
    spark.sql(f"CREATE TABLE {isolated_db}.tbl_periodo (periodo int) USING parquet")
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    with pytest.raises(W.SchemaMismatch, match="tbl_periodo"):
        W.create_tables(spark, specs, Lake.of(spark).root)


def test_table_made_elsewhere_keeps_its_rows_until_a_load(spark, isolated_db):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {isolated_db}")
    spark.sql(f"CREATE TABLE {isolated_db}.tbl_periodo (periodo string) USING parquet")
    spark.sql(f"INSERT INTO {isolated_db}.tbl_periodo VALUES ('P0')")
    specs = W.table_specs(spark.createDataFrame(TARGETS, TARGET_SCHEMA))
    root = Lake.of(spark).root
    for _ in range(2):
        W.create_tables(spark, specs, root)
        assert [r.periodo for r in spark.table(f"{isolated_db}.tbl_periodo").collect()] == ["P0"]
    W.publish(spark, specs, _sources(spark, []), root)
    W.create_tables(spark, specs, root)
    assert [r.periodo for r in spark.table(f"{isolated_db}.tbl_periodo").collect()] == ["P1"]


@pytest.mark.parametrize("folder", dataset_dirs())
def test_create_tables_twice_matches_declarations(spark, isolated_db, folder):
    first = flow.create_tables(spark, folder).collect()
    second = flow.create_tables(spark, folder).collect()
    declared = sorted((r.table_name, r.position, r.column_name, r.data_type) for r in
                      spark.read.parquet(f"{folder}/target_columns.parquet").collect())
    assert sorted(tuple(r) for r in first) == declared
    assert sorted(tuple(r) for r in second) == declared


@pytest.mark.parametrize("folder", dataset_dirs())
def test_required_columns_counts_nulls(spark, duck_for, folder):
    got = {(r.table_name, r.column_name): r.null_values
           for r in flow.required_columns(spark, folder).collect()}
    con = duck_for(folder)
    fact_nulls = con.execute(
        "SELECT count(*) FILTER (WHERE banco IS NULL) FROM ranking_lines").fetchone()[0]
    assert (got[("tbl_colocaciones_depositos", "banco")] > 0) == (fact_nulls > 0)
    assert len(got) == 9


@pytest.mark.parametrize("folder", dataset_dirs())
def test_publish_warehouse_refuses_nulls(spark, isolated_db, folder):
    out = flow.publish_warehouse(spark, folder).collect()
    assert {r.table_name for r in out} == {"tbl_bancos", "tbl_periodo",
                                           "tbl_colocaciones_depositos"}
    refused = any(r.null_values > 0 for r in out)
    assert all(r.published == (not refused) for r in out)
