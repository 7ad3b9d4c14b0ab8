"""Sources and sinks: landed text files, catalog tables, CSV export, and
the resumable ingest."""

from __future__ import annotations

import os
from cohortlens.sources import catalog, tables

GOOD = "Male,40,170,70.0,80.5,1.0,1.0,1,1,120,80,100,200,50,120,150,14.5,1,0.9,20,20,30,1,N"
HEADER = ("sex,age,height,weight,waistline,sight_left,sight_right,hear_left,hear_right,sbp,dbp,"
          "blds,tot_chole,hdl_chole,ldl_chole,triglyceride,hemoglobin,urine_protein,"
          "serum_creatinine,sgot_ast,sgot_alt,gamma_gtp,smk_stat_type_cd,drk_yn")


def test_external_table_and_materialize(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    path = str(tmp_path / "t")
    df.write.parquet(path)
    t = catalog.external_table(spark, "ext_probe", path, schema=df.schema)
    assert sorted(r.id for r in t.collect()) == [1, 2]
    m = catalog.materialize_table(df.filter("id = 2"), "mat_probe", str(tmp_path / "m"))
    m2 = catalog.materialize_table(df.filter("id = 1"), "mat_probe", str(tmp_path / "m"))
    assert [r.id for r in m2.collect()] == [1]
    assert [r.id for r in catalog.table_scan(spark, "mat_probe").collect()] == [1]
    assert m is not None
