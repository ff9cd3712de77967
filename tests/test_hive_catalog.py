"""The Hive-backed session catalogue, in a process of its own (Hive support is fixed at start)."""

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent

SCRIPT = textwrap.dedent("""
    import json, sys
    from landfall.session import build_session
    from landfall.plans.database import dump_catalog_table
    from landfall.schemas import DEPT
    from landfall.sources import catalog
    spark = build_session("hive-check", master="local[2]", hive=True,
                          conf={"spark.sql.warehouse.dir": sys.argv[2]})
    kind = catalog.attach_catalog(spark, "landing")
    catalog.register_files(spark, "dept", sys.argv[1], DEPT)
    rows = dump_catalog_table(spark, "dept", "landing", rows=1).collect()
    print("RESULT " + json.dumps({"kind": kind, "rows": len(rows), "cols": list(rows[0].asDict())}))
""")


def test_dept_scan_through_hive_catalog(data_dir, tmp_path):
    dept = os.path.join(data_dir, "sf0.01", "dept.parquet")
    env = {**os.environ, "PYTHONPATH": str(REPO)}
    proc = subprocess.run([sys.executable, "-c", SCRIPT, dept, str(tmp_path / "warehouse")], cwd=tmp_path,
                          env=env, capture_output=True, text=True, timeout=300)
    line = [x for x in proc.stdout.splitlines() if x.startswith("RESULT ")]
    assert line, proc.stderr[-2000:]
    result = json.loads(line[0][len("RESULT "):])
    assert result["kind"] == "hive"
    assert result["rows"] == 14 and result["cols"] == ["dept_id", "dept_name", "city_id"]
