"""Database and catalog tables: parallel reads, delimited files and tables left by an earlier application."""

import json
import subprocess
import sys
from pathlib import Path
from loglens.session import run_dir
from loglens.sources import catalog
from tables import assert_same_rows, duck_rows, spark_rows

LINES = ['1,"quoted, name",3', "2, é 日本 ,4", "3,,5", r"4,\N,6", r"\N,back\slash,", "", "7,'x',8,extra", "8,end\r", "-9,a\"b,10", "10,#x,11", r'11,"\",12']
# Leaves a table behind and ends.
WRITER = """
import json, sys
from loglens.session import build_session
from loglens.sources import catalog
spark = build_session("local[2]")
table = catalog.create_database(spark, sys.argv[1]) + ".student"
catalog.create_delimited_table(spark, table)
catalog.load_lines(spark, spark.createDataFrame([(l,) for l in json.loads(sys.argv[2])], "line string"), table)
print("folder", catalog.table_folder(spark, table))
"""


def test_table_files_hold_delimited_text(spark):
    table = catalog.create_database(spark, f"{run_dir(spark, 'delimited')}/warehouse") + ".student"
    catalog.create_delimited_table(spark, table)
    lines = spark.createDataFrame([("1,Ann Lee,30",), ("2,Bo,",)], "line string")
    for _ in range(2):
        catalog.load_lines(spark, lines, table)
    assert sorted(r.value for r in spark.read.text(catalog.table_folder(spark, table)).collect()) == ["1,Ann Lee,30"] * 2 + [r"2,Bo,\N"] * 2


def test_a_later_application_reads_the_table(spark, tmp_path):
    done = subprocess.run([sys.executable, "-c", WRITER, f"{tmp_path}/warehouse", json.dumps(LINES)], cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True, timeout=300)
    folder = next(line.split(" ", 1)[1] for line in done.stdout.splitlines() if line.startswith("folder "))
    database = catalog.create_database(spark, f"{tmp_path}/other")
    catalog.open_table(spark, folder, f"{database}.left")
    found = spark.table(f"{database}.left")
    assert found.schema == catalog.STUDENT_SCHEMA
    want = catalog.load_lenient(spark.createDataFrame([(line,) for line in LINES], "line string"), catalog.STUDENT_SCHEMA, ",")
    assert_same_rows(spark_rows(found), spark_rows(want))
