"""The SQL table functions return what the DataFrame table functions return."""

from helpers import norm_rows

from switchyard.plans import table_functions as tf
from switchyard.sources.tables import CallStore


def test_sql_table_functions_match(spark, sf_dir):
    st = CallStore(spark, sf_dir)
    st.cdr_records.createOrReplaceTempView("cdr_records")
    st.branches.createOrReplaceTempView("branches")
    tf.register_sql_functions(spark)
    sel = dict(branches=[1, 3, 4, 6, 13], start="2026-02-01", end="2026-04-30")
    args = "array(1L, 3L, 4L, 6L, 13L), NULL, DATE'2026-02-01', DATE'2026-04-30'"
    pairs = [
        (tf.table_kpis(st, **sel), f"SELECT * FROM calls_kpis({args})"),
        (tf.table_daily(st, **sel), f"SELECT * FROM calls_daily({args}) ORDER BY call_date NULLS LAST"),
        (tf.table_hourly(st, **sel), f"SELECT * FROM calls_hourly({args}) ORDER BY hour"),
        (tf.table_branches(st, **sel), f"SELECT * FROM calls_branches({args}) ORDER BY branch_id"),
        (tf.table_hourly(st, branch=13), "SELECT * FROM calls_hourly(branch => 13L) ORDER BY hour"),
    ]
    for df, sql in pairs:
        assert norm_rows(df.collect()) == norm_rows(spark.sql(sql).collect()), sql
