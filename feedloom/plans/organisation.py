"""Employees and departments: reports over the whole hierarchy and per department.

``emp`` holds one row per employee with the number of their manager in
``mgr``; ``dep`` holds the departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.graph import chain_totals
from feedloom.plans.inputs import table


def org_rollup(emp: DataFrame) -> DataFrame:
    """Per employee the level, the top manager, and number and pay of everyone below.

    Managers that no row has count as missing.  Employees whose chain of
    managers runs in a circle have neither level nor top.
    """
    pay = F.coalesce("sal", F.lit(0.0)).alias("value")
    totals = chain_totals(emp.select(F.col("empno").alias("key"), F.col("mgr").alias("parent"), pay))
    direct = emp.where("mgr <> empno").groupBy(F.col("mgr").alias("key")).agg(F.count("*").alias("direct_reports"))
    return totals.join(direct, "key", "left").select(
        F.col("key").alias("empno"), "level", F.col("top").alias("top_empno"), F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.col("below").alias("all_reports"), F.when(F.col("below") > 0, F.col("total")).otherwise(0.0).alias("team_sal"))


def emp_org_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Level of each employee in the hierarchy, and size and pay of the organisation below."""
    return org_rollup(table(spark, folder, "emp"))


def department_report(emp: DataFrame, dep: DataFrame) -> DataFrame:
    """Headcount, pay, top earner and employees above their manager per department.

    Departments without employees stay, and so do department numbers that
    only employees have, the missing number among them.
    """
    bosses = emp.select(F.col("empno").alias("mgr"), F.col("sal").alias("mgr_sal"))
    staff = emp.join(bosses, "mgr", "left")
    earner = F.when(F.col("sal").isNotNull(), F.struct("sal", -F.col("empno")))
    pay = F.coalesce("sal", F.lit(0.0)) + F.coalesce("comm", F.lit(0.0))
    sums = staff.groupBy(F.col("deptno").alias("of")).agg(
        F.count("*").alias("employees"), F.sum(pay).alias("payroll"), F.avg("sal").alias("avg_sal"),
        F.max_by("empno", earner).alias("top_empno"), F.count_if(F.col("sal") > F.col("mgr_sal")).alias("above_manager"))
    joined = dep.join(sums, F.col("deptno") == F.col("of"), "full")
    none = lambda name, zero: F.coalesce(name, F.lit(zero)).alias(name)
    return joined.select(F.coalesce("deptno", "of").cast("int").alias("deptno"), "dname", "loc", none("employees", 0), none("payroll", 0.0),
                         "avg_sal", "top_empno", none("above_manager", 0))


def emp_department_report(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount, pay and top earner per department."""
    return department_report(table(spark, folder, "emp"), table(spark, folder, "dep"))


# SQL over the raw tables (DuckDB dialect) stating what the department report returns.
DEPARTMENT_REPORT_SQL = """
WITH e AS (SELECT e.*, e.sal > m.sal AS above FROM emp e LEFT JOIN emp m ON e.mgr = m.empno),
s AS (SELECT deptno AS d, count(*)::BIGINT AS employees, sum(coalesce(sal, 0) + coalesce(comm, 0)) AS payroll, avg(sal) AS avg_sal,
             first(empno ORDER BY sal DESC, empno) FILTER (WHERE sal IS NOT NULL) AS top_empno,
             count(*) FILTER (WHERE above)::BIGINT AS above_manager FROM e GROUP BY deptno)
SELECT coalesce(deptno, d)::INTEGER AS deptno, dname, loc, coalesce(employees, 0) AS employees, coalesce(payroll, 0)::DOUBLE AS payroll,
       avg_sal, top_empno, coalesce(above_manager, 0) AS above_manager
FROM dep FULL JOIN s ON deptno = d
"""

# Every employee is paired with all managers above; a chain that comes back to where it began ends there.
ORG_ROLLUP_SQL = """
WITH RECURSIVE e AS (SELECT a.empno, b.empno AS mgr, coalesce(a.sal, 0) AS sal FROM emp a LEFT JOIN emp b ON a.mgr = b.empno),
up(empno, boss, seen) AS (
  SELECT empno, mgr, [empno, mgr] FROM e WHERE mgr IS NOT NULL
  UNION ALL
  SELECT up.empno, e.mgr, list_append(seen, e.mgr) FROM up JOIN e ON up.boss = e.empno
  WHERE e.mgr IS NOT NULL AND NOT list_contains(list_slice(seen, 2, len(seen)), e.mgr)),
below AS (SELECT boss, count(DISTINCT up.empno)::BIGINT AS n, sum(sal) AS sal FROM (SELECT DISTINCT empno, boss FROM up) up
          JOIN e USING (empno) WHERE boss <> up.empno GROUP BY boss),
ends AS (SELECT up.empno, boss AS top, len(seen) - 1 AS level FROM up JOIN e ON boss = e.empno WHERE e.mgr IS NULL)
SELECT e.empno, CASE WHEN e.mgr IS NULL THEN 0 ELSE level END::INTEGER AS level, CASE WHEN e.mgr IS NULL THEN e.empno ELSE top END AS top_empno,
       (SELECT count(*) FROM e d WHERE d.mgr = e.empno AND d.empno <> e.empno)::BIGINT AS direct_reports,
       coalesce(n, 0) AS all_reports, coalesce(below.sal, 0)::DOUBLE AS team_sal
FROM e LEFT JOIN below ON below.boss = e.empno LEFT JOIN ends ON ends.empno = e.empno
"""
