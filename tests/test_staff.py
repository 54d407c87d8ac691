from feedloom.plans import staff


def staff_lines(spark, files):
    """Made-up staff file drops for the test."""
    rows = [(fn, i + 1, line) for fn, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


HEADER = "id,first_name,last_name,email,gender"
FILES = {
    "staff_20260601_00_0000.csv": [HEADER, "1,Ann,Lee,ann@x.example,F", "2,Bo,Ng,,M", " 3,Sp,Ace,s@x.example,F", "12a,Bad,Id,b@x.example,M", ""],
    "staff_20260602_00_0001.csv": [HEADER, "1,Anne,,ANNE@X.EXAMPLE", '2,"Ng, Bo",x,y,z,extra', "+4,Four,F,f@x.example,M"],
}


def test_parse_rows(spark):
    rows = {(r["file_name"][-5], r["line_no"]): tuple(r)[2:] for r in staff.parse_rows(staff_lines(spark, FILES)).collect()}
    assert rows[("0", 4)] == (None, "Sp", "Ace", "s@x.example", "F")
    assert rows[("0", 6)] == (None, None, None, None, None)
    assert rows[("1", 2)] == (1, "Anne", "", "ANNE@X.EXAMPLE", None)
    assert rows[("1", 3)] == (2, '"Ng', ' Bo"', "x", "y")
    assert rows[("1", 4)][0] == 4


def test_upsert_keeps_last_non_null(spark):
    got = {r["id"]: tuple(r)[1:] for r in staff.keyed_staff(staff_lines(spark, FILES)).collect()}
    assert got == {1: ("Anne", "", "ANNE@X.EXAMPLE", "F"), 2: ('"Ng', ' Bo"', "x", "y"), 4: ("Four", "F", "f@x.example", "M")}
    again = dict(FILES) | {"staff_20260603_00_0002.csv": FILES["staff_20260602_00_0001.csv"]}
    assert {r["id"]: tuple(r)[1:] for r in staff.keyed_staff(staff_lines(spark, again)).collect()} == got


def test_cells_in_key_text_order(spark):
    files = {"a.csv": [HEADER] + [f"{i},n{i},,e{i}," for i in (1, 2, 10)]}
    got = [tuple(r) for r in staff.cells(staff.keyed_staff(staff_lines(spark, files))).collect()]
    got.sort()
    assert [c[1] for c in got] == ["1", "1", "1", "1", "10", "10", "10", "10", "2", "2", "2", "2"]
    assert got[0] == (1, "1", "employee_details:Email", "e1")
