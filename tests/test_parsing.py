"""Line parsing: the five-field rules, reject reasons and their order."""

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_fields

# (line, expected record or reject reason); all lines are made up for the test.
CASES = [
    ("CA,F,2010,Ada,10", ("CA", "F", 2010, "Ada", 10)),
    (" CA , F , 2010 , Ada , 10 ", ("CA", "F", 2010, "Ada", 10)),
    ("CA,F,2010,\tAda\t,10", ("CA", "F", 2010, "Ada", 10)),
    ("CA,F,2010,\x01Ada\x1f,10", ("CA", "F", 2010, "Ada", 10)),
    ("CA,F,2010,Ada,10,extra", ("CA", "F", 2010, "Ada", 10)),
    ("CA,F,2010,Ada,10,", ("CA", "F", 2010, "Ada", 10)),
    (",,2010,,10", ("", "", 2010, "", 10)),
    ("CA,X,+2010,Ada,-3", ("CA", "X", 2010, "Ada", -3)),
    ("CA,F,2010,Ada,007", ("CA", "F", 2010, "Ada", 7)),
    ('CA,F,2010,"Ada",10', ("CA", "F", 2010, '"Ada"', 10)),
    ("CA,F,2010,Ada,2147483647", ("CA", "F", 2010, "Ada", 2147483647)),
    ("CA,F,2010,Ada,-2147483648", ("CA", "F", 2010, "Ada", -2147483648)),
    ("ca,f,2010,ada,10", ("ca", "f", 2010, "ada", 10)),
    ("CA,F,2010,Zoë,10", ("CA", "F", 2010, "Zoë", 10)),
    ("state,gender,year,name,number", "bad_year"),
    ("", "too_few_fields"),
    ("CA,F,2010,Ada", "too_few_fields"),
    ("CA,F,2010,Ada,", "bad_number"),
    ("CA,F,2010,Ada,1.5", "bad_number"),
    ("CA,F,2010,Ada,1e3", "bad_number"),
    ("CA,F,2010,Ada,2147483648", "bad_number"),
    ('CA,F,2010,"Ada,Jr",10', "bad_number"),
    ('CA,F,2010,Ada,"10"', "bad_number"),
    ("CA,F,2010,Ada,١٢", "bad_number"),
    ("CA,F,n/a,Ada,10", "bad_year"),
    ("CA,F,+,Ada,10", "bad_year"),
    ("CA,F,20 10,Ada,10", "bad_year"),
    ("CA,F,n/a,Ada,1.5", "bad_year"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i int, value string")
    rows = parse_fields(df).orderBy("i").collect()
    return {r.i: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(parsed, i):
    line, expected = CASES[i]
    row = parsed[i]
    if isinstance(expected, str):
        assert row.reason == expected, line
    else:
        assert row.reason is None, line
        assert (row.state, row.gender, row.year, row.name, row.number) == expected


def test_columns_kept(spark):
    df = spark.createDataFrame([("x", "CA,F,2010,Ada,10")], "file_name string, value string")
    out = parse_fields(df)
    assert out.columns == ["file_name", "value", "state", "gender", "year", "name", "number", "reason"]


def test_no_python_udf_in_parse_plan(spark):
    df = spark.createDataFrame([("CA,F,2010,Ada,10",)], "value string")
    plan = parse_fields(df).where(F.col("reason").isNull())._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
