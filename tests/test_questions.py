"""The question layer: SQL guard edge cases, chart specs and result shapes on small built rows."""

from __future__ import annotations

from panelspark.plans import questions


def _log(spark, rows):
    return spark.createDataFrame(rows, "question_id bigint, sql_text string, chart_spec string")


def test_sql_guard_verdicts(spark):
    # Made-up generated statements for the test, including a markdown fence and a second statement.
    rows = [
        (1, "  SELECT a FROM t WHERE b ≥ 2  ", None),
        (2, "select a from t;", None),
        (3, "SELECT 'x; y' FROM t", None),
        (4, "SELECT a FROM t; DROP TABLE t", None),
        (5, "DELETE FROM t WHERE s = 'TX'", None),
        (6, "```sql\nSELECT 1\n```", None),
        (7, None, None),
        (8, "   ", None),
        (9, "WITH x AS (SELECT 1) SELECT * FROM x ;  ", None),
        (10, "SELECT a FROM t WHERE b ≠ 1 AND c ≤ 3", None),
    ]
    got = {r["question_id"]: (r["clean_sql"], r["verdict"], r["is_query"])
           for r in questions.sql_guard(_log(spark, rows)).collect()}
    assert got[1] == ("SELECT a FROM t WHERE b >= 2", "query", True)
    assert got[2][1] == "query"
    assert got[3][1] == "query"
    assert got[4][1] == "multiple_statements"
    assert got[5][1] == "not_a_query"
    assert got[6][1] == "not_a_query"
    assert got[7] == (None, "missing", False)
    assert got[8] == ("", "missing", False)
    assert got[9][1] == "query"
    assert got[10][0] == "SELECT a FROM t WHERE b != 1 AND c <= 3"


def test_chart_spec_parse(spark):
    rows = [(1, None, "line:month:price"), (2, None, "grouped_bar:year:v:profile"),
            (3, None, "none"), (4, None, None), (5, None, "Scatter:x:y"), (6, None, "bar"),
            (7, None, "bar:a:b:c"), (8, None, '"line:year:price"')]
    got = {r["question_id"]: r for r in questions.chart_spec_parse(_log(spark, rows)).collect()}
    assert got[1]["drawn"] and got[1]["chart_type"] == "line" and got[1]["group_column"] is None
    assert got[2]["drawn"] and got[2]["group_column"] == "profile"
    assert not any(got[i]["drawn"] for i in (3, 4, 5, 6, 7, 8))
    assert got[5]["chart_type"] is None


def test_result_shapes(spark):
    single = spark.createDataFrame([(1.5, 3)], "avg_value double, n_values bigint")
    trend = spark.createDataFrame([(2020, 1, 1.0), (2020, 2, 2.0), (2021, 1, 3.0)],
                                  "year int, month int, avg_price double")
    bars = spark.createDataFrame([("TX", 1.0), ("CA", 2.0)], "state string, avg_price double")
    grouped = spark.createDataFrame([("2020", "coal", 1.0), ("2020", "wind", 2.0),
                                     ("2021", "coal", 3.0)],
                                    "year string, profile string, avg_price double")
    scatter = spark.createDataFrame([(1.0, 2.0, 0.5), (2.0, 3.0, 0.5)],
                                    "x double, y double, correlation_coefficient double")
    shape = {n: questions.result_shape(df, n).first()
             for n, df in [("single", single), ("trend", trend), ("bars", bars),
                           ("grouped", grouped), ("scatter", scatter)]}
    assert shape["single"]["shape"] == "single_value" and shape["single"]["chart_spec"] == "none"
    assert shape["trend"]["chart_spec"] == "line:month:avg_price"
    assert shape["bars"]["chart_spec"] == "bar:state:avg_price"
    assert shape["grouped"]["chart_spec"] == "grouped_bar:year:avg_price:profile"
    assert shape["scatter"]["chart_spec"] == "scatter:x:y"


def test_execute_admitted_isolated(spark, tmp_path):
    panel = spark.createDataFrame([("TX", 2023, 1.0), ("CA", 2023, 2.0)],
                                  "state string, year int, price double")
    path = str(tmp_path / "panel")
    panel.write.parquet(path)
    # Made-up stored statements: one good, one failing, one refused, one reading a file path.
    log = _log(spark, [
        (1, "SELECT state, price FROM gold_monthly_state_summary WHERE year = 2023;", None),
        (2, "SELECT nope FROM gold_monthly_state_summary", None),
        (3, "SELECT reflect('java.lang.System', 'getenv', 'HOME')", None),
        (4, f"SELECT * FROM parquet.`{path}`", None),
        (5, "DROP TABLE gold_monthly_state_summary", None),
    ])
    out = questions.execute_admitted(spark, log, lambda s: s.read.parquet(path),
                                     str(tmp_path / "results"))
    rows = out.collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["question_id"], []).append(r)
    assert sorted(r["row_json"] for r in by_q[1]) == ['{"state":"CA","price":2.0}',
                                                      '{"state":"TX","price":1.0}']
    assert by_q[2][0]["error"] and by_q[3][0]["error"] and by_q[4][0]["error"]
    assert 5 not in by_q


def test_quotes_are_read_from_left_to_right(spark):
    # Made-up statements: a quote of one kind inside a literal of the other, and a very long literal.
    rows = [(1, """SELECT "a'b" FROM t; DROP TABLE t; SELECT 'x'""", None), (2, "SELECT 'it''s; fine' FROM t", None),
            (3, "SELECT '" + "x" * 100_000 + "; y' FROM t", None)]
    got = {r["question_id"]: r["verdict"] for r in questions.sql_guard(_log(spark, rows)).collect()}
    assert got == {1: "multiple_statements", 2: "query", 3: "query"}


def test_stored_statements_only_read_the_panel(spark, tmp_path):
    # Made-up hostile statements beside plain ones; each must fail alone and change nothing.
    spark.range(3).createOrReplaceGlobalTempView("other_data")
    target, table = tmp_path / "written", questions.PANEL_TABLE
    texts = [f"WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM x",
             "SELECT `reflect`('java.lang.System', 'getProperty', 'user.name')",
             "SELECT * FROM global_temp.other_data",
             f"SELECT raise_error('stop') FROM {table}",
             f"WITH x AS (SELECT state, price FROM {table}) SELECT * FROM x ORDER BY price DESC -- all",
             f"SELECT count(*) AS n FROM {table} WHERE price > (SELECT min(price) FROM {table})",
             # Wide enough that Spark shortens the plan when it prints it.
             f"SELECT {', '.join(f'price AS p{i}' for i in range(40))}, reflect('java.lang.System', 'getProperty', 'user.name') FROM {table}",
             f"SELECT {', '.join(f'price AS p{i}' for i in range(40))}, (SELECT max(id) FROM global_temp.other_data) AS m FROM {table}",
             f"SELECT state AS a, price AS a, price AS A, price AS a_2 FROM {table} WHERE state = 'TX'"]
    panel = [("TX", 1.0), ("CA", 3.0), (None, 2.0)]
    result = questions.execute_admitted(
        spark, _log(spark, [(i, t, None) for i, t in enumerate(texts)]),
        lambda s: s.createDataFrame(panel, "state string, price double"), str(tmp_path / "results"))
    rows = {i: [] for i in range(len(texts))}
    for r in result.orderBy("question_id", "row").collect():
        rows[r["question_id"]].append((r["row_json"], r["error"] is not None))
    assert all(rows[i] == [(None, True)] for i in range(4)) and not target.exists()
    assert rows[4] == [('{"state":"CA","price":3.0}', False), ('{"state":null,"price":2.0}', False), ('{"state":"TX","price":1.0}', False)]
    assert rows[5] == [('{"n":2}', False)]
    assert rows[6] == rows[7] == [(None, True)]
    assert rows[8] == [('{"a":"TX","a_2":1.0,"A_3":1.0,"a_2_2":1.0}', False)]


def test_charts_follow_each_result(spark, tmp_path):
    # Made-up statements over a made-up panel; one for each rule of the choice, in the rules' order.
    table = questions.PANEL_TABLE
    panel = [("TX", 2022, 1, 1.0, 5.0), ("TX", 2022, 2, 2.0, 6.0), ("CA", 2022, 1, 3.0, 7.0), (None, 2023, 1, 4.0, 8.0), (None, 2023, 2, 4.0, 9.0)]
    want = {
        f"SELECT avg(price) AS v FROM {table}": "none",
        f"SELECT state, price FROM {table} WHERE price > 99": "none",
        f"SELECT state, state AS other FROM {table}": "none",
        f"SELECT corr(price, temp) OVER () AS correlation_coefficient, price, temp, state FROM {table}": "scatter:price:temp",
        f"SELECT year, month AS MONTH, price FROM {table}": "line:MONTH:price",
        f"SELECT year, avg(price) AS v, count(*) AS n FROM {table} GROUP BY year": "line:year:v",
        f"SELECT state, corr(price, price) AS correlation_coefficient FROM {table} GROUP BY state": "bar:state:correlation_coefficient",
        f"SELECT state, price FROM {table} WHERE state IS NULL": "none",
        f"SELECT state, price, temp FROM {table}": "scatter:price:temp",
        f"SELECT CAST(year AS STRING) AS year, state, max(price) AS v FROM {table} GROUP BY 1, 2": "grouped_bar:year:v:state",
        f"SELECT year, state, price, temp FROM {table}": "scatter:price:temp",
        f"SELECT year, month, state, price FROM {table}": "none",
        f"SELECT price, temp FROM {table}": "scatter:price:temp",
        f"SELECT nothing FROM {table}": None,
        "SELECT id FROM global_temp.other_data": None,
        f"SELECT state, price / 0 AS v FROM {table} WHERE year = 2022 AND month = 1": "bar:state:v",
    }
    log = _log(spark, [*[(i, text, None) for i, text in enumerate(want)], (99, "DROP TABLE t", None)])
    guarded, results = questions.run_statements(
        spark, log, lambda s: s.createDataFrame(panel, "state string, year int, month int, price double, temp double"), str(tmp_path / "results"))
    got = {r["question_id"]: r["chart_spec"] for r in questions.chart_choice(guarded, results).collect()}
    assert got == dict(enumerate(want.values()))
    shapes = {r["chart_spec"]: r["shape"] for r in questions.statement_shapes(results).where("n_rows > 1").collect()}
    assert shapes["line:year:v"] == "trend" and shapes["none"] == "table" and shapes["grouped_bar:year:v:state"] == "grouped_comparison"


def test_only_unfamiliar_functions_need_the_analysed_statement(spark):
    # Made-up statements; the last three could call any Java method.
    parser, harmless = spark._jsparkSession.sessionState().sqlParser(), questions.harmless_functions(spark)
    texts = ["SELECT state, AVG(price) AS v, corr(a, b) FROM t GROUP BY state ORDER BY v", "SELECT `Reflect`('a', 'b')",
             "SELECT max(try_reflect('a', 'b'))", "SELECT IDENTIFIER('ref' || 'lect')('a', 'b')"]
    assert [any(questions._unfamiliar(node, harmless) for node in questions._nodes(parser.parsePlan(text)))
            for text in texts] == [False, True, True, True]


def test_statements_of_one_form_are_one_query(spark, tmp_path, monkeypatch):
    # Made-up statements over a made-up panel; those of a form differ in the state or year only.
    table = questions.PANEL_TABLE
    panel = [("TX", 2022, 1, 1.0), ("TX", 2022, 2, 2.0), ("TX", 2023, 1, 5.0), ("CA", 2022, 1, 3.0), ("O'Neil = 1", 2022, 1, 7.0)]
    want = {}
    for state, year, mean, months in [("TX", 2022, "1.5", [(2022, 2), (2022, 1)]), ("TX", 2023, "5.0", [(2023, 1)]), ("ZZ", 2022, "null", [])]:
        want[f"SELECT avg(price) AS v FROM {table} WHERE state = '{state}' AND year = {year}"] = [f'{{"v":{mean}}}']
        want[f"SELECT count(*) AS n FROM {table} WHERE state = '{state}' AND year >= {year};"] = [
            f'{{"n":{sum(s == state and y >= year for s, y, _, _ in panel)}}}']
        want[f"SELECT year, month FROM {table} WHERE state = '{state}' AND year <= {year} ORDER BY year DESC, month DESC LIMIT 2"] = [
            f'{{"year":{y},"month":{m}}}' for y, m in (months if len(months) != 1 else [(2023, 1), (2022, 2)])]
        # The values reach the column's name, a failing expression or a subquery, so these run alone.
        want[f"SELECT max(year = {year} AND state = '{state}') FROM {table}"] = [
            f'{{"max(((year = {year}) AND (state = {state})))":{str(any((s, y) == (state, year) for s, y, _, _ in panel)).lower()}}}']
        want[f"SELECT nothing FROM {table} WHERE state = '{state}' AND year = {year}"] = [None]
        want[f"SELECT if(price = 5 AND year = {year} AND state = '{state}', raise_error('stop'), 1) AS v FROM {table} WHERE month = 1 AND price = 5"] = [
            None if year == 2023 else '{"v":1}']
    want[f"SELECT price FROM {table} WHERE state = 'O''Neil = 1'"] = ['{"price":7.0}']
    want[f"SELECT price FROM {table} WHERE state = 'O''Neil = 2'"] = []
    alike = []
    monkeypatch.setattr(questions, "query_of_form", lambda *args, run=questions.query_of_form: alike.append(len(args[2])) or run(*args))
    result = questions.execute_admitted(
        spark, _log(spark, [(i, text, None) for i, text in enumerate(want)]),
        lambda s: s.createDataFrame(panel, "state string, year int, month int, price double"), str(tmp_path / "results"))
    rows = {i: [] for i in range(len(want))}
    for r in result.orderBy("question_id", "row").collect():
        assert (r["row_json"] is None) == (r["error"] is not None)
        rows[r["question_id"]].append(r["row_json"])
    assert rows == dict(enumerate(want.values()))
    assert alike == [3] * 5


def test_a_small_panel_is_read_by_one_task(spark, tmp_path):
    results = tmp_path / "results"
    text = f"SELECT id FROM {questions.PANEL_TABLE} WHERE id >= 0"
    found = questions.execute_admitted(spark, _log(spark, [(1, text, None)]), lambda s: s.range(30_000), str(results))
    assert found.select("row_json").distinct().count() == 30_000
    assert len([*results.glob("batch=0-0/*.parquet")]) == 1
