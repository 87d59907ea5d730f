"""The question layer's data work: guarding generated SQL, chart specs, monitoring, execution.

Generated SQL is cleaned and classified with Spark string expressions over the whole question
log. Executing admitted statements is the one place where the driver plans work per text, in an
isolated session whose only table is the serving panel and where SQL on raw files is switched off.
Statements that differ only in what they compare with, such as the state and the year, are planned
and run as one query, so the plans grow with the kinds of questions and not with their number.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import count, groupby, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.parsing import utc_date

# Unicode comparison signs that generated SQL sometimes carries, and their ASCII operators.
UNICODE_OPERATORS = {"≥": ">=", "≤": "<=", "≠": "!="}
READ_ONLY_FIRST_WORDS = ("SELECT", "WITH")
# The table name the generated SQL targets; the panel is registered under it.
PANEL_TABLE = "gold_monthly_state_summary"
# Chart types the renderer draws, with the number of ':'-separated parts each takes.
CHART_PARTS = {"line": 3, "bar": 3, "scatter": 3, "grouped_bar": 4}
# Rows of a statement's result. ``point`` holds the values that a chart would draw a row at;
# ``chart`` suits the result if no point repeats, ``other_chart`` if one does.
RESULT_SCHEMA = "statement_id string, row bigint, row_json string, error string, point string, chart string, other_chart string"
# Functions that call any Java method, and what they become once analysed. Never executed.
FORBIDDEN_FUNCTIONS = {"reflect", "java_method", "try_reflect"}
FORBIDDEN_EXPRESSIONS = {"CallMethodViaReflection"}
# A text or whole number that something is compared with.
COMPARED = r"([=<>]\s*)('[^']*'|\d{1,9}(?![\w.]))"
MOST_ALIKE = 500  # statements in one query
ROWS_PER_PARTITION = 100_000  # of the panel that the statements read
# The end of a statement that orders its rows by result columns.
ORDERED = re.compile(r"(.*)\border\s+by\s+(KEY(?:\s*,\s*KEY)*)(?:\s+limit\s+(\d{1,9}))?\s*".replace("KEY", r"[a-z_]\w*(?:\s+(?:asc|desc))?"),
                     re.IGNORECASE | re.DOTALL)


def clean_sql(sql_text: Column) -> Column:
    """Replace the Unicode comparison signs and trim surrounding white space."""
    out = sql_text
    for bad, good in UNICODE_OPERATORS.items():
        out = F.replace(out, F.lit(bad), F.lit(good))
    return F.regexp_replace(out, r"^\s+|\s+$", "")


def _outside_literals(text: Column) -> Column:
    """The text without quoted literals, read from left to right.

    A doubled quote inside a literal reads as two literals side by side, which are both removed.
    """
    return F.regexp_replace(text, r"""'[^']*+'|"[^"]*+\"""", "")


def sql_verdict(clean: Column) -> Column:
    """'missing', 'multiple_statements', 'query' or 'not_a_query', tested in that order."""
    first_word = F.upper(F.regexp_extract(clean, r"^([A-Za-z_]+)", 1))
    return (F.when(clean.isNull() | (clean == ""), F.lit("missing"))
            .when(_outside_literals(clean).rlike(r";\s*\S"), F.lit("multiple_statements"))
            .when(first_word.isin(*READ_ONLY_FIRST_WORDS), F.lit("query"))
            .otherwise(F.lit("not_a_query")))


def sql_guard(question_log: DataFrame) -> DataFrame:
    """Per question: the cleaned SQL and whether it is a single read-only query."""
    cleaned = question_log.select("question_id", clean_sql(F.col("sql_text")).alias("clean_sql"))
    return cleaned.withColumn("verdict", sql_verdict(F.col("clean_sql"))) \
        .withColumn("is_query", F.col("verdict") == "query")


def is_drawn(chart_spec: Column) -> Column:
    """Whether a chart spec names a known chart type with all its parts."""
    parts = F.split(chart_spec, ":", -1)
    drawn = F.lit(False)
    for chart, count in CHART_PARTS.items():
        drawn = drawn | ((parts[0] == F.lit(chart)) & (F.size(parts) == count))
    return F.coalesce(drawn, F.lit(False))


def chart_spec_parse(question_log: DataFrame) -> DataFrame:
    """Per question: whether its stored chart spec draws, and the chart type and columns."""
    parts = F.split(F.col("chart_spec"), ":", -1)
    n = F.size(parts)
    kind = parts[0]
    drawn = is_drawn(F.col("chart_spec"))
    return question_log.select(
        "question_id", drawn.alias("drawn"),
        F.when(drawn, kind).alias("chart_type"), F.when(drawn, parts[1]).alias("x_column"),
        F.when(drawn, parts[2]).alias("y_column"),
        F.when(drawn & (n == 4), parts[3]).alias("group_column"))


def question_volume(question_log: DataFrame) -> DataFrame:
    """Per UTC day: questions, sessions, statements refused by the guard, and charts drawn."""
    return question_log.groupBy(utc_date(F.col("asked_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("session_id").alias("sessions"),
        F.count_if(sql_verdict(clean_sql(F.col("sql_text"))) != "query").alias("refused"),
        F.count_if(is_drawn(F.col("chart_spec"))).alias("charts"))


def _runnable(text: str) -> str:
    """The statement without one trailing semicolon."""
    return re.sub(r";\s*$", "", text)


def _nodes(plan) -> list[dict]:
    """Every operator and expression of a logical plan, those inside subqueries included."""
    found, todo = [], [json.loads(plan.toJSON())]
    while todo:
        part = todo.pop()
        if isinstance(part, dict):
            found.append(part)
            todo += part.values()
        elif isinstance(part, list):
            todo += part
    return found


def _kind(node: dict) -> str:
    return node.get("class", "").rsplit(".", 1)[-1]


def harmless_functions(session: SparkSession) -> frozenset[str]:
    """Names of Spark's own functions that stay inside the engine."""
    return frozenset(r["function"] for r in session.sql("SHOW SYSTEM FUNCTIONS").collect()) - FORBIDDEN_FUNCTIONS


def _unfamiliar(node: dict, harmless: Collection[str]) -> bool:
    """Whether a parsed node may call something else than a ``harmless`` function."""
    kind = _kind(node)
    if kind == "UnresolvedFunction":
        return node["nameParts"].strip("[]").lower() not in harmless
    return "Function" in kind or "UnresolvedIdentifier" in kind


def plain_query(session: SparkSession, text: str, harmless: Collection[str] = ()) -> DataFrame:
    """The result of a statement that only reads the panel; anything else raises.

    Inside parentheses Spark's grammar allows a query and nothing that writes. Tables are looked up in
    the parsed statement and function calls in the analysed one, where neither quoting, comments nor
    length can hide them. Listing an analysed statement takes far longer than planning it, so those that
    call only ``harmless`` functions by name are spared that.
    """
    inner = f"SELECT * FROM (\n{text}\n)"
    parsed = _nodes(session._jsparkSession.sessionState().sqlParser().parsePlan(inner))
    own = {PANEL_TABLE} | {definition["_1"].lower() for node in parsed for definition in node.get("cteRelations") or []}
    for node in parsed:
        if _kind(node) == "UnresolvedRelation":
            name = node["multipartIdentifier"].strip("[]")
            if name.lower() not in own:
                raise PermissionError(f"refused: reads {name}, not only the panel")
    result = session.sql(inner)
    if any(_unfamiliar(node, harmless) for node in parsed) \
            and FORBIDDEN_EXPRESSIONS & {_kind(node) for node in _nodes(result._jdf.queryExecution().analyzed())}:
        raise PermissionError("refused: calls a function outside the engine")
    return result


def statement_form(clean: Column) -> Column:
    """The statement with a mark for each ``COMPARED`` value: those of one form differ in nothing else.

    NULL where quotes, comments or length leave any doubt about what is a value; such statements run alone.
    """
    plain = (F.length(clean) < 4000) & ~clean.rlike(r"""--|/\*|''|["`\\?]""") & clean.rlike(r"^(?:[^']++|'[^'=<>]*+')*+$")
    marked = F.regexp_replace(F.regexp_replace(clean, r"([=<>]\s*)'[^']*'", "$1''"), r"([=<>]\s*)\d{1,9}(?![\w.])", "$1?")
    return F.when(plain, marked)


def query_of_form(session: SparkSession, form: str, members: list[tuple[str, list[str]]]) -> tuple[DataFrame, list[str]]:
    """The results of all statements of one form (``statement_id``, ``row``, c0, c1...) and the columns' names.

    ``members`` has each statement's id and its values as written. They become a table, and the statement
    is a lateral subquery of it. Raises if Spark can't run it so, or can't keep the order of its rows.
    """
    numbers = count()
    text = re.sub(r"([=<>]\s*)(?:''|\?)", lambda found: f"{found[1]}_value_{next(numbers)}", _runnable(form))
    n = next(numbers)
    ordered = ORDERED.fullmatch(text)
    if not ordered and re.search(r"\border\s+by\b", text, re.IGNORECASE):
        raise NotImplementedError("ordered by more than result columns")
    row = f"row_number() OVER (ORDER BY {ordered[2]})" if ordered else "0L"
    table = ", ".join(f"({', '.join([repr(statement_id), *values])})" for statement_id, values in members)
    columns = ", ".join(["_statement", *[f"_value_{i}" for i in range(n)]])
    result = session.sql(f"SELECT * FROM VALUES {table} AS _members({columns}), "
                         f"LATERAL (SELECT {row} AS _row, * FROM (\n{ordered[1] if ordered else text}\n))")
    if ordered and ordered[3]:
        result = result.where(F.col("_row") <= int(ordered[3]))
    names, values = result.columns[n + 2:], [f"_value_{i}" for i in range(n)]
    result = result.toDF("statement_id", *values, "row", *[f"c{i}" for i in range(len(names))]).drop(*values)
    return result.withColumn("row", F.col("row") - 1 if ordered else F.monotonically_increasing_id()), names


def distinct_names(names: list[str]) -> list[str]:
    """``names`` with a number added to those that came before, in any case: a, b, a_2."""
    taken: set[str] = set()
    out = []
    for name in names:
        new, n = name, 1
        while new.lower() in taken:
            n += 1
            new = f"{name}_{n}"
        taken.add(new.lower())
        out.append(new)
    return out


def chart_options(columns: T.StructType) -> tuple[str, str, list[int]]:
    """Which charts suit a result with these columns: if no point repeats, else, and the point's columns.

    Columns named year or month are times, other texts categories and other numbers measures. A
    correlation is drawn as the scatter of what it relates, a measure over time as a line, one per
    category as bars, and one per category and time as grouped bars; the last two need each bar once.
    """
    names = [field.name for field in columns]
    times = {field.name.lower(): i for i, field in reversed([*enumerate(columns)]) if field.name.lower() in ("year", "month")}
    other = [(i, field.dataType) for i, field in enumerate(columns) if field.name.lower() not in ("year", "month")]
    categories = [i for i, kind in other if isinstance(kind, (T.StringType, T.CharType, T.VarcharType))]
    measures = [names[i] for i, kind in other if isinstance(kind, NUMERIC_TYPES)]
    related = [name for name in measures if name != "correlation_coefficient"]
    scatter = f"scatter:{related[0]}:{related[1]}" if len(related) > 1 else "none"
    if not measures:
        return "none", "none", []
    correlated = len(related) < len(measures)
    measure = "correlation_coefficient" if correlated else measures[0]
    if correlated and scatter != "none":
        return scatter, scatter, []
    if times and not categories:
        line = f"line:{names[times.get('month', times.get('year'))]}:{measure}"
        return line, line, []
    n_times = sum(name.lower() in ("year", "month") for name in names)
    if len(categories) == 1 and n_times < 2:
        category = names[categories[0]]
        if not times:
            return f"bar:{category}:{measure}", scatter, categories
        at = next(iter(times.values()))
        return f"grouped_bar:{names[at]}:{measure}:{category}", scatter, [categories[0], at]
    return scatter, scatter, []


def execute_admitted(spark: SparkSession, question_log: DataFrame,
                     panel_loader: Callable[[SparkSession], DataFrame], results_dir: str,
                     parallelism: int = 8, batch_size: int = 16) -> DataFrame:
    """Run every admitted statement against the panel; one row per question and result row."""
    guarded, out = run_statements(spark, question_log, panel_loader, results_dir, parallelism,
                                  batch_size)
    return guarded.select("question_id", "statement_id").join(out, "statement_id") \
        .select("question_id", "statement_id", "row", "row_json", "error")


def _alike(statements: Iterator) -> Iterator[list]:
    """Statements sorted by form, in lists of one form with at most ``MOST_ALIKE`` each."""
    for form, group in groupby(statements, lambda statement: statement["form"]):
        while some := list(islice(group, MOST_ALIKE if form else 1)):
            yield some


def run_statements(spark: SparkSession, question_log: DataFrame,
                   panel_loader: Callable[[SparkSession], DataFrame], results_dir: str,
                   parallelism: int = 8, batch_size: int = 16) -> tuple[DataFrame, DataFrame]:
    """Run each distinct admitted statement once; return the guard rows and statement results.

    Distinct statement texts stream to the driver, sorted by form, and those of one form are planned as one
    query, in a separate session whose only table is the panel (opened by ``panel_loader``). A statement that
    is not a plain query of the panel, or does not plan, yields one row with its error. Queries are planned and
    run in batches side by side, each batch one job writing its rows as JSON (so results of any shape
    share one table) to its own folder under ``results_dir``; ``row`` keeps the order of a statement's
    rows, and repeated column names are numbered. If a batch fails at run time it is retried one
    statement at a time, so only the failing statement reports an error.
    """
    guarded = sql_guard(question_log).where(F.col("is_query")) \
        .withColumn("statement_id", F.sha2("clean_sql", 256))
    texts = guarded.select("statement_id", "clean_sql").dropDuplicates(["statement_id"]).select(
        "*", statement_form(F.col("clean_sql")).alias("form"),
        F.regexp_extract_all("clean_sql", F.lit(COMPARED), F.lit(2)).alias("compared")).orderBy("form")
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    # Generated statements are not ours to fix: arithmetic on bad rows (CORR over a constant
    # column, a zero divisor) gives NULL instead of failing the statement.
    session.conf.set("spark.sql.ansi.enabled", "false")
    harmless = harmless_functions(session)

    def failed(statement_id: str, exc: Exception) -> DataFrame:
        return session.createDataFrame([(statement_id, None, None, f"{type(exc).__name__}: {exc}", None, None, None)],
                                       RESULT_SCHEMA)

    def as_rows(df: DataFrame, columns: T.StructType) -> DataFrame:
        """Results with the columns c0, c1... as rows of ``RESULT_SCHEMA``."""
        chart, other_chart, point = chart_options(columns)
        keep_nulls = {"ignoreNullFields": "false"}
        row = F.to_json(F.struct(*[F.col(f"c{i}").alias(name) for i, name in enumerate(distinct_names(columns.names))]), keep_nulls)
        at = F.to_json(F.struct(*[f"c{i}" for i in point]), keep_nulls) if point else F.lit(None).cast("string")
        return df.select("statement_id", F.col("row").cast("long"), row.alias("row_json"), F.lit(None).cast("string").alias("error"),
                         at.alias("point"), F.lit(chart).alias("chart"), F.lit(other_chart).alias("other_chart"))

    def plan(statement) -> tuple[list, DataFrame]:
        try:
            df = plain_query(session, _runnable(statement["clean_sql"]), harmless)
            numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))]).select(
                F.lit(statement["statement_id"]).alias("statement_id"), F.monotonically_increasing_id().alias("row"), "*")
            return [statement], as_rows(numbered, df.schema)
        except Exception as exc:  # a statement that does not plan becomes an error row
            return [statement], failed(statement["statement_id"], exc)

    def plan_alike(statements: list) -> list[tuple[list, DataFrame]]:
        """One query for statements of one form, or one for each where that isn't possible."""
        if len(statements) > 1:
            try:
                columns = plain_query(session, _runnable(statements[0]["clean_sql"]), harmless).schema
                df, names = query_of_form(session, statements[0]["form"], [(s["statement_id"], s["compared"]) for s in statements])
                if names == columns.names and [f.dataType for f in df.schema[2:]] == [f.dataType for f in columns]:
                    return [(statements, as_rows(df, columns))]
            except Exception:  # each is tried by itself, so that errors name the statement
                pass
        return [plan(statement) for statement in statements]

    def write(planned: list[tuple[list, DataFrame]], target: str) -> None:
        try:
            reduce(DataFrame.unionByName, [df for _, df in planned]).write.parquet(target)
        except Exception as exc:  # rerun in smaller parts so one failure stays one error row
            statements = planned[0][0]
            if len(planned) == len(statements) == 1:
                failed(statements[0]["statement_id"], exc).write.parquet(f"{target}-error")
                return
            for j, part in enumerate(planned if len(planned) > 1 else map(plan, statements)):
                write([part], f"{target}-{j}")

    def run_batch(index: int, alike: list[list]) -> None:
        planned = [query for statements in alike for query in plan_alike(statements)]
        for start in range(0, len(planned), batch_size):
            write(planned[start:start + batch_size], f"{results_dir}/batch={index}-{start}")

    # Every statement scans the panel; keep it cached (spilling to disk if large) for the run.
    # Each query starts a task for each of its partitions, so a small panel gets few. In one partition
    # it needs no shuffle, and compiling a query takes longer than running it.
    panel = panel_loader(session)
    partitions = panel.count() // ROWS_PER_PARTITION + 1
    session.conf.set("spark.sql.codegen.wholeStage", str(partitions > 1).lower())
    panel = panel.repartition(partitions).persist()
    try:
        panel.createOrReplaceTempView(PANEL_TABLE)
        failed("", ValueError("no statement")).where("false").write.parquet(f"{results_dir}/batch=none")
        alike, running = _alike(texts.toLocalIterator()), deque()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for index in count():
                batch = list(islice(alike, batch_size))
                if not batch:
                    break
                running.append(pool.submit(run_batch, index, batch))
                if len(running) > parallelism:
                    running.popleft().result()
            for job in running:
                job.result()
    finally:
        panel.unpersist()
    out = spark.read.schema(RESULT_SCHEMA) \
        .option("recursiveFileLookup", "true").parquet(results_dir)
    return guarded, out


def statement_charts(results: DataFrame) -> DataFrame:
    """Per statement with rows or an error: how many rows it gave and the chart that suits them.

    One aggregation profiles all results, however different their columns. ``chart_spec`` is NULL for a
    statement that failed, and ``none`` for fewer than two rows.
    """
    points = results.groupBy("statement_id", "point").agg(
        F.count(F.lit(1)).alias("n"), F.count("error").alias("errors"), F.first("chart").alias("chart"), F.first("other_chart").alias("other_chart"))
    profile = points.groupBy("statement_id").agg(
        F.sum("n").alias("n_rows"), F.sum("errors").alias("errors"), F.first("chart").alias("chart"), F.first("other_chart").alias("other_chart"),
        F.max((F.col("point").isNotNull() & (F.col("n") > 1)).cast("int")).alias("repeats"))
    spec = F.when(F.col("errors") > 0, None).when(F.col("n_rows") < 2, "none") \
        .when(F.col("repeats") == 1, F.col("other_chart")).otherwise(F.col("chart"))
    return profile.select("statement_id", F.when(F.col("errors") == 0, F.col("n_rows")).otherwise(0).alias("n_rows"), (F.col("errors") > 0).alias("failed"), spec.alias("chart_spec"))


def chart_choice(guarded: DataFrame, results: DataFrame) -> DataFrame:
    """The chart that suits each admitted question's own result: type and columns, or ``none``.

    ``guarded`` has question_id and statement_id. A statement without a row in ``results`` ran and
    returned nothing, so there is nothing to draw.
    """
    charts = statement_charts(results)
    return guarded.select("question_id", "statement_id").join(charts, "statement_id", "left").select(
        "question_id", F.when(F.col("failed").isNull(), "none").otherwise(F.col("chart_spec")).alias("chart_spec"))


SHAPES = {"line": "trend", "bar": "comparison", "grouped_bar": "grouped_comparison", "scatter": "scatter"}


def statement_shapes(results: DataFrame) -> DataFrame:
    """``result_shape`` of every stored statement that ran and gave rows, from its chart."""
    parts = F.split("chart_spec", ":")
    shape = F.when(F.col("n_rows") < 2, "single_value")
    for chart, name in SHAPES.items():
        shape = shape.when(parts[0] == chart, name)
    part = lambda i: F.when(F.size(parts) > i, F.get(parts, i))
    return statement_charts(results).where("not failed").select(
        F.col("statement_id").alias("result_name"), shape.otherwise("table").alias("shape"), "chart_spec",
        part(1).alias("x_column"), part(2).alias("y_column"), part(3).alias("group_column"), "n_rows")


# Column names that mark a time axis, finest last, and names that mark a coefficient.
TIME_COLUMNS = ("year", "quarter", "month", "date", "day", "period", "period_date")
COEFFICIENT_HINTS = ("correlation", "coefficient", "r_squared")
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def result_shape(result: DataFrame, name: str = "result") -> DataFrame:
    """Decide how a query result should be shown, from the data itself.

    One profiling aggregation counts rows and distinct values of each key column (and of key
    pairs); the decision then follows the chart rules of the answer layer: a single row is a
    single value; a unique time axis with a measure is a trend; one unique category is a
    comparison (one bar per value); a category repeated across another key is a grouped
    comparison; a coefficient or two bare measures is a scatter. Returns one row: ``shape``,
    ``chart_spec`` in ``type:x:y[:group]`` form (``none`` when a table is best) and the roles.
    """
    fields = result.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)
               and f.name.lower() not in TIME_COLUMNS]
    times = [f.name for f in fields if f.name.lower() in TIME_COLUMNS
             or isinstance(f.dataType, (T.DateType, T.TimestampType))]
    categories = [f.name for f in fields if isinstance(f.dataType, T.StringType)
                  and f.name not in times]
    keys = categories + times
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_distinct(F.col(f"`{k}`")).alias(f"d{i}") for i, k in enumerate(keys)]
    aggs += [F.count_distinct(F.col(f"`{a}`"), F.col(f"`{b}`")).alias(f"p{i}")
             for i, (a, b) in enumerate(pairs)]
    profile = result.agg(*aggs).first()
    n = profile["n"]
    distinct = {k: profile[f"d{i}"] for i, k in enumerate(keys)}
    pair_distinct = {p: profile[f"p{i}"] for i, p in enumerate(pairs)}
    coefficient = [c for c in numeric if any(h in c.lower() for h in COEFFICIENT_HINTS)]
    measures = [c for c in numeric if c not in coefficient]
    shape, x, y, group = "table", None, None, None
    if n <= 1:
        shape = "single_value"
    elif coefficient and len(measures) >= 2 or (not keys and len(measures) >= 2):
        shape, x, y = "scatter", measures[0], measures[1]
    elif measures or coefficient:
        y = (coefficient or measures)[0]
        unique_cats = [c for c in categories if distinct[c] == n]
        if times and not categories and distinct.get(times[-1]) == n:
            shape, x = "trend", times[-1]
        elif times and len(times) > 1 and not categories and pair_distinct.get(
                (times[0], times[1])) == n:
            shape, x = "trend", times[-1]
        elif unique_cats:
            shape, x = "comparison", unique_cats[0]
        else:
            for a, b in pairs:
                if pair_distinct[(a, b)] == n and distinct[a] < n and distinct[b] < n:
                    # The key whose values repeat across the other is the x axis.
                    x, group = (b, a) if b in times else (a, b)
                    shape = "grouped_comparison"
                    break
    chart = {"single_value": "none", "table": "none", "trend": f"line:{x}:{y}",
             "comparison": f"bar:{x}:{y}", "grouped_comparison": f"grouped_bar:{x}:{y}:{group}",
             "scatter": f"scatter:{x}:{y}"}[shape]
    return result.sparkSession.createDataFrame(
        [(name, shape, chart, x, y, group, n)],
        "result_name string, shape string, chart_spec string, x_column string, "
        "y_column string, group_column string, n_rows bigint")
