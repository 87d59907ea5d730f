"""Plain-English answers from query results, built from the data by fixed rules.

The answer layer states a comparison separately from any correlation, gives a coefficient with
its strength and direction, and flags unbalanced sample sizes (one group three or more times
another). Here those rules run as Spark aggregations over each executed statement's result rows
(kept as JSON, so results of any shape are handled alike): every key is profiled as numeric or
categorical, given a role (coefficient, group size, measure, category), and the facts are
formatted into sentences. Identical statements are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import direction_label, strength_label

# Result columns that carry a sample size per group.
SIZE_COLUMNS = ("num_states", "n_states", "state_count", "n_rows", "rows", "num_rows",
                "n_values", "n_pairs", "count")
TIME_KEYS = ("year", "month")


def result_facts(statement_results: DataFrame) -> DataFrame:
    """Per statement: rows, coefficient, leading and trailing category, and imbalance."""
    ok = statement_results.where(F.col("error").isNull())
    m, year, month = F.col("m"), F.col("m")["year"].try_cast("int"), F.col("m")["month"].try_cast("int")
    # A month is named with its year where the result has both.
    dated = F.map_concat(F.map_filter(m, lambda k, _: ~k.isin(*TIME_KEYS)),
                         F.create_map(F.lit("month"), F.format_string("%d-%02d", year, month)))
    rows = ok.select("statement_id", F.from_json("row_json", "map<string,string>").alias("m")) \
        .withColumn("m", F.when(year.isNotNull() & month.isNotNull(), dated).otherwise(m))
    counts = statement_results.groupBy("statement_id").agg(
        F.count("row_json").alias("n_rows"), F.max("error").alias("error"))
    cells = rows.select("statement_id", F.explode("m").alias("key", "value")) \
        .withColumn("num", F.col("value").try_cast("double"))
    key = F.lower(F.col("key"))
    profile = cells.groupBy("statement_id", "key").agg(
        F.count("value").alias("n"), F.count("num").alias("n_num"))
    numeric = (F.col("n") > 0) & (F.col("n") == F.col("n_num"))
    role = (F.when(numeric & key.rlike("corr|coefficient"), "coefficient")
            .when(numeric & key.isin(*SIZE_COLUMNS), "size")
            .when(numeric & ~key.isin(*TIME_KEYS), "measure")
            .when(~numeric | key.isin(*TIME_KEYS), "category"))
    # Prefer averaged measures, then the alphabetically first; for categories prefer text keys.
    rank = Window.partitionBy("statement_id", "role").orderBy(
        F.when(key.startswith("avg"), 0).otherwise(1),
        F.when(numeric | key.isin(*TIME_KEYS), 1).otherwise(0), "key")
    key_of = lambda name: F.max(F.when(F.col("role") == name, F.col("key"))).alias(name)
    roles = profile.withColumn("role", role) \
        .withColumn("pick", F.row_number().over(rank)).where(F.col("pick") == 1) \
        .groupBy("statement_id").agg(*[key_of(name) for name in ("measure", "category", "coefficient", "size")])
    # Each result row gives all its facts at once: the values under the keys that have a role.
    number = lambda name: F.try_element_at("m", F.col(name)).try_cast("double")
    facts = rows.join(roles, "statement_id").select(
        "statement_id", "measure", F.when(F.col("measure").isNotNull(), F.col("category")).alias("category"),
        F.try_element_at("m", F.col("category")).alias("cval"), number("measure").alias("mval"),
        number("coefficient").alias("num"), number("size").alias("size"))
    # One coefficient stands for the whole result; several belong to the groups that they name.
    named = F.when(F.col("num").isNotNull(), F.struct("num", F.coalesce("cval", F.lit("(none)")).alias("name")))
    compared = facts.groupBy("statement_id").agg(
        F.first("measure").alias("measure"), F.first("category").alias("category"), F.count("mval").alias("n_measured"),
        F.max_by("cval", "mval").alias("leader"), F.max("mval").alias("top"),
        F.min_by("cval", "mval").alias("laggard"), F.min("mval").alias("bottom"),
        F.when(F.count("num") == 1, F.max("num")).alias("correlation_coefficient"),
        F.when(F.count("num") > 1, F.min(named)).alias("low_coefficient"), F.max(named).alias("high_coefficient"),
        F.max("size").alias("largest_group"), F.min("size").alias("smallest_group"))
    named_coefficient = profile.where(F.lower(F.col("key")).rlike("corr|coefficient")) \
        .select("statement_id", F.lit(True).alias("has_coefficient")).distinct()
    return counts.join(compared, "statement_id", "left").join(named_coefficient, "statement_id", "left")


def answer_text(facts: DataFrame) -> DataFrame:
    """Add ``strength``, ``direction``, ``imbalanced`` and the ``answer`` sentences."""
    r, low, high = (F.col(c) for c in ("correlation_coefficient", "low_coefficient", "high_coefficient"))
    imbalanced = F.coalesce(F.col("largest_group") >= 3 * F.col("smallest_group"), F.lit(False))
    out = facts.withColumns({"strength": strength_label(r), "direction": direction_label(r),
                             "imbalanced": imbalanced})
    sentences = [
        F.when(F.col("error").isNotNull(), F.lit("The query could not be run.")),
        F.when(F.col("error").isNull() & (F.col("n_rows") == 0),
               F.lit("The query returned no rows.")),
        F.when(r.isNotNull(), F.format_string(
            "The correlation coefficient is %.2f, a %s %s relationship.", r,
            F.col("strength"), F.col("direction"))),
        F.when(low.isNotNull(), F.format_string(
            "The correlation coefficients of the groups go from %.2f for %s (%s %s) to %.2f for %s (%s %s).",
            *[x for g in (low, high) for x in (g["num"], g["name"], strength_label(g["num"]), direction_label(g["num"]))])),
        F.when(r.isNull() & low.isNull() & F.coalesce(F.col("has_coefficient"), F.lit(False)),
               F.lit("The correlation coefficient is undefined here: fewer than two pairs or a "
                     "constant measure.")),
        F.when(r.isNull() & (F.col("n_measured") == 1) & F.col("top").isNotNull(),
               F.format_string("The %s is %.2f.", F.col("measure"), F.col("top"))),
        F.when((F.col("n_measured") >= 2) & F.col("leader").isNotNull()
               & ~F.lower(F.col("category")).isin(*TIME_KEYS), F.format_string(
                   "%s has the highest %s (%.2f) and %s the lowest (%.2f).", F.col("leader"),
                   F.col("measure"), F.col("top"), F.col("laggard"), F.col("bottom"))),
        F.when((F.col("n_measured") >= 2) & F.col("leader").isNotNull()
               & F.lower(F.col("category")).isin(*TIME_KEYS), F.format_string(
                   "The highest %s is %.2f (%s %s) and the lowest %.2f (%s %s).",
                   F.col("measure"), F.col("top"), F.col("category"), F.col("leader"),
                   F.col("bottom"), F.col("category"), F.col("laggard"))),
        F.when(F.col("imbalanced"), F.format_string(
            "Group sizes are unbalanced (%.0f against %.0f), so the comparison is less reliable.",
            F.col("largest_group"), F.col("smallest_group"))),
    ]
    text = F.concat_ws(" ", *sentences)
    return out.withColumn("answer", F.when(text != "", text).otherwise(
        F.format_string("The query returned %d rows.", F.col("n_rows"))))


def answer_interpretation(guarded: DataFrame, statement_results: DataFrame) -> DataFrame:
    """One answer per question whose statement was admitted and run (no rows included)."""
    statements = guarded.select("statement_id").distinct()
    facts = statements.join(result_facts(statement_results), "statement_id", "left") \
        .withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)))
    answers = answer_text(facts)
    return guarded.select("question_id", "statement_id").join(answers, "statement_id").select(
        "question_id", "n_rows", "correlation_coefficient", "strength", "direction",
        "leader", "laggard", "imbalanced", "answer")


def answer_question(question_log: DataFrame, guarded: DataFrame, charts: DataFrame,
                    statement_results: DataFrame) -> DataFrame:
    """End to end per question: guard verdict, rows returned, the chart drawn, and the answer.

    A stored chart is drawn only when its spec parses and every column it names is in the
    result, as the renderer requires; results of a single row are shown as a table.
    """
    answers = answer_interpretation(guarded.where("is_query"), statement_results)
    columns = statement_results.where(F.col("row_json").isNotNull()).groupBy("statement_id") \
        .agg(F.map_keys(F.from_json(F.first("row_json"), "map<string,string>")).alias("cols"))
    named = F.array_compact(F.array("x_column", "y_column", "group_column"))
    chart_ok = F.col("drawn") & (F.col("n_rows") > 1) & \
        (F.size(F.array_except(named, F.coalesce(F.col("cols"), F.array()))) == 0)
    joined = question_log.select("question_id", "question") \
        .join(guarded.select("question_id", "clean_sql", "verdict", "statement_id"), "question_id") \
        .join(charts, "question_id").join(answers, "question_id", "left") \
        .join(columns, "statement_id", "left")
    return joined.select(
        "question_id", "question", "clean_sql", "verdict", "n_rows",
        F.when(F.coalesce(chart_ok, F.lit(False)),
               F.concat_ws(":", "chart_type", "x_column", "y_column", "group_column"))
        .otherwise(F.lit("none")).alias("chart"),
        F.coalesce(F.col("answer"), F.when(F.col("verdict") != "query",
                                           F.lit("The question was not answered: the generated "
                                                 "statement was refused or is missing."))).alias("answer"))
