"""Written answers follow the rules: comparison, coefficient strength and imbalance caveat.

The result rows below are made up for the test."""

from __future__ import annotations

from panelspark.plans import answers


def _results(spark, rows):
    return spark.createDataFrame(rows, "statement_id string, row_json string, error string")


def test_comparison_and_imbalance(spark):
    res = _results(spark, [
        ("s1", '{"profile":"gas","avg_value":10.0,"num_states":9}', None),
        ("s1", '{"profile":"wind","avg_value":14.5,"num_states":2}', None),
    ])
    row = answers.answer_text(answers.result_facts(res)).first()
    assert row["leader"] == "wind" and row["laggard"] == "gas"
    assert row["imbalanced"]
    assert row["answer"] == ("wind has the highest avg_value (14.50) and gas the lowest (10.00). "
                             "Group sizes are unbalanced (9 against 2), so the comparison is "
                             "less reliable.")


def test_coefficient_sentence_is_separate(spark):
    res = _results(spark, [("s2", '{"correlation_coefficient":-0.75,"n_pairs":40}', None)])
    row = answers.answer_text(answers.result_facts(res)).first()
    assert row["strength"] == "strong" and row["direction"] == "negative"
    assert row["answer"].startswith("The correlation coefficient is -0.75, a strong negative")


def test_errors_and_empty(spark):
    res = _results(spark, [("s3", None, "AnalysisException: no column")])
    row = answers.answer_text(answers.result_facts(res)).first()
    assert row["answer"] == "The query could not be run."


def test_coefficients_of_groups_are_named(spark):
    res = _results(spark, [("s4", '{"state":"TX","r_correlation":0.9,"n_pairs":40}', None),
                           ("s4", '{"state":"OH","r_correlation":-0.8,"n_pairs":40}', None)])
    row = answers.answer_text(answers.result_facts(res)).first()
    assert row["correlation_coefficient"] is None
    assert row["answer"] == ("The correlation coefficients of the groups go from -0.80 for OH "
                             "(strong negative) to 0.90 for TX (strong positive).")


def test_months_are_named_with_their_year(spark):
    res = _results(spark, [("s5", '{"year":2023,"month":1,"avg_price":10.0}', None),
                           ("s5", '{"year":2024,"month":1,"avg_price":12.0}', None)])
    row = answers.answer_text(answers.result_facts(res)).first()
    assert row["answer"] == ("The highest avg_price is 12.00 (month 2024-01) and the lowest 10.00 "
                             "(month 2023-01).")


def test_result_rows_are_unfolded_for_the_profile_only(spark):
    facts = answers.result_facts(_results(spark, [("s6", '{"state":"TX","avg_price":10.0}', None)]))
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") <= 2  # the keys' roles and whether one is a coefficient
