"""English questions to SQL by a fixed list of templates, without a language model.

A template is a question with slots and SQL with the same slots. Templates and the words for measures
are data, so both lists can grow without a change here.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = ("measure", "measure2", "state", "year")
_SPACE = r"\s+"


def _accents() -> tuple[str, str]:
    """Letters with accents and, in the same order, without; then the accents themselves."""
    plain = {}
    for code in range(0xC0, 0x2000):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and all(unicodedata.combining(c) for c in parts[1:]):
            plain[chr(code)] = parts[0]
    return "".join(plain) + "".join(map(chr, range(0x300, 0x370))), "".join(plain.values())


def comparable(text: Column) -> Column:
    """Text without case, accents, outer white space and repeated white space."""
    return F.trim(F.regexp_replace(F.lower(F.translate(text, *_accents())), _SPACE, " "))


def _quoted(text: Column) -> Column:
    """A pattern that matches exactly this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _with_slots(pattern: Column, terms: Column) -> Column:
    """The regular expression of a question pattern; a slot named twice must be filled alike."""
    fills = {"measure": terms, "measure2": terms, "state": F.lit("[a-z0-9]+"), "year": F.lit("[0-9]{4}")}
    out = _quoted(pattern)
    for slot, fill in fills.items():
        first = "\0" + slot + "\0"  # stands for the slot's first occurrence
        out = F.regexp_replace(out, r"^(.*?)\{" + slot + r"\}", "$1" + first)
        out = F.replace(out, F.lit("{" + slot + "}"), F.lit(rf"\E\k<{slot}>\Q"))
        out = F.replace(out, F.lit(first), F.concat(F.lit(rf"\E(?<{slot}>"), fill, F.lit(r")\Q")))
    return F.concat(F.lit("^"), out, F.lit(r"(?=\s|$)"))


def _group(pattern: Column, slot: str) -> Column:
    """The number of a slot's group: slots are numbered as they first occur."""
    at = F.instr(pattern, "{" + slot + "}")
    return sum(((F.instr(pattern, "{" + s + "}") > 0) & (F.instr(pattern, "{" + s + "}") < at)).cast("int") for s in SLOTS if s != slot) + 1


def nl_to_sql_templates(question_log: DataFrame, templates: DataFrame, terms: DataFrame) -> DataFrame:
    """SQL for each question that begins with a template's pattern, every slot filled; else NULL.

    ``{measure}`` and ``{measure2}`` take a word for a measure, ``{state}`` letters and digits, ``{year}``
    four digits. The matching template of smallest id counts, and of equal words for a measure the one
    of smallest id. Where two words fit one slot, the longer is taken.

    Questions meet templates by what these say before their first slot, so each question is tried
    against the few templates it begins like, not against all.
    """
    words = terms.select(comparable(F.col("term")).alias("word"), "term_id", "column_name").where("word <> ''") \
        .groupBy("word").agg(F.min_by("column_name", "term_id").alias("column_name"))
    # One row for each distinct word of the vocabulary, folded into one value.
    columns = words.agg(F.map_from_entries(F.collect_list(F.struct("word", "column_name")))).scalar()
    longest_first = F.transform(F.sort_array(F.collect_list(F.struct(F.length("word"), "word")), False), lambda w: _quoted(w["word"]))
    any_word = words.agg(F.when(F.count("word") > 0, F.array_join(longest_first, "|")).otherwise("(?!)")).scalar()
    known = templates.select(comparable(F.col("pattern")).alias("pattern"), "template_id", "sql_template") \
        .groupBy("pattern").agg(F.min(F.struct("template_id", "sql_template")).alias("t"))
    known = known.select("t.*", "pattern", F.regexp_extract("pattern", r"^(.*?)(\{(measure2?|state|year)\}|$)", 1).alias("head"),
                         _with_slots(F.col("pattern"), any_word).alias("regex"))
    lengths = known.agg(F.collect_set(F.length("head"))).scalar()
    asked = question_log.select("question_id", comparable(F.col("question")).alias("asked")) \
        .withColumn("size", F.explode_outer(lengths)).withColumn("head", F.left("asked", F.col("size")))
    tried = asked.join(known, "head", "left")
    fits = F.call_function("regexp_like", F.col("asked"), F.col("regex"))

    sql = F.col("sql_template")
    for slot in SLOTS:
        mark = F.lit("{" + slot + "}")
        text = F.when(F.contains("pattern", mark), F.call_function("regexp_extract", F.col("asked"), F.col("regex"), _group(F.col("pattern"), slot)))
        value = F.element_at(columns, text) if slot.startswith("measure") else F.upper(text)
        sql = F.replace(sql, mark, F.coalesce(value, mark))
    best = tried.groupBy("question_id").agg(F.min(F.when(fits, F.struct("template_id", sql.alias("generated_sql")))).alias("best"))
    return best.select("question_id", "best.template_id", "best.generated_sql")
