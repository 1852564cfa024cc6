"""SQL scripts whose statements span lines and carry comments: one row for each statement, for the dump loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows
from ledgerline.operators.stock import running_total
from ledgerline.sources.dumps import trimmed
from ledgerline.sources.tables import write_and_read

#: First words that always begin a statement, whatever was open before them.
_FIRST_WORDS = r"(?i)^[\s ]*(?:insert\s+into\b|commit\s*;)"
_COMMIT = r"(?i)^commit\s*;$"
# Possessive repeats: a long text is matched without a stack frame for each character.
_OPEN_OR_CLOSED_QUOTE = r"'[^']*+(?:'|\z)"
_COMMENT = r"--[^\n]*+"
#: Everything up to a semicolon that stands outside quotes and comments, or up to the end.
_STATEMENT = rf"(?:[^;'\-]++|{_OPEN_OR_CLOSED_QUOTE}|{_COMMENT}|-)*+(?:;|\z)"


def split_statements(lines: DataFrame, work_dir: str) -> DataFrame:
    """(script, line_number, line) with one row for each statement of (script, line_number, line) text lines.

    ``line`` becomes the statement without its comments, with line breaks inside quotes kept, and ``line_number`` its place
    among the script's statements from 1; ``commit`` statements and blank ones are left out. A statement that a new ``insert
    into`` or ``commit`` line or the script's end cuts off lacks its semicolon.

    Whether a quote is open at a line depends on the lines before it, which another file split may hold. Since certain
    first words close every quote, the lines from one such line to the next are read together: their place is a running
    count over the script, made from the counts of ranges of lines. Tasks hold one such group, not a script.
    """
    begins = F.col("line").rlike(_FIRST_WORDS).cast("int")
    counted = running_total(lines.withColumn("begins", begins), "script", "line_number", "begins", 512)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda l: l["line"]), "\n")
    groups = counted.groupBy("script", F.col("run_sum").alias("group")).agg(text.alias("text"))
    parts = groups.select("script", "group", F.posexplode(F.regexp_extract_all("text", F.lit(_STATEMENT), F.lit(0))).alias("part", "line"))
    bare = trimmed(F.regexp_replace("line", rf"({_OPEN_OR_CLOSED_QUOTE})|{_COMMENT}", "$1"))
    statements = parts.withColumn("line", bare).filter((F.col("line") != "") & ~F.col("line").rlike(_COMMIT))
    numbered = number_rows(statements, [F.col("script"), F.col("group"), F.col("part")], f"{work_dir}/statements")
    numbered = write_and_read(numbered, f"{work_dir}/numbered_statements")
    first = numbered.groupBy("script").agg(F.min("number").alias("first"))
    return numbered.join(first, "script").select("script", (F.col("number") - F.col("first") + 1).alias("line_number"), "line")
