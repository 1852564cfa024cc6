"""Distributed loading of SQL insert dumps (one ``insert into T (cols) values (...);`` per line).

A dump is loaded as a Spark job instead of one statement and one commit per row. Every step is a built-in
expression evaluated inside whole-stage code generation:

1. ``parse_statements`` trims each line, skips blank and ``commit;`` lines, and splits a statement into table,
   column list and value tokens with Java regular expressions (no splitting on commas: values hold commas,
   parentheses, doubled apostrophes and tabs).
2. ``convert_table`` turns the tokens of one table into typed columns: ``null`` in any case is NULL, quoted digits
   are numbers, ``''`` is one apostrophe, ``to_date(text, 'dd-mm-yyyy')`` must be a real date, numbers round half
   away from zero to the column's scale, and text length and digit limits are the declared ones.
3. A statement repeating the key of an earlier accepted statement (ordered by script, line_number) is rejected;
   this is a window per table key, the only shuffle of the load.

Every non-skipped line gets exactly one verdict: ``accepted``, or ``rejected`` with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schema as S
from ledgerline.sources.tables import write_and_read

# Declared column limits: ("text", max characters), ("int", max digits), ("id", None), ("price", None), ("date", None).
COLUMN_LIMITS = {
    "provinces": [("province_id", "text", 2), ("province_name", "text", 30)],
    "towns": [("town_id", "text", 5), ("town_name", "text", 40), ("province_id", "text", 2)],
    "customers": [
        ("customer_id", "id", None),
        ("customer_name", "text", 50),
        ("address", "text", 50),
        ("postal_code", "text", 5),
        ("town_id", "text", 5),
    ],
    "articles": [
        ("article_id", "text", 8),
        ("description", "text", 40),
        ("price", "price", None),
        ("stock", "int", 6),
        ("min_stock", "int", 6),
    ],
    "invoices": [
        ("invoice_id", "id", None),
        ("invoice_date", "date", None),
        ("customer_id", "id", None),
        ("vat_pct", "int", 2),
        ("invoice_discount_pct", "int", 2),
    ],
    "invoice_lines": [
        ("invoice_id", "id", None),
        ("line_no", "int", 2),
        ("quantity", "int", 5),
        ("article_id", "text", 8),
        ("unit_price", "price", None),
        ("line_discount_pct", "int", 2),
    ],
}

# Prices are number(6,1): at most 99999.9 after rounding.
PRICE_LIMIT = 100000

_WS = r"[\s ]"
STATEMENT = (
    r"(?is)^insert\s+into\s+([A-Za-z_][A-Za-z0-9_]*)\s*\(([^()]*)\)\s*values\s*\((.*)\)\s*;$"
)
_TO_DATE = r"to_date\s*\(\s*'[^']*+'\s*,\s*'[^']*+'\s*\)"
# Possessive repeats: a long text is matched without a stack frame for each character.
_QUOTED = r"'[^']*+(?:''[^']*+)*+'"
_NUMBER = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)"
_ANY_TOKEN = rf"(?:{_TO_DATE}|{_QUOTED}|null|{_NUMBER})"
TOKEN = rf"(?i){_ANY_TOKEN}"
VALUE_LIST = rf"(?is)^\s*{_ANY_TOKEN}(?:\s*,\s*{_ANY_TOKEN})*+\s*$"
_NUMERIC_TEXT = r"^\s*[-+]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"


def trimmed(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def parse_statements(lines: DataFrame) -> DataFrame:
    """One row per non-skipped line: script, line_number, table_name, columns, tokens and a parse error."""
    text = trimmed("line")
    skipped = (text == "") | (F.lower(text) == "commit;")
    body = lines.select("script", "line_number", text.alias("stmt")).filter(~skipped)
    matched = F.col("stmt").rlike(STATEMENT)
    table = F.when(matched, F.lower(F.regexp_extract("stmt", STATEMENT, 1)))
    column_list = F.regexp_extract("stmt", STATEMENT, 2)
    values = F.regexp_extract("stmt", STATEMENT, 3)
    columns = F.transform(F.split(column_list, ","), lambda c: F.lower(trimmed(c)))
    tokens = F.regexp_extract_all(values, F.lit(TOKEN), 0)
    parsed = body.select(
        "script", "line_number", table.alias("table_name"), columns.alias("columns"),
        F.when(values.rlike(VALUE_LIST), tokens).alias("tokens"),
    )
    known_tables = list(COLUMN_LIMITS)
    error = (
        F.when(F.col("table_name").isNull(), F.lit("not a complete insert statement"))
        .when(~F.col("table_name").isin(known_tables), F.lit("unknown table"))
        .when(F.col("tokens").isNull(), F.lit("malformed value list"))
        .when(F.size("columns") != F.size("tokens"), F.lit("value count does not match column count"))
        .when(F.size(F.array_distinct("columns")) != F.size("columns"), F.lit("repeated column"))
    )
    return parsed.withColumn("parse_error", error)


def _unquote(tok: Column) -> Column:
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    return F.regexp_replace(inner, "''", "'")


def token_parts(name: str, kind: str) -> dict[str, Column]:
    """Intermediate columns read from the token column ``_tok_<name>``: NULL flag, date-call flag, unquoted
    text, and the rounded number or the parsed date for numeric and date columns."""
    tok = F.col(f"_tok_{name}")
    is_quoted = tok.startswith("'")
    is_date_call = F.lower(tok).startswith("to_date")
    parts = {
        f"_null_{name}": tok.isNull() | (F.lower(tok) == "null"),
        f"_call_{name}": F.coalesce(is_date_call, F.lit(False)),
        f"_text_{name}": F.when(is_quoted, _unquote(tok)).otherwise(tok),
    }
    if kind == "date":
        args = F.regexp_extract_all(tok, F.lit(_QUOTED), 0)
        date_text = trimmed(_unquote(F.try_element_at(args, F.lit(1))))
        fmt = F.lower(trimmed(_unquote(F.try_element_at(args, F.lit(2)))))
        parts[f"_date_{name}"] = F.when(
            is_date_call & (fmt == "dd-mm-yyyy") & date_text.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"),
            F.try_to_date(date_text, "d-M-yyyy"),
        )
    elif kind != "text":
        text = F.when(is_quoted, _unquote(tok)).otherwise(tok)
        numeric = F.when(~is_date_call & text.rlike(_NUMERIC_TEXT), trimmed(text))
        # The text is cut after two decimals, which decide how it rounds; a cast of all of them would round twice.
        exact = F.regexp_extract(numeric, r"^[-+]?\d*(?:\.\d{0,2})?", 0).try_cast("decimal(38,2)")
        parts[f"_num_{name}"] = F.round(exact, 1 if kind == "price" else 0)
        parts[f"_numeric_{name}"] = numeric.isNotNull()
    return parts


def convert_value(name: str, kind: str, limit) -> tuple[Column, Column]:
    """(typed value, error text or NULL) for column ``name`` of ``kind``, from its ``token_parts``."""
    is_null, is_date_call, text = F.col(f"_null_{name}"), F.col(f"_call_{name}"), F.col(f"_text_{name}")
    if kind == "text":
        value = F.when(~is_null & ~is_date_call, text)
        error = (
            F.when(is_null, F.lit(None))
            .when(is_date_call, F.lit("date given for text"))
            .when(F.length(text) > limit, F.lit(f"longer than {limit} characters"))
        )
        return value.cast("string"), error
    if kind == "date":
        parsed = F.col(f"_date_{name}")
        error = (
            F.when(is_null, F.lit(None))
            .when(~is_date_call, F.lit("date without to_date"))
            .when(parsed.isNull(), F.lit("invalid date"))
        )
        return parsed, error
    number = F.col(f"_num_{name}")
    if kind == "price":
        too_big = F.abs(number) >= PRICE_LIMIT
        value = number.try_cast("decimal(6,1)")
    elif kind == "int":
        too_big = F.abs(number) >= 10 ** limit
        value = number.try_cast("int")
    else:
        too_big = number.try_cast("bigint").isNull()
        value = number.try_cast("bigint")
    error = (
        F.when(is_null, F.lit(None))
        .when(~F.col(f"_numeric_{name}"), F.lit("not a number"))
        .when(number.isNull() | too_big, F.lit("number too large for its column"))
    )
    return F.when(~is_null & ~too_big, value), error


def convert_table(parsed: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table with a ``reason`` (NULL when every value converts).

    The conversion runs as three projections (tokens, token parts, values) rather than one, so that each
    intermediate value is computed once and each generated method stays small enough for the JIT compiler.
    """
    rows = parsed.filter((F.col("table_name") == table) & F.col("parse_error").isNull())
    pairs = F.map_from_arrays(F.col("columns"), F.col("tokens"))
    schema = S.SCHEMAS[table]
    limits = COLUMN_LIMITS[table]
    declared = [name for name, _, _ in limits]
    unknown_column = F.size(F.array_except(F.col("columns"), F.array(*[F.lit(c) for c in declared]))) > 0
    tokens = rows.select(
        "script", "line_number", "table_name", unknown_column.alias("_unknown_column"),
        *[F.when(F.array_contains("columns", name), F.element_at(pairs, F.lit(name))).alias(f"_tok_{name}")
          for name in declared],
    )
    parts = {}
    for name, kind, _ in limits:
        parts.update(token_parts(name, kind))
    staged = tokens.withColumns(parts)
    values, errors = [], [F.when(F.col("_unknown_column"), F.lit("unknown column"))]
    for name, kind, limit in limits:
        value, error = convert_value(name, kind, limit)
        values.append(value.cast(schema[name].dataType).alias(name))
        errors.append(F.when(error.isNotNull(), F.concat(F.lit(f"{name}: "), error)))
    reason = F.try_element_at(F.array_compact(F.array(*errors)), F.lit(1))
    return staged.select("script", "line_number", "table_name", reason.alias("reason"), *values)


def reject_repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """Reject a statement whose key repeats that of an earlier accepted statement (by script, line_number).

    Only rows that can clash are ranked together; rejected ones and those without a key are spread by their position.
    """
    keys = list(S.PRIMARY_KEYS[table])
    ranked = F.col("reason").isNull()
    for k in keys:
        ranked = ranked & F.col(k).isNotNull()
    apart = F.when(~ranked, F.struct("script", "line_number"))
    first = F.row_number().over(Window.partitionBy(*keys, apart).orderBy("script", "line_number")) == 1
    return rows.withColumn(
        "reason", F.when(ranked & ~first, F.lit("key already loaded")).otherwise(F.col("reason")))


def load_dumps(lines: DataFrame, work_dir: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(verdicts, accepted rows per table). Verdicts: script, line_number, table_name, status, reason.

    With ``work_dir`` the parsed statements, and then each table's converted rows, are written there once and
    read back, so neither the parse nor a conversion runs twice (verdicts and accepted rows share them).
    """
    # Dumps may come in a few large splits; parsing is CPU work, so lines are dealt to all tasks first.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = parse_statements(lines.repartition(tasks, "script", "line_number"))
    if work_dir is not None:
        parsed = write_and_read(parsed, f"{work_dir}/parsed")
    verdict_parts = [
        parsed.filter(F.col("parse_error").isNotNull()).select(
            "script", "line_number", "table_name", F.col("parse_error").alias("reason")
        )
    ]
    accepted = {}
    for table in S.MODEL_TABLES:
        rows = reject_repeated_keys(convert_table(parsed, table), table)
        if work_dir is not None:
            rows = write_and_read(rows, f"{work_dir}/converted/{table}")
        verdict_parts.append(rows.select("script", "line_number", "table_name", "reason"))
        accepted[table] = rows.filter(F.col("reason").isNull()).select(*S.SCHEMAS[table].fieldNames())
    verdicts = verdict_parts[0]
    for part in verdict_parts[1:]:
        verdicts = verdicts.unionByName(part)
    verdicts = verdicts.select(
        "script", "line_number", "table_name",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )
    return verdicts, accepted


def loaded_keys(spark: SparkSession, work_dir: str) -> DataFrame:
    """(script, line_number, key_text) of every statement that ``load_dumps`` accepted with this ``work_dir``."""
    keys = None
    for table in S.MODEL_TABLES:
        rows = spark.read.parquet(f"{work_dir}/converted/{table}").filter(F.col("reason").isNull())
        one = rows.select("script", "line_number", F.concat_ws("|", *(F.col(k).cast("string") for k in S.PRIMARY_KEYS[table])).alias("key_text"))
        keys = one if keys is None else keys.unionByName(one)
    return keys


def loaded_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """(script, line_number, row_values) of every statement that ``load_dumps`` accepted with this ``work_dir``: the typed
    row as text, in the order of the declared columns."""
    rows = None
    for table in S.MODEL_TABLES:
        loaded = spark.read.parquet(f"{work_dir}/converted/{table}").filter(F.col("reason").isNull())
        one = loaded.select("script", "line_number", F.array(*(F.col(c).cast("string") for c in S.SCHEMAS[table].fieldNames())).alias("row_values"))
        rows = one if rows is None else rows.unionByName(one)
    return rows
