"""Data-quality checks: NULL keys, repeated keys, orphan references and over-long text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.sql import VALID_GIFTS
from almoner.tables import BY_NAME, REFERENCES, RAW_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_key_findings(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Rows whose key (by default the first column) is NULL, with error 'Missing primary key in <table>'."""
    key = key or df.columns[0]
    return df.filter(F.col(key).isNull()).withColumn("error", F.lit(f"Missing primary key in {table_name}"))


def missing_key_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, error, finding_count of rows whose first column is NULL."""
    return _union([df.select(F.lit(name).alias("table_name"), F.lit(f"Missing primary key in {name}").alias("error"),
                             F.count_if(F.col(df.columns[0]).isNull()).alias("finding_count"))
                   for name, df in tables.items()])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or appear on two or more rows, per table, with their occurrences."""
    per = [df.groupBy(F.col(BY_NAME[name].key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
           .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
           for name, df in tables.items()]
    return _union(per).filter(F.col("key_value").isNull() | (F.col("occurrences") >= 2))


def _pk_sql() -> str:
    parts = [f"SELECT '{t.name}' AS table_name, {t.key} AS key_value, count(*)::BIGINT AS occurrences "
             f"FROM {t.name} GROUP BY {t.key} HAVING {t.key} IS NULL OR count(*) >= 2" for t in RAW_TABLES]
    return "\nUNION ALL\n".join(parts)


PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()


def foreign_key_violations(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Non-NULL references without a parent row: one row per (child table, column, value).

    Children are counted per value first, so the anti-join probes distinct values only.
    """
    found = []
    for child, column, parent, parent_key in references:
        counts = (tables[child].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("occurrences")))
        parents = tables[parent].select(F.col(parent_key).alias("key_value")).filter(F.col("key_value").isNotNull())
        found.append(counts.join(parents, "key_value", "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(column).alias("child_column"),
                             "key_value", "occurrences"))
    return _union(found).withColumnRenamed("table_name", "child_table")


def _fk_sql() -> str:
    parts = [f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS key_value, count(*)::BIGINT AS occurrences "
             f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
             f"GROUP BY {col}" for c, col, p, pk in REFERENCES]
    return "\nUNION ALL\n".join(parts)


FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()

# Tables whose text widths are checked against the warehouse columns.
LENGTH_CHECKED = ("donations", "projects", "campaigns", "volunteers", "beneficiaries", "transactions", "crm_data")


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per checked (table, column): values longer than the warehouse width, and the longest length.

    One aggregate pass per table covers all of its columns; ``stack`` turns it into rows.
    """
    out = []
    for name in LENGTH_CHECKED:
        widths = BY_NAME[name].widths
        aggs = []
        for column, width in widths.items():
            n = F.length(column)
            aggs += [F.count_if(n > width).alias(f"o_{column}"), F.max(n).alias(f"m_{column}")]
        wide = tables[name].agg(*aggs)
        stack = ", ".join(f"'{c}', o_{c}, m_{c}" for c in widths)
        out.append(wide.selectExpr(f"'{name}' AS table_name",
                                   f"stack({len(widths)}, {stack}) AS (column_name, over_limit, max_length)"))
    return _union(out).select("table_name", "column_name", F.col("over_limit").cast("bigint"),
                              F.col("max_length").cast("int"))


def _length_sql() -> str:
    parts = [f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {w})::BIGINT "
             f"AS over_limit, CAST(max(length({c})) AS INT) AS max_length FROM {n}"
             for n in LENGTH_CHECKED for c, w in BY_NAME[n].widths.items()]
    return "\nUNION ALL\n".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()


def _silver_sql() -> str:
    from almoner.functions.sql import SHIFT_TIMES
    parts = []
    for t in RAW_TABLES:
        src = {"donations": "valid_gifts", "volunteer_shifts": "worked_shifts"}.get(t.name, t.name)
        parts.append(f"SELECT '{t.name}' AS table_name, 'Missing primary key in {t.name}' AS error, "
                     f"count(*) FILTER (WHERE {t.key} IS NULL)::BIGINT AS finding_count FROM {src}")
    return f"WITH {VALID_GIFTS}, {SHIFT_TIMES}\n" + "\nUNION ALL\n".join(parts)


VALIDATE_SILVER_SQL = _silver_sql()
