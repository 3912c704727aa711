"""Jobs over person records: ``id,name,age`` text lines and JSON objects.

* ``people_text_age_filter`` keeps every column as text and filters on the age
  read as a decimal number.
* ``typed_people_age_filter`` types id and age and filters on an int bound.
* ``person_field_maps`` renders typed rows as ``map<string,string>``.
* ``json_people_to_parquet`` parses JSON with a fixed schema, appends it to a
  Parquet folder and queries that folder by path.

Malformed lines never vanish: they are written to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import decimal_value, fields, strict_int, strip_spaces
from quarry.session import fresh_path, job_path
from quarry.sources.sinks import append_parquet, write_table, write_text
from quarry.sources.tables import read_lines


def person_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line, n_fields, id, name, age`` as text: cut at every comma, id and age
    stripped of outer spaces, the name kept exactly."""
    f = fields(F.col(line_col), ",")
    return lines.select(
        F.col(line_col).alias("line"),
        F.size(f).alias("n_fields"),
        strip_spaces(F.get(f, 0)).alias("id"),
        F.get(f, 1).alias("name"),
        strip_spaces(F.get(f, 2)).alias("age"),
    )


def parse_string_records(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): all-string ``(id, name, age)`` rows, and the lines
    with fewer than three fields."""
    p = person_fields(lines, line_col)
    ok = F.col("n_fields") >= 3
    return p.where(ok).select("id", "name", "age"), p.where(~ok).select("line")


def filter_numeric_string(df: DataFrame, col: str, bound: float = 7) -> DataFrame:
    """Rows whose text ``col``, read as a decimal number, is at least ``bound``."""
    return df.where(decimal_value(col) >= F.lit(bound))


def format_person(id_col: Column, name_col: Column, age_col: Column) -> Column:
    """Text rendering ``id:..., name:..., age:...`` of a person row."""
    return F.format_string("id:%s, name:%s, age:%s", id_col, name_col, age_col)


def people_text_age_filter(spark: SparkSession, data_dir: str, bound: float = 7, out_dir: str | None = None) -> DataFrame:
    """String columns of people whose age is at least ``bound``; short lines are
    quarantined and the kept rows are also written as text lines."""
    out_dir = out_dir or job_path(spark, data_dir, "people_text")
    records, bad = parse_string_records(read_lines(spark, data_dir, "person_lines"))
    write_table(bad, f"{out_dir}/quarantine")
    kept = filter_numeric_string(records, "age", bound)
    write_text(format_person(F.col("id"), F.col("name"), F.col("age")), kept, f"{out_dir}/rendered")
    return kept


def parse_typed_records(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, quarantine): ``(id bigint, name, age int)`` rows, and the lines
    that are short or whose id or age is not an integer."""
    p = person_fields(lines, line_col).select(
        "line",
        "n_fields",
        strict_int("id", "bigint").alias("id"),
        "name",
        strict_int("age", "int").alias("age"),
    )
    ok = (F.col("n_fields") >= 3) & F.col("id").isNotNull() & F.col("age").isNotNull()
    return p.where(ok).select("id", "name", "age"), p.where(~ok).select("line")


def filter_threshold(df: DataFrame, col: str, bound, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` is at least ``bound`` (``inclusive``) or above it."""
    c = F.col(col)
    return df.where(c >= F.lit(bound) if inclusive else c > F.lit(bound))


def typed_people(spark: SparkSession, data_dir: str, bound: int = 7, inclusive: bool = False) -> DataFrame:
    """Typed people whose age passes the bound."""
    records, _ = parse_typed_records(read_lines(spark, data_dir, "person_lines"))
    return filter_threshold(records, "age", bound, inclusive)


def typed_people_age_filter(
    spark: SparkSession, data_dir: str, bound: int = 7, inclusive: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Typed ``(id, name, age)`` rows with age above ``bound`` (or at least, when
    ``inclusive``); malformed lines are quarantined."""
    out_dir = out_dir or job_path(spark, data_dir, "people_typed")
    _, bad = parse_typed_records(read_lines(spark, data_dir, "person_lines"))
    write_table(bad, f"{out_dir}/quarantine")
    return typed_people(spark, data_dir, bound, inclusive)


def row_to_map(cols: list[str]) -> Column:
    """``map<string,string>`` from column name to the value as text."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*pairs)


def person_field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, fields)``: each typed person as a map from field name to text value."""
    people = typed_people(spark, data_dir)
    return people.select("id", row_to_map(["id", "name", "age"]).alias("fields"))


# ----------------------------------------------------------------- JSON --

def parse_json_people(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) for one JSON object per line, schema ``name string, age bigint``.

    Parsed as a variant, so the JSON type of each field is known: ``name`` is
    kept only when it is a JSON string, ``age`` only when it is a number with an
    integral value (``12.0`` gives 12; ``"12"`` and ``12.5`` give null).  Lines
    that are not one complete JSON object go to the quarantine.
    """
    # The parser stops after the first value.  Only a single complete value also parses both as the
    # one element of an array and as the value of a field.
    line = F.col(line_col)
    single = (
        F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    )
    parsed = lines.select(line.alias("line"), F.when(single, F.try_parse_json(line)).alias("v"))
    name_t = F.schema_of_variant(F.variant_get("v", "$.name", "variant"))
    age_v = F.variant_get("v", "$.age", "variant")
    age_t = F.schema_of_variant(age_v)
    numeric = age_t.rlike(r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z")
    as_long = F.try_variant_get("v", "$.age", "bigint")
    whole = F.when(
        age_t.startswith("DECIMAL"), F.try_variant_get("v", "$.age", "string").rlike(r"\A-?[0-9]+(\.0*)?\z")
    ).otherwise(F.try_variant_get("v", "$.age", "double") == as_long.cast("double"))
    integral = numeric & as_long.isNotNull() & whole
    rows = parsed.select(
        "line",
        F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)).alias("ok"),
        F.when(name_t == "STRING", F.try_variant_get("v", "$.name", "string")).alias("name"),
        F.when(integral, as_long).alias("age"),
    )
    return rows.where("ok").select("name", "age"), rows.where(~F.col("ok")).select("line")


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """JSON objects that repeat a key are kept while this lasts, with the key's last value."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def sql_on_parquet_path(spark: SparkSession, path: str) -> DataFrame:
    """Query a Parquet folder by path, without registering a table."""
    return spark.sql(f"SELECT * FROM parquet.`{path}`")


def json_people_to_parquet(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Parse JSON people, append ``(name, age)`` to a Parquet folder (a new empty
    one unless ``folder`` is given) and return the folder's rows queried by path.

    Of a repeated key the last value counts."""
    folder = folder or fresh_path(spark, "people_json", "appended")
    with repeated_keys(spark):
        records, bad = parse_json_people(read_lines(spark, data_dir, "person_json"))
        write_table(bad, f"{folder}-quarantine")
        append_parquet(records, ["name", "age"], folder)
    return sql_on_parquet_path(spark, folder)


_FIELDS_SQL = """
WITH f AS (SELECT line, string_split(line, ',') AS f FROM person_lines),
p AS (
  SELECT line, len(f) AS n_fields,
         regexp_replace(regexp_replace(f[1], '^ +', ''), ' +$', '') AS id,
         f[2] AS name,
         regexp_replace(regexp_replace(f[3], '^ +', ''), ' +$', '') AS age
  FROM f)
"""

PEOPLE_TEXT_AGE_FILTER_SQL = _FIELDS_SQL + r"""
SELECT id, name, age FROM p
WHERE n_fields >= 3 AND regexp_matches(age, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(age AS DOUBLE) >= 7
"""

_TYPED_SQL = _FIELDS_SQL + """
, t AS (
  SELECT CASE WHEN regexp_matches(id, '^[+-]?[0-9]+$') THEN TRY_CAST(id AS BIGINT) END AS id, name,
         CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN TRY_CAST(age AS INTEGER) END AS age, n_fields
  FROM p)
"""

TYPED_PEOPLE_AGE_FILTER_SQL = _TYPED_SQL + (
    "SELECT id, name, age FROM t WHERE n_fields >= 3 AND id IS NOT NULL AND age IS NOT NULL AND age > 7"
)

PERSON_FIELD_MAPS_SQL = _TYPED_SQL + """
SELECT id, MAP {'id': CAST(id AS VARCHAR), 'name': name, 'age': CAST(age AS VARCHAR)} AS fields
FROM t WHERE n_fields >= 3 AND id IS NOT NULL AND age IS NOT NULL AND age > 7
"""

JSON_PEOPLE_TO_PARQUET_SQL = """
SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND TRY_CAST(json_extract_string(line, '$.age') AS DOUBLE) = floor(TRY_CAST(json_extract_string(line, '$.age') AS DOUBLE))
            THEN CAST(TRY_CAST(json_extract_string(line, '$.age') AS DOUBLE) AS BIGINT) END AS age
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""
