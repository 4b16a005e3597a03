"""Delivered CSV files as text lines: station files and catchment sheets.

The input has a row per line: source_file, line_no and text. The lines of one
file come together once, to find its header and to number its data lines; a gauge
delivered in many files is spread over many tasks. Columns are found by name, so
their order and further columns never matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hyetos.settings import DAY_FIELDS, HOUR_FIELDS

# Texts that stand for a missing value.
MISSING = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")
SHEET_TEXTS = ("station_id", "region", "label")
SHEET_NUMBERS = ("area_km2", "cn", "tc_hr", "length_m", "slope")
SHEET_REQUIRED = ("station_id", "area_km2", "cn")

_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE = r"^\s*[+-]?\d+(\.0*)?\s*$"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line; a field in double quotes may hold commas and doubled quotes."""
    # With a comma in front, every field starts with one.
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))
    plain = F.transform(found, lambda f: F.substr(f, F.lit(2)))
    quoted = r'(?s)^".*"$'
    parsed = F.transform(
        plain, lambda f: F.when(F.regexp_like(f, F.lit(quoted)), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    # Most lines have no quotes, and every comma parts two fields.
    return F.when(F.contains(line, F.lit('"')), parsed).otherwise(F.split(line, ",", -1))


def named_values(names: Sequence[str]) -> list[Column]:
    """Text of the named columns, from ``fields`` and the header's ``names``; null where missing."""
    raw = {n: F.get("fields", F.array_position("names", F.lit(n)).cast("int") - 1) for n in names}
    return [F.when(~value.isin(*MISSING), value).alias(n) for n, value in raw.items()]


def number(text: Column | str) -> Column:
    """A text column as double, null unless all of it is a number."""
    return F.when(F.regexp_like(text, F.lit(_NUMBER)), F.trim(text).try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """A text column as int, null unless all of it is a whole number."""
    return F.when(F.regexp_like(text, F.lit(_WHOLE)), F.trim(text).try_cast("double").try_cast("int"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but blank ones, with its file's ``header`` and its number after it (0: the header itself)."""
    in_order = Window.partitionBy("source_file").orderBy("line_no")
    return lines.where(F.regexp_like("text", F.lit(r"\S"))).select(
        "source_file",
        (F.row_number().over(in_order) - 1).alias("line_no"),
        "text",
        F.first("text").over(in_order).alias("header"),
    )


def _of_stations(lines: DataFrame) -> DataFrame:
    """The lines of station files, with station_id from the file name."""
    named = lines.where(F.col("source_file").startswith("data/") & F.col("source_file").endswith(".csv"))
    return named.withColumn("station_id", F.regexp_extract("source_file", r"([^/]*)\.csv$", 1))


def station_files(lines: DataFrame) -> DataFrame:
    """source_file, station_id and header of every station file; the header is empty if all lines are blank."""
    written = F.when(F.regexp_like("text", F.lit(r"\S")), F.col("line_no"))
    files = _of_stations(lines).groupBy("source_file", "station_id").agg(F.min_by("text", written).alias("header"))
    return files.withColumn("header", F.coalesce("header", F.lit("")))


def station_rows(lines: DataFrame) -> DataFrame:
    """A row per data line of a station file, in the shape of the day table.

    Rain is kept as written. ``n_bad_values`` counts rain fields whose text is no number.
    """
    # Each header is parsed once, not for every line below it. Values stay in one array until
    # the end: the same short steps then serve all columns, which the JVM can compile.
    wanted = [*DAY_FIELDS, *HOUR_FIELDS, "remarks"]
    names = station_files(lines).select("source_file", "station_id", csv_fields(F.col("header")).alias("names"))
    places = F.transform(F.array(*[F.lit(c) for c in wanted]), lambda c: F.array_position("names", c).cast("int") - 1)
    numbered = data_lines(_of_stations(lines)).where("line_no > 0").select("source_file", "line_no", csv_fields(F.col("text")).alias("fields"))
    split = numbered.join(F.broadcast(names.select("source_file", "station_id", places.alias("places"))), "source_file")
    found = split.select("station_id", "source_file", "line_no", F.transform("places", lambda i: F.get("fields", i)).alias("found"))
    texts = found.select("station_id", "source_file", "line_no", F.transform("found", lambda t: F.when(~t.isin(*MISSING), t)).alias("texts"))
    rain = texts.select("*", F.slice("texts", len(DAY_FIELDS) + 1, len(HOUR_FIELDS)).alias("written"))
    read = rain.select("*", F.transform("written", number).alias("rain"))
    bad = F.filter(F.zip_with("written", "rain", lambda t, v: t.isNotNull() & v.isNull()), lambda b: b)
    return read.select(
        "station_id",
        "source_file",
        "line_no",
        *[whole_number(F.col("texts")[i]).alias(c) for i, c in enumerate(DAY_FIELDS)],
        *[F.col("rain")[i].alias(h) for i, h in enumerate(HOUR_FIELDS)],
        F.col("texts")[len(wanted) - 1].alias("remarks"),
        F.size(bad).alias("n_bad_values"),
    )


def _sheet_lines(lines: DataFrame) -> DataFrame:
    sheets = lines.where(F.col("source_file").startswith("catchments/") & F.col("source_file").endswith(".csv"))
    names = F.transform(csv_fields(F.col("header")), lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", "")))
    lacking = F.array_except(F.array(*[F.lit(c) for c in SHEET_REQUIRED]), F.col("names"))
    return data_lines(sheets).withColumn("names", names).withColumn("lacking", lacking)


def rejected_sheets(lines: DataFrame) -> DataFrame:
    """Catchment sheets that cannot be used, with the required columns they lack."""
    return _sheet_lines(lines).where((F.col("line_no") == 0) & (F.size("lacking") > 0)).select("source_file", F.col("lacking").alias("missing_columns"))


def sheet_rows(lines: DataFrame) -> DataFrame:
    """A row per data line of the usable catchment sheets, in the shape of the basin table.

    Header names count in any case and spacing. Text that is no number is null in a number column.
    """
    usable = _sheet_lines(lines).where((F.col("line_no") > 0) & (F.size("lacking") == 0))
    split = usable.select("source_file", "line_no", csv_fields(F.col("text")).alias("fields"), "names")
    texts = split.select("source_file", "line_no", *named_values([*SHEET_TEXTS, *SHEET_NUMBERS]))
    return texts.select("source_file", "line_no", *SHEET_TEXTS, *[number(c).alias(c) for c in SHEET_NUMBERS])
