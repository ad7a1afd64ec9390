"""Publisher files described by a manifest, loaded as events.

Each manifest row describes one publisher file: its delimiter, whether line 1
is a header, which columns hold the id, date, description and coordinates, the
date pattern, the city, the event type and an inclusive date window. Files
arrive as lines ``(file_name, line_no, line)``.

The whole load is one distributed plan: lines are joined to their manifest
row, split with the row's own delimiter by a regular expression (quoted
fields with doubled-quote escapes), and the five named columns are located
through the file's header line. Nothing about any file is collected to the
driver, so thousands of differently shaped files cost one job, not one job
per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import float32_double, hour_of_day, shaped_date

ENTRY_COLUMNS = [
    "file_name", "city_name", "info_type", "header", "delimiter", "id_column_name",
    "occur_date_column_name", "description_column_name", "latitude_column_name",
    "longitude_column_name", "from_date", "to_date", "date_format",
]
PICKED = {
    "_id": "id_column_name",
    "_date": "occur_date_column_name",
    "_description": "description_column_name",
    "_latitude": "latitude_column_name",
    "_longitude": "longitude_column_name",
}
RAW_FIELDS = list(PICKED)
MANIFEST_EVENT_COLUMNS = ["file_name", "id", "occur_date", "description", "city", "type", "latitude", "longitude"]
ISO_DATE = "yyyy-MM-dd"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_record(line: Column, delimiter: Column) -> Column:
    """Fields of one delimited record.

    A field is either ``"..."`` with ``""`` standing for one quote, ending at a
    delimiter or the end of the line, or any text up to the next delimiter.
    The delimiter is prepended so every field match consumes at least one
    character. Quotes are removed, escapes undone, and empty fields become
    NULL.
    """
    d = F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))
    # Possessive repeats: no stack use grows with a field, and (?s) lets any character stand in one.
    quoted = F.concat(F.lit('"(?:[^"]++|"")*+"(?='), d, F.lit(r"|\z)"))
    pattern = F.concat(F.lit("(?s)"), d, F.lit("("), quoted, F.lit("|[^"), d, F.lit("]*+)"))
    raw = F.regexp_extract_all(F.concat(delimiter, line), pattern, F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        text = F.when(quoted, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"')).otherwise(f)
        return F.when(text != F.lit(""), text)

    return F.transform(raw, unquote)


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Distinct manifest rows with the header flag normalised."""
    return manifest.select(*ENTRY_COLUMNS).distinct().withColumn(
        "_has_header", F.lower(F.col("header")) == F.lit("true")
    )


def _field_position(name: Column, has_header: Column, header_fields: Column) -> Column:
    """1-based position of a named column: from the header, or ``_cN`` by position."""
    by_header = F.array_position(header_fields, name).cast("int")
    by_position = F.when(name.rlike(r"^_c[0-9]+$"), F.substring(name, 3, 10).try_cast("int") + F.lit(1))
    pos = F.when(has_header, by_header).otherwise(by_position)
    return F.when(pos > 0, pos)


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out to all shuffle partitions.

    Lines are small but slow to split, and wide once they carry their manifest row. Without a number,
    adaptive execution goes by their bytes and leaves them to one task or two.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def entry_records(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Data records of every manifest file with its five raw field texts.

    Returns one row per data line with the manifest row's columns, ``line_no``,
    and the raw texts ``_id``, ``_date``, ``_description``, ``_latitude`` and
    ``_longitude``. Header lines are not records.
    """
    entries = manifest_entries(manifest)
    first_lines = files.where(F.col("line_no") == F.lit(1)).groupBy("file_name").agg(F.first("line").alias("_head"))
    headed = entries.join(first_lines, "file_name", "left").withColumn(
        "_header_fields", split_record(F.col("_head"), F.col("delimiter"))
    )
    places = [
        _field_position(F.col(name), F.col("_has_header"), F.col("_header_fields")).alias(f"{alias}_at")
        for alias, name in PICKED.items()
    ]
    placed = headed.select(*ENTRY_COLUMNS, "_has_header", *places)
    lines = files.select("file_name", "line_no", "line").join(placed, "file_name")
    data = lines.where(~(F.col("_has_header") & (F.col("line_no") == F.lit(1))))
    records = _spread(data, "file_name", "line_no").withColumn(
        "_fields", split_record(F.col("line"), F.col("delimiter"))
    )
    picks = [
        F.when(F.col(f"{alias}_at").isNotNull(), F.try_element_at(F.col("_fields"), F.col(f"{alias}_at"))).alias(alias)
        for alias in PICKED
    ]
    return records.select(*ENTRY_COLUMNS, "line_no", *picks)


def distinct_records(records: DataFrame) -> DataFrame:
    """Per file (and manifest row), records distinct over the five raw texts.

    Keeps the first line number of each distinct record so rejects can be
    traced back to the file.
    """
    return _spread(records, "file_name", *RAW_FIELDS).groupBy(*ENTRY_COLUMNS, *RAW_FIELDS).agg(F.min("line_no").alias("line_no"))


def typed_records(distinct: DataFrame) -> DataFrame:
    """Parse dates and coordinates and attach the window checks."""
    lo = F.when(F.col("from_date").rlike(_ISO_TEXT), F.try_to_date(F.col("from_date"), ISO_DATE))
    hi = F.when(F.col("to_date").rlike(_ISO_TEXT), F.try_to_date(F.col("to_date"), ISO_DATE))
    typed = distinct.select(
        "*",
        shaped_date("_date", f"coalesce(date_format, '{ISO_DATE}')", fmt_is_column=True).alias("occur_date"),
        float32_double("_latitude").alias("latitude"),
        float32_double("_longitude").alias("longitude"),
        lo.alias("_from"),
        hi.alias("_to"),
    )
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    in_window = F.coalesce(
        (F.col("occur_date") >= F.col("_from")) & (F.col("occur_date") <= F.col("_to")), F.lit(False)
    )
    return typed.withColumn("_located", located).withColumn("_in_window", in_window)


def _as_events(typed: DataFrame, *extra: Column) -> DataFrame:
    return typed.select(
        "file_name",
        F.col("_id").alias("id"),
        "occur_date",
        F.col("_description").alias("description"),
        F.col("city_name").alias("city"),
        F.col("info_type").try_cast("int").alias("type"),
        "latitude",
        "longitude",
        *extra,
    )


def manifest_events(manifest: DataFrame, files: DataFrame, hours: bool = False) -> DataFrame:
    """Events of every manifest file that fall inside the entry's window, with the ``hour`` after their date on request."""
    typed = typed_records(distinct_records(entry_records(manifest, files)))
    hour = [hour_of_day(F.substring("_date", 11, 100)).alias("hour")] if hours else []
    return _as_events(typed.where(F.col("_located") & F.col("_in_window")), *hour)


def load_audit(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest entry whose file exists: records read, distinct, rejected by reason, loaded.

    Both counts are partial aggregates keyed by the manifest row; they are
    joined back to the (small) entry table, so an entry whose file holds only
    a header line reports zeros.
    """
    records = entry_records(manifest, files)
    read = records.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    typed = typed_records(distinct_records(records))
    outcome = typed.groupBy(*ENTRY_COLUMNS).agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum((~F.col("_located")).cast("long")).alias("missing_coordinates"),
        F.sum((F.col("_located") & ~F.col("_in_window")).cast("long")).alias("out_of_window"),
        F.sum((F.col("_located") & F.col("_in_window")).cast("long")).alias("loaded"),
    )
    names = files.select("file_name").distinct()
    base = manifest.select(*ENTRY_COLUMNS).distinct().join(names, "file_name")
    out = base
    for i, part in enumerate((read, outcome)):
        tag = f"_p{i}_"
        renamed = part.select(*[F.col(c).alias(tag + c) for c in ENTRY_COLUMNS],
                              *[c for c in part.columns if c not in ENTRY_COLUMNS])
        # date_format is NULL for ISO entries, so keys compare null-safely.
        cond = [F.col(c).eqNullSafe(F.col(tag + c)) for c in ENTRY_COLUMNS]
        out = out.join(renamed, cond, "left").drop(*[tag + c for c in ENTRY_COLUMNS])
    zero = F.lit(0).cast("long")
    metrics = ["records", "distinct_records", "missing_coordinates", "out_of_window", "loaded"]
    return out.select("file_name", *[F.coalesce(F.col(m), zero).alias(m) for m in metrics])


def entry_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """File names of the manifest that have at least one line."""
    names = files.select("file_name").distinct()
    return manifest.select("file_name").distinct().join(names, "file_name")


def rejected_records(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct records the update rejects, with file, first line number and reason."""
    typed = typed_records(distinct_records(entry_records(manifest, files)))
    reason = F.when(~F.col("_located"), F.lit("missing_coordinates")).when(
        ~F.col("_in_window"), F.lit("out_of_window")
    )
    return typed.select("file_name", "line_no", reason.alias("reason"), *RAW_FIELDS).where(
        F.col("reason").isNotNull()
    )


def validate(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest problems as distinct (file_name, problem) rows; empty when all is well."""
    m = manifest.select(*ENTRY_COLUMNS)
    names = files.select("file_name").distinct().withColumn("_exists", F.lit(True))
    header_ok = F.lower(F.col("header")).isin("true", "false")

    def iso(c: str) -> Column:
        return F.col(c).rlike(_ISO_TEXT) & F.try_to_date(F.col(c), ISO_DATE).isNotNull()

    window_ok = iso("from_date") & iso("to_date") & (
        F.try_to_date(F.col("from_date"), ISO_DATE) <= F.try_to_date(F.col("to_date"), ISO_DATE)
    )
    flagged = m.join(names, "file_name", "left").select(
        "*",
        F.coalesce(F.col("_exists"), F.lit(False)).alias("_file_exists"),
        F.coalesce(header_ok, F.lit(False)).alias("_header_ok"),
        F.coalesce(F.length(F.col("delimiter")) == F.lit(1), F.lit(False)).alias("_delimiter_ok"),
        F.coalesce(F.col("info_type").isin("1", "2"), F.lit(False)).alias("_type_ok"),
        F.coalesce(window_ok, F.lit(False)).alias("_window_ok"),
    )
    problems = [
        ("missing_file", ~F.col("_file_exists")),
        ("bad_header", ~F.col("_header_ok")),
        ("bad_delimiter", ~F.col("_delimiter_ok")),
        ("bad_type", ~F.col("_type_ok")),
        ("bad_window", ~F.col("_window_ok")),
    ]
    simple = flagged.select(
        "file_name",
        F.explode(F.array(*[F.when(cond, F.lit(code)) for code, cond in problems])).alias("problem"),
    ).where(F.col("problem").isNotNull())

    dup = m.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        "file_name", F.lit("duplicate_entry").alias("problem")
    )
    return simple.unionByName(dup).unionByName(_unknown_columns(flagged, files)).distinct()


def _unknown_columns(flagged: DataFrame, files: DataFrame) -> DataFrame:
    """Entries naming a column the file does not have.

    A file with a header is known by its line 1 alone; only files without a
    header are scanned in full, for the width of their widest record.
    """
    entries = flagged.where(F.col("_file_exists") & F.col("_header_ok") & F.col("delimiter").isNotNull())
    entries = entries.select(*ENTRY_COLUMNS, (F.lower(F.col("header")) == F.lit("true")).alias("_has_header"))
    keys = entries.select("file_name", "delimiter", "_has_header").distinct()
    lines = files.select("file_name", "line_no", "line").join(keys, "file_name")
    fields = split_record(F.col("line"), F.col("delimiter"))
    named = lines.where(F.col("_has_header") & (F.col("line_no") == F.lit(1))).select(
        "file_name", "delimiter", "_has_header", fields.alias("_names")
    )
    widths = lines.where(~F.col("_has_header")).groupBy("file_name", "delimiter", "_has_header").agg(
        F.max(F.size(fields)).alias("_width")
    )
    positional = widths.select(
        "file_name", "delimiter", "_has_header",
        F.transform(F.sequence(F.lit(0), F.greatest(F.col("_width") - F.lit(1), F.lit(0))),
                    lambda i: F.concat(F.lit("_c"), i.cast("string"))).alias("_names"),
    )
    known = entries.join(named.unionByName(positional), ["file_name", "delimiter", "_has_header"])
    missing_any = F.lit(False)
    for name_col in PICKED.values():
        c = F.col(name_col)
        missing_any = missing_any | c.isNull() | ~F.coalesce(F.array_contains(F.col("_names"), c), F.lit(False))
    return known.where(missing_any).select("file_name", F.lit("unknown_column").alias("problem"))
