"""Raw CSV lines of landed files: parse, bind to model features, reject, route.

Input is a lines table (``file_path``, ``line_no`` 1-based, ``line``) as made by
``sources.text_lines.scan_text_lines`` or kept as a table. Each file is either
*batch* (line 1 is a header, then data lines) or *realtime* (headerless rows).

Per-line work is a projection of JVM expressions (see ``functions.text``).
Per-file decisions are aggregates that combine map-side, so a file that
holds a large share of all lines never lands whole in one task. Where a line
needs its file's header (binding by name), the header rows, one per file, are
joined to the lines; adaptive execution broadcasts them when measured small
and splits a skewed file otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelane.functions import text
from scorelane.models import LinearModel
from scorelane.operators.joins import bounded

LINE_COLS = ["file_path", "line_no", "line"]


def paths_with_layout(files: DataFrame, layout: str) -> DataFrame:
    """Distinct file paths of a listing with the given layout (batch, realtime, records)."""
    return files.where(F.col("layout") == layout).select("file_path").distinct()


def lines_of(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Lines of the listed paths only (a semi join on the path, broadcast when the listing is small)."""
    return lines.join(bounded(paths), "file_path", "left_semi")


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (cleaned fields), ``n_fields`` and ``blank`` to each line.

    The parse is produced by a one-row generator rather than a projection:
    the optimizer would otherwise push later filters on derived columns
    (status, error counts) below it and repeat the whole parse for every
    reference in the condition.
    """
    cleaned = F.transform(text.csv_fields(F.col("line")), text.clean_field)
    return (lines.select("*", F.explode(F.array(cleaned)).alias("fields"))
            .withColumn("n_fields", F.size("fields").cast("int"))
            .withColumn("blank", text.is_blank(F.col("line"))))


def header_names(line: Column) -> Column:
    """Header names: line 1 split on commas, carriage return removed, names kept exactly."""
    return text.split_literal(text.strip_cr(line), ",")


def field_at(fields: Column, position: int) -> Column:
    return F.try_element_at(fields, F.lit(position))


def _bad(value: Column) -> Column:
    return ~text.is_missing(value) & ~text.is_decimal(value)


def any_bad(fields: Column) -> Column:
    """True when some field is neither missing nor a decimal number."""
    return F.exists(fields, _bad)


def drop_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of batch files without line 1 (exactly one header per file, wherever it lies)."""
    return lines_of(lines, paths_with_layout(files, "batch")).where(F.col("line_no") != 1).select(*LINE_COLS)


def bind_by_position(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Headerless lines: field i feeds feature i as a float.

    status is 'too_long' when a non-empty field lies past the model's width,
    else 'bad_value' when a field is not a decimal number (that value is NULL),
    else 'ok'. Missing and absent fields are NULL.
    """
    width = len(model.features)
    parsed = with_fields(lines).where(~F.col("blank"))
    extra = F.size(F.filter("fields", lambda v, i: (i >= width) & (v != ""))) > 0
    head = F.slice("fields", 1, width)
    status = F.when(extra, "too_long").when(any_bad(head), "bad_value").otherwise("ok")
    values = [text.to_float(field_at(F.col("fields"), i + 1)).alias(f.name)
              for i, f in enumerate(model.features)]
    return parsed.select("file_path", "line_no", status.alias("status"), "n_fields", *values)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names from line 1."""
    return lines.where(F.col("line_no") == 1).select("file_path", header_names(F.col("line")).alias("header"))


def bind_by_name(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Data lines of headed files: each feature takes the field under its header name.

    status is 'bad_arity' when the field count differs from the header's, else
    'bad_value' when a field under a feature's name is not a number or missing
    marker, else 'ok'. Reordering a file's columns leaves the result unchanged.
    """
    data = with_fields(lines.where(F.col("line_no") > 1)).where(~F.col("blank"))
    joined = data.join(headers(lines), "file_path")
    idx = {f.name: F.array_position(F.col("header"), F.lit(f.name)).cast("int") for f in model.features}
    named = [F.when(idx[f.name] > 0, F.try_element_at(F.col("fields"), idx[f.name])) for f in model.features]
    status = (F.when(F.col("n_fields") != F.size("header"), "bad_arity")
              .when(F.exists(F.array(*named), _bad), "bad_value").otherwise("ok"))
    return joined.select("file_path", "line_no", status.alias("status"),
                         *[text.to_float(v).alias(f.name) for v, f in zip(named, model.features)])


def _mode_columns(model: LinearModel) -> list[Column]:
    names = F.array(*[F.lit(n) for n in model.feature_names])
    sorted_names = F.array(*[F.lit(n) for n in sorted(model.feature_names)])
    h = F.col("header")
    mismatched = F.size(F.filter(h, lambda n: ~F.array_contains(names, n))).cast("int")
    mode = (F.when(F.array_sort(h) == sorted_names, "by_name")
            .when(F.size(h) == len(model.features), "by_position").otherwise("failed"))
    return [mode.alias("mode"), mismatched.alias("mismatched")]


def binding_mode(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Per headed file: mode ('by_name', 'by_position', 'failed'), mismatched, warning.

    by_name when the header names equal the feature names as a multiset;
    by_position when the header has exactly the model's width; else failed.
    A warning marks positional binding forced by one to three wrong names.
    """
    return (headers(lines).select("file_path", *_mode_columns(model))
            .withColumn("warning", (F.col("mode") == "by_position") & F.col("mismatched").between(1, 3)))


def bind_auto(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Data lines of headed files bound by name or by position, as the file's header decides.

    Files whose header fits neither rule give no rows. Lines are rejected as in
    ``bind_by_name`` (field count must equal the header's; values must convert).
    The header table (one row per file, with its binding mode) is joined once.
    """
    info = headers(lines).select("file_path", "header", *_mode_columns(model)).where(F.col("mode") != "failed")
    data = with_fields(lines.where(F.col("line_no") > 1)).where(~F.col("blank"))
    joined = data.join(info.select("file_path", "header", "mode"), "file_path")
    by_name = F.col("mode") == "by_name"
    chosen = []
    for i, f in enumerate(model.features):
        idx = F.array_position(F.col("header"), F.lit(f.name)).cast("int")
        chosen.append(F.when(by_name, F.when(idx > 0, F.try_element_at(F.col("fields"), idx)))
                      .otherwise(field_at(F.col("fields"), i + 1)))
    status = (F.when(F.col("n_fields") != F.size("header"), "bad_arity")
              .when(F.exists(F.array(*chosen), _bad), "bad_value").otherwise("ok"))
    return joined.select("file_path", "line_no", status.alias("status"),
                         *[text.to_float(v).alias(f.name) for v, f in zip(chosen, model.features)])


def unconvertible(lines: DataFrame, model: LinearModel) -> DataFrame:
    """Lines with fields that fail conversion: bad_fields (feature names, in order), errors.

    Every field up to the model's width is checked, not only the first failure.
    The caller passes data lines only (headers already dropped).
    """
    parsed = with_fields(lines).where(~F.col("blank"))
    flags = [F.when(_bad(field_at(F.col("fields"), i + 1)), F.lit(f.name)) for i, f in enumerate(model.features)]
    bad = F.array_compact(F.array(*flags))
    return (parsed.select("file_path", "line_no", bad.alias("bad_fields"))
            .where(F.size("bad_fields") > 0)
            .withColumn("errors", F.size("bad_fields").cast("int")))


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of all CSV files: every line of realtime files, lines after 1 of batch files."""
    csv = files.where(F.col("format") == "csv")
    batch = lines_of(lines, paths_with_layout(csv, "batch")).where(F.col("line_no") > 1)
    realtime = lines_of(lines, paths_with_layout(csv, "realtime"))
    return batch.unionByName(realtime)


def route_files(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """All-or-nothing routing of headed files: file_path, route, data_lines, bad_lines.

    A data line (non-blank, after line 1) is bad when its field count differs
    from the header's or a field is neither missing nor a decimal number; one
    bad line sends the whole file to 'failure'. Files without lines succeed.

    The lines are aggregated once per (file, field count) -- map-side combined --
    and only those small per-file tables are joined, so no file is ever
    gathered in one task and the lines are never shuffled whole.
    """
    return route_lines(lines_of(lines, paths), paths)


def route_lines(file_lines: DataFrame, paths: DataFrame) -> DataFrame:
    """:func:`route_files` for lines that are mostly of ``paths``; lines of other files are read, but change nothing."""
    parsed = with_fields(file_lines)
    is_data = (F.col("line_no") > 1) & ~F.col("blank")
    per_count = parsed.groupBy("file_path", "n_fields").agg(
        F.count(F.when(is_data, 1)).alias("data"),
        F.count(F.when(is_data & any_bad(F.col("fields")), 1)).alias("bad_values"),
        F.max(F.when(F.col("line_no") == 1, 1)).alias("is_header"))
    header_n = per_count.where(F.col("is_header") == 1).select("file_path", F.col("n_fields").alias("header_n"))
    per_file = (per_count.join(header_n, "file_path", "left").groupBy("file_path").agg(
        F.sum("data").alias("data_lines"),
        F.sum(F.when(F.col("n_fields") != F.col("header_n"), F.col("data")).otherwise(F.col("bad_values")))
        .alias("bad_lines")))
    return (paths.join(per_file, "file_path", "left")
            .select("file_path",
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                    F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))
            .withColumn("route", F.when(F.col("bad_lines") > 0, "failure").otherwise("success"))
            .select("file_path", "route", "data_lines", "bad_lines"))


def infer_types(lines: DataFrame) -> DataFrame:
    """Per headed file and header column: inferred type ('double' or 'string') and missing count.

    A column is double when every non-missing value under it is a decimal
    number (and there is at least one); lines with more fields than the header
    are ignored, shorter ones leave the rest missing. Fields are exploded with
    their position and aggregated per (file, field count, position), so the
    work is combined map-side; the small per-file tables are then joined.
    """
    parsed = with_fields(lines.where(F.col("line_no") > 1)).where(~F.col("blank"))
    cells = parsed.select("file_path", "n_fields", F.posexplode("fields").alias("pos0", "value"))
    per_cell = cells.groupBy("file_path", "n_fields", "pos0").agg(
        F.count(F.when(text.is_missing(F.col("value")), 1)).alias("missing"),
        F.count(F.when(_bad(F.col("value")), 1)).alias("bad"),
        F.count(F.when(~text.is_missing(F.col("value")), 1)).alias("present"))
    head = headers(lines).select("file_path", F.size("header").alias("header_n"),
                                 F.posexplode("header").alias("pos0", "column_name"))
    kept = per_cell.join(head.select("file_path", "header_n").distinct(), "file_path") \
        .where(F.col("n_fields") <= F.col("header_n"))
    stats = kept.groupBy("file_path", "pos0").agg(F.sum("missing").alias("missing"),
                                                   F.sum("bad").alias("bad"), F.sum("present").alias("present"))
    return (head.join(stats, ["file_path", "pos0"], "left")
            .select("file_path", (F.col("pos0") + 1).cast("int").alias("position"), "column_name",
                    F.when((F.coalesce("bad", F.lit(0)) == 0) & (F.coalesce("present", F.lit(0)) > 0), "double")
                    .otherwise("string").alias("inferred_type"),
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("n_missing")))


def first_per_file(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Per file, ``columns`` of the row with the lowest ``order`` (a map-side combined min)."""
    pick = F.min(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in columns]))
    return df.groupBy("file_path").agg(pick.alias("__first")).select(
        "file_path", *[F.col(f"__first.{c}").alias(c) for c in columns])
