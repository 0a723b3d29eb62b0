"""Hydraulic rig jobs over landed files: lines, binding, rejection, routing, scoring.

Landed files are listed in ``landed_files`` (one row per sighting) and their
text is in ``landed_lines`` (one row per line). Batch files carry a header
line; real-time files hold headerless rows. The active ``hydraulic_cooler``
model scores the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.formatting import plain6
from scorelane.functions.names import qcol
from scorelane.functions.text import is_blank
from scorelane.operators import lines as L
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage, scratch_path
from scorelane.sources.tables import Tables

MODEL = "hydraulic_cooler"


def _setup(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t, t.model(MODEL)


def drop_header_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of batch files without their first line."""
    t = Tables(spark, base)
    return L.drop_headers(t.landed_lines, t.landed_files)


def bind_lines_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank lines of real-time files, field i bound to feature i."""
    t, model = _setup(spark, base)
    rt = L.lines_of(t.landed_lines, L.paths_with_layout(t.landed_files, "realtime"))
    return L.bind_by_position(rt, model)


def bind_records_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Data lines of batch files, features bound by exact header name."""
    t, model = _setup(spark, base)
    batch = L.lines_of(t.landed_lines, L.paths_with_layout(t.landed_files, "batch"))
    return L.bind_by_name(batch, model)


def bind_auto_names(spark: SparkSession, base: str) -> DataFrame:
    """Per batch file: bind by name, by position, or fail, with a warning flag."""
    t, model = _setup(spark, base)
    batch = L.lines_of(t.landed_lines, L.paths_with_layout(t.landed_files, "batch"))
    return L.binding_mode(batch, model)


def reject_unconvertible_values(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Data lines of all CSV files with fields that fail conversion, and why.

    They are written to ``quarantine``, by default a new folder below the shared one, and
    returned as read from it. ``batch_line_scores`` scores the others.
    """
    t, model = _setup(spark, base)
    path = quarantine or scratch_path(spark, "rejected-lines")
    L.unconvertible(L.data_lines(t.landed_lines, t.landed_files), model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def route_files_all_or_nothing(spark: SparkSession, base: str) -> DataFrame:
    """Per batch file: success or failure, with data and bad line counts."""
    t = Tables(spark, base)
    return L.route_files(t.landed_lines, L.paths_with_layout(t.landed_files, "batch"))


def csv_inferred_read(spark: SparkSession, base: str) -> DataFrame:
    """Per batch file and header column: the inferred type and missing count."""
    t = Tables(spark, base)
    return L.infer_types(L.lines_of(t.landed_lines, L.paths_with_layout(t.landed_files, "batch")))


def batch_line_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of batch files: file_path, line_no and one column per output.

    Each file binds by name or by position as its header decides; lines with
    the wrong field count or unconvertible values are set aside, not scored.
    """
    t, model = _setup(spark, base)
    batch = L.lines_of(t.landed_lines, L.paths_with_layout(t.landed_files, "batch"))
    ok = L.bind_auto(batch, model).where(F.col("status") == "ok").drop("status")
    return model.score(ok).select("file_path", "line_no", *[qcol(o) for o in model.outputs])


def routed_file_scores(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Scores of the batch files without any bad line, whose fields bind by the names in their header.

    Written below ``output``, by default a new folder below the shared one: the scores to
    ``success``, the record count and MIME type of each scored file to ``files``, and all lines
    as they came to ``lines``, by ``route``: ``original`` for scored files, else ``failure``.
    """
    t, model = _setup(spark, base)
    folder = output or scratch_path(spark, "routed-files")
    routes = cut_lineage(L.route_files(t.landed_lines, L.paths_with_layout(t.landed_files, "batch")))
    scored = routes.where(F.col("route") == "success")
    bound = L.bind_by_name(L.lines_of(t.landed_lines, scored.select("file_path")), model)
    model.score(bound).select("file_path", "line_no", *[qcol(o).alias("p_" + o.rsplit(".", 1)[-1]) for o in model.outputs]) \
        .write.parquet(f"{folder}/success")
    kinds = t.landed_files.groupBy("file_path").agg(F.max("mime_type").alias("mime_type"))
    scored.join(kinds, "file_path").select("file_path", "mime_type", F.col("data_lines").alias("record_count")) \
        .write.parquet(f"{folder}/files")
    route = F.when(F.col("route") == "success", "original").otherwise("failure")
    t.landed_lines.join(bounded(routes.select("file_path", route.alias("route"))), "file_path") \
        .write.partitionBy("route").parquet(f"{folder}/lines")
    return spark.read.parquet(f"{folder}/success")


def realtime_line_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of real-time lines that bind cleanly: file_path, line_no and the outputs."""
    t, model = _setup(spark, base)
    bound = bind_lines_by_position(spark, base).where(F.col("status") == "ok")
    return model.score(bound).select("file_path", "line_no", *[qcol(o) for o in model.outputs])


def realtime_first_row_scores(spark: SparkSession, base: str) -> DataFrame:
    """Real-time mode: only the first row of each real-time file is scored, if it binds cleanly."""
    from scorelane.operators.positions import first_row_per_file

    t, model = _setup(spark, base)
    first = first_row_per_file(bind_lines_by_position(spark, base), ["status", *model.feature_names])
    first = first.where(F.col("status") == "ok")
    return model.score(first).select("file_path", "line_no", *[qcol(o) for o in model.outputs])


def score_text(model) -> F.Column:
    """The outputs joined by commas, each rounded to 6 places in plain notation."""
    return F.concat_ws(",", *[plain6(qcol(o)) for o in model.outputs])


def prepend_header_line(spark: SparkSession, base: str) -> DataFrame:
    """Per scored batch file: a header row (ordinal 0) followed by its score lines."""
    _, model = _setup(spark, base)
    scores = batch_line_scores(spark, base)
    # Written once, so that the files that need a header are known without scoring again.
    body = cut_lineage(scores.select("file_path", F.col("line_no").cast("int").alias("ordinal"), score_text(model).alias("text")))
    head = (body.select("file_path").distinct()
            .select("file_path", F.lit(0).alias("ordinal"), F.lit(",".join(model.outputs)).alias("text")))
    return head.unionByName(body)


def score_lines_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Messages for the topic: key file_path#line_no, value '<names>:<scores>'."""
    _, model = _setup(spark, base)
    scores = realtime_line_scores(spark, base)
    return scores.select(F.concat_ws("#", "file_path", F.col("line_no").cast("string")).alias("key"),
                         F.concat(F.lit(",".join(model.outputs) + ":"), score_text(model)).alias("value"))


def file_manifest(spark: SparkSession, base: str) -> DataFrame:
    """One provenance row per landed file: listing facts, record count, model identity.

    Record counts: non-blank lines of CSV files (less one header line for
    batch files, never below 0), distinct readings for record files, 0 for
    empty files. Each input is aggregated per file before the per-file joins.
    """
    t, model = _setup(spark, base)
    listing = t.landed_files.groupBy("file_path").agg(
        F.first("format", ignorenulls=True).alias("format"), F.first("layout", ignorenulls=True).alias("layout"),
        F.max("size_bytes").alias("size_bytes"), F.max("mime_type").alias("mime_type"),
        F.min("listed_at").alias("first_listed_at"), F.count(F.lit(1)).alias("sightings"))
    line_counts = (t.landed_lines.where(~is_blank(F.col("line"))).groupBy("file_path")
                   .agg(F.count(F.lit(1)).alias("lines")))
    readings = (t.sensor_readings.where(F.col("source_file").isNotNull())
                .select(F.col("source_file").alias("file_path"), "reading_id").distinct()
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("readings")))
    lines = F.coalesce(F.col("lines"), F.lit(0))
    records = (F.when(F.col("format") == "csv",
                      F.when(F.col("layout") == "batch", F.greatest(lines - 1, F.lit(0))).otherwise(lines))
               .otherwise(F.coalesce(F.col("readings"), F.lit(0))))
    return (listing.join(line_counts, "file_path", "left").join(readings, "file_path", "left")
            .select("file_path", "format", "layout", "size_bytes", "mime_type", "first_listed_at",
                    F.col("sightings").cast("bigint").alias("sightings"), records.cast("bigint").alias("records"),
                    *model.identity()))


# --- reference SQL (DuckDB) ---------------------------------------------------

DROP_HEADER_LINES_SQL = """
SELECT l.file_path, l.line_no, l.line FROM landed_lines l
WHERE l.line_no <> 1 AND l.file_path IN (SELECT file_path FROM landed_files WHERE layout = 'batch')
"""

FILE_MANIFEST_SQL = """
WITH m AS (SELECT model_id, created_at FROM model_specs WHERE name = 'hydraulic_cooler' AND status = 'active'),
f AS (SELECT file_path, any_value(format) AS format, any_value(layout) AS layout, max(size_bytes) AS size_bytes,
             max(mime_type) AS mime_type, timezone('UTC', min(listed_at)) AS first_listed_at, count(*) AS sightings
      FROM landed_files GROUP BY file_path),
lc AS (SELECT file_path, count(*) AS lines FROM landed_lines
       WHERE trim(regexp_replace(line, '\\r$', ''), ' \t') <> '' GROUP BY file_path),
rc AS (SELECT source_file AS file_path, count(DISTINCT reading_id) AS readings FROM sensor_readings
       WHERE source_file IS NOT NULL GROUP BY source_file)
SELECT f.file_path, f.format, f.layout, f.size_bytes, f.mime_type, f.first_listed_at,
       CAST(f.sightings AS BIGINT) AS sightings,
       CAST(CASE WHEN f.format = 'csv' THEN
              CASE WHEN f.layout = 'batch' THEN greatest(coalesce(lc.lines, 0) - 1, 0) ELSE coalesce(lc.lines, 0) END
            ELSE coalesce(rc.readings, 0) END AS BIGINT) AS records,
       (SELECT model_id FROM m) AS model_id, (SELECT timezone('UTC', created_at) FROM m) AS model_created_at
FROM f LEFT JOIN lc USING (file_path) LEFT JOIN rc USING (file_path)
"""

# Line rules in DuckDB terms: fields split on commas outside quotes, each trimmed of spaces
# and one pair of quotes; missing = NULL, '' or 'null' in any case; numbers are plain decimals.
_CLEAN = ("lambda f: CASE WHEN length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '\"') "
          "AND ends_with(trim(f, ' '), '\"') THEN substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2) "
          "ELSE trim(f, ' ') END")
_PARSED = f"""
parsed AS (SELECT file_path, line_no, line,
  list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',((?:[^,"]|"[^"]*"?)*)', 1), {_CLEAN})
    AS fields,
  trim(regexp_replace(line, '\\r$', ''), ' \t') = '' AS blank
  FROM landed_lines)"""
_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _bad_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND {v} <> '' AND lower({v}) <> 'null' AND NOT regexp_full_match({v}, {_DECIMAL}))"


_CHANNELS = ["psa_bar", "psb_bar", "psc_bar", "psd_bar", "pse_bar", "psf_bar", "fsa_vol_flow", "fsb_vol_flow",
             "tsa_temp", "tsb_temp", "tsc_temp", "tsd_temp", "pump_eff", "vs_vib", "cool_pwr_pct", "eff_fact_pct"]

BIND_LINES_BY_POSITION_SQL = f"""
WITH {_PARSED},
rt AS (SELECT p.* FROM parsed p WHERE NOT blank AND file_path IN (SELECT file_path FROM landed_files
       WHERE layout = 'realtime'))
SELECT file_path, line_no,
  CASE WHEN len(list_filter(fields[17:], lambda v: v <> '')) > 0 THEN 'too_long'
       WHEN len(list_filter(fields[1:16], lambda v: {_bad_sql('v')})) > 0 THEN 'bad_value' ELSE 'ok' END AS status,
  CAST(len(fields) AS INT) AS n_fields,
  {", ".join(f"CASE WHEN regexp_full_match(fields[{i + 1}], {_DECIMAL}) THEN CAST(fields[{i + 1}] AS FLOAT) END AS {c}"
             for i, c in enumerate(_CHANNELS))}
FROM rt
"""

REJECT_UNCONVERTIBLE_SQL = f"""
WITH {_PARSED},
csv AS (SELECT DISTINCT file_path, layout FROM landed_files WHERE format = 'csv'),
data AS (SELECT p.* FROM parsed p JOIN csv USING (file_path)
         WHERE NOT p.blank AND (csv.layout = 'realtime' OR (csv.layout = 'batch' AND p.line_no > 1))),
b AS (SELECT file_path, line_no, list_filter([{", ".join(
    f"CASE WHEN {_bad_sql(f'fields[{i + 1}]')} THEN '{c}' END" for i, c in enumerate(_CHANNELS))}],
    lambda x: x IS NOT NULL) AS bad_fields FROM data)
SELECT file_path, line_no, bad_fields, CAST(len(bad_fields) AS INT) AS errors FROM b WHERE len(bad_fields) > 0
"""

ROUTE_FILES_SQL = f"""
WITH {_PARSED},
paths AS (SELECT DISTINCT file_path FROM landed_files WHERE layout = 'batch'),
hdr AS (SELECT file_path, len(fields) AS header_n FROM parsed WHERE line_no = 1),
data AS (SELECT p.file_path, len(p.fields) <> hdr.header_n
                OR len(list_filter(p.fields, lambda v: {_bad_sql('v')})) > 0 AS bad
         FROM parsed p JOIN paths USING (file_path) LEFT JOIN hdr USING (file_path)
         WHERE p.line_no > 1 AND NOT p.blank),
agg AS (SELECT file_path, count(*) AS data_lines, count(*) FILTER (WHERE bad) AS bad_lines FROM data GROUP BY file_path)
SELECT paths.file_path, CASE WHEN coalesce(bad_lines, 0) > 0 THEN 'failure' ELSE 'success' END AS route,
       CAST(coalesce(data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(bad_lines, 0) AS BIGINT) AS bad_lines
FROM paths LEFT JOIN agg USING (file_path)
"""

BIND_AUTO_NAMES_SQL = f"""
WITH names AS (SELECT list_transform(features, lambda f: f.name) AS n FROM model_specs
               WHERE name = 'hydraulic_cooler' AND status = 'active'),
h AS (SELECT l.file_path, string_split(regexp_replace(l.line, '\\r$', ''), ',') AS header FROM landed_lines l
      WHERE l.line_no = 1 AND l.file_path IN (SELECT file_path FROM landed_files WHERE layout = 'batch')),
m AS (SELECT file_path, header, list_sort(header) = list_sort(names.n) AS same,
             CAST(len(list_filter(header, lambda x: NOT list_contains(names.n, x))) AS INT) AS mismatched
      FROM h, names)
SELECT file_path, CASE WHEN same THEN 'by_name' WHEN len(header) = {len(_CHANNELS)} THEN 'by_position' ELSE 'failed' END
         AS mode, mismatched,
       (NOT same AND len(header) = {len(_CHANNELS)}) AND mismatched BETWEEN 1 AND 3 AS warning
FROM m
"""

BIND_RECORDS_BY_NAME_SQL = f"""
WITH {_PARSED},
hdr AS (SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ',') AS header FROM landed_lines
        WHERE line_no = 1 AND file_path IN (SELECT file_path FROM landed_files WHERE layout = 'batch')),
data AS (SELECT p.file_path, p.line_no, p.fields, h.header FROM parsed p JOIN hdr h USING (file_path)
         WHERE p.line_no > 1 AND NOT p.blank),
named AS (SELECT file_path, line_no, len(fields) <> len(header) AS bad_arity,
  [{", ".join(f"CASE WHEN list_position(header, '{c}') > 0 THEN fields[list_position(header, '{c}')] END"
             for c in _CHANNELS)}] AS v FROM data)
SELECT file_path, line_no,
  CASE WHEN bad_arity THEN 'bad_arity' WHEN len(list_filter(v, lambda x: {_bad_sql('x')})) > 0 THEN 'bad_value'
       ELSE 'ok' END AS status,
  {", ".join(f"CASE WHEN regexp_full_match(v[{i + 1}], {_DECIMAL}) THEN CAST(v[{i + 1}] AS FLOAT) END AS {c}"
             for i, c in enumerate(_CHANNELS))}
FROM named
"""


def _missing_sql(v: str) -> str:
    return f"({v} IS NULL OR {v} = '' OR lower({v}) = 'null')"


CSV_INFERRED_READ_SQL = f"""
WITH {_PARSED},
hdr AS (SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ',') AS header FROM landed_lines
        WHERE line_no = 1 AND file_path IN (SELECT file_path FROM landed_files WHERE layout = 'batch')),
hcols AS (SELECT file_path, unnest(header) AS column_name, generate_subscripts(header, 1) AS position FROM hdr),
data AS (SELECT p.file_path, p.fields FROM parsed p JOIN hdr USING (file_path)
         WHERE p.line_no > 1 AND NOT p.blank AND len(p.fields) <= len(hdr.header)),
cells AS (SELECT file_path, unnest(fields) AS v, generate_subscripts(fields, 1) AS position FROM data),
st AS (SELECT file_path, position, count(*) FILTER (WHERE {_missing_sql('v')}) AS missing,
              count(*) FILTER (WHERE {_bad_sql('v')}) AS bad, count(*) FILTER (WHERE NOT {_missing_sql('v')}) AS present
       FROM cells GROUP BY file_path, position)
SELECT h.file_path, CAST(h.position AS INT) AS position, h.column_name,
       CASE WHEN coalesce(st.bad, 0) = 0 AND coalesce(st.present, 0) > 0 THEN 'double' ELSE 'string' END AS inferred_type,
       CAST(coalesce(st.missing, 0) AS BIGINT) AS n_missing
FROM hcols h LEFT JOIN st USING (file_path, position)
"""

_CHANNEL_LIST = ", ".join(_CHANNELS)


def _line_probabilities_sql(bound: str) -> str:
    """CTEs ending in ``p``: (file_path, line_no, k, output, p) for the active cooler model over ``bound``."""
    return f"""
ms AS (SELECT * FROM model_specs WHERE name = 'hydraulic_cooler' AND status = 'active'),
fw AS (SELECT f.name AS name, f.fill AS fill, f.weights AS w FROM (SELECT unnest(features) AS f FROM ms)),
bound AS ({bound}),
long AS (SELECT * FROM (SELECT file_path, line_no, {_CHANNEL_LIST} FROM bound)
         UNPIVOT INCLUDE NULLS (v FOR name IN ({_CHANNEL_LIST}))),
zk AS (SELECT l.file_path, l.line_no, k.k, sum(fw.w[k.k] * coalesce(CAST(l.v AS DOUBLE), fw.fill)) AS s
       FROM long l JOIN fw USING (name) CROSS JOIN range(1, 4) k(k) GROUP BY l.file_path, l.line_no, k.k),
z AS (SELECT zk.file_path, zk.line_no, zk.k, zk.s + ms.intercepts[zk.k] AS z, ms.outputs[zk.k] AS output FROM zk, ms),
e AS (SELECT *, exp(z - max(z) OVER (PARTITION BY file_path, line_no)) AS e FROM z),
p AS (SELECT file_path, line_no, k, output, e / sum(e) OVER (PARTITION BY file_path, line_no) AS p FROM e)"""


def _plain6(v: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST(CAST(round({v}, 6) AS DECIMAL(38, 6)) AS VARCHAR), '0+$', ''), "
            f"'\\.$', '')")


_WIDE = ('max(p) FILTER (WHERE k = 1) AS "cool_cond_y.3", max(p) FILTER (WHERE k = 2) AS "cool_cond_y.20", '
         'max(p) FILTER (WHERE k = 3) AS "cool_cond_y.100"')

_BATCH_BOUND = f"""
WITH {_PARSED},
names AS (SELECT list_transform(features, lambda f: f.name) AS n FROM model_specs
          WHERE name = 'hydraulic_cooler' AND status = 'active'),
hdr AS (SELECT file_path, string_split(regexp_replace(line, '\\r$', ''), ',') AS header FROM landed_lines
        WHERE line_no = 1 AND file_path IN (SELECT file_path FROM landed_files WHERE layout = 'batch')),
hm AS (SELECT hdr.file_path, hdr.header, CASE WHEN list_sort(hdr.header) = list_sort(names.n) THEN 'by_name'
              WHEN len(hdr.header) = {len(_CHANNELS)} THEN 'by_position' ELSE 'failed' END AS mode FROM hdr, names),
data AS (SELECT p.file_path, p.line_no, p.fields, h.header, h.mode FROM parsed p JOIN hm h USING (file_path)
         WHERE p.line_no > 1 AND NOT p.blank AND h.mode <> 'failed'),
chosen AS (SELECT file_path, line_no, len(fields) <> len(header) AS bad_arity,
  [{", ".join(f"CASE WHEN mode = 'by_name' THEN (CASE WHEN list_position(header, '{c}') > 0 "
             f"THEN fields[list_position(header, '{c}')] END) ELSE fields[{i + 1}] END" for i, c in enumerate(_CHANNELS))}]
  AS v FROM data)
SELECT file_path, line_no,
  CASE WHEN bad_arity THEN 'bad_arity' WHEN len(list_filter(v, lambda x: {_bad_sql('x')})) > 0 THEN 'bad_value'
       ELSE 'ok' END AS status,
  {", ".join(f"CASE WHEN regexp_full_match(v[{i + 1}], {_DECIMAL}) THEN CAST(v[{i + 1}] AS FLOAT) END AS {c}"
             for i, c in enumerate(_CHANNELS))}
FROM chosen
"""

BATCH_LINE_SCORES_SQL = f"""
WITH {_line_probabilities_sql(f"SELECT * FROM ({_BATCH_BOUND}) WHERE status = 'ok'")}
SELECT file_path, line_no, {_WIDE} FROM p GROUP BY file_path, line_no
"""

ROUTED_FILE_SCORES_SQL = f"""
WITH {_line_probabilities_sql(f"SELECT * FROM ({BIND_RECORDS_BY_NAME_SQL}) WHERE file_path IN (SELECT file_path FROM ({ROUTE_FILES_SQL}) WHERE route = 'success')")}
SELECT file_path, line_no, max(p) FILTER (WHERE k = 1) AS p_3, max(p) FILTER (WHERE k = 2) AS p_20,
       max(p) FILTER (WHERE k = 3) AS p_100 FROM p GROUP BY file_path, line_no
"""

PREPEND_HEADER_LINE_SQL = f"""
WITH {_line_probabilities_sql(f"SELECT * FROM ({_BATCH_BOUND}) WHERE status = 'ok'")},
body AS (SELECT file_path, CAST(line_no AS INT) AS ordinal, string_agg({_plain6('p')}, ',' ORDER BY k) AS text
         FROM p GROUP BY file_path, line_no)
SELECT DISTINCT file_path, 0 AS ordinal, (SELECT array_to_string(outputs, ',') FROM ms) AS text FROM body
UNION ALL SELECT * FROM body
"""

REALTIME_LINE_SCORES_SQL = f"""
WITH {_line_probabilities_sql(f"SELECT * FROM ({BIND_LINES_BY_POSITION_SQL}) WHERE status = 'ok'")}
SELECT file_path, line_no, {_WIDE} FROM p GROUP BY file_path, line_no
"""

SCORE_LINES_TO_TOPIC_SQL = f"""
WITH {_line_probabilities_sql(f"SELECT * FROM ({BIND_LINES_BY_POSITION_SQL}) WHERE status = 'ok'")}
SELECT file_path || '#' || CAST(line_no AS VARCHAR) AS key,
       (SELECT array_to_string(outputs, ',') FROM ms) || ':' || string_agg({_plain6('p')}, ',' ORDER BY k) AS value
FROM p GROUP BY file_path, line_no
"""

REALTIME_FIRST_ROW_SQL = f"""
WITH {_line_probabilities_sql(f'''SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no)
  AS first FROM ({BIND_LINES_BY_POSITION_SQL})) WHERE status = 'ok' AND first = 1''')}
SELECT file_path, line_no, {_WIDE} FROM p GROUP BY file_path, line_no
"""
