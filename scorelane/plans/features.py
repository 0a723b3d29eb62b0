"""Engineered loan features: out-of-fold encodings, bins, categories, dates, title text.

Training rows are loans with a known label and a key; their fold is the key
modulo 5. Training rows always take out-of-fold values; all other rows take
values fitted on every training row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.dates import utc_date
from scorelane.operators import encoders, keys
from scorelane.sources.tables import Tables

FOLDS = 5


def _train_flag():
    return F.col("bad_loan").isNotNull() & F.col("id").isNotNull()


def _fold():
    return F.pmod(F.col("id"), F.lit(FOLDS)).cast("int")


def target_encoding_out_of_fold(spark: SparkSession, base: str) -> DataFrame:
    """Mean default label per state: out of fold for training rows, full fit for the rest."""
    loans = Tables(spark, base).loan_applications
    return encoders.target_encode(loans, "addr_state", "bad_loan", _train_flag(), _fold(), ["id", "addr_state"])


def _rate_bins(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).loan_applications.withColumn("bin", F.floor(F.col("int_rate") / 2.5).cast("int"))


def weight_of_evidence_bins(spark: SparkSession, base: str) -> DataFrame:
    """Weight of evidence of the interest-rate bin, out of fold for training rows."""
    return encoders.weight_of_evidence(_rate_bins(spark, base), "bin", "bad_loan", _train_flag(), _fold(),
                                       ["id", "bin"])


def weight_of_evidence_monotonic(spark: SparkSession, base: str) -> DataFrame:
    """Full-fit weight of evidence per interest-rate bin and its best monotone fit."""
    rows = _rate_bins(spark, base).where(_train_flag())
    per_bin = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count(F.when(F.col("bad_loan") == 0, 1)).alias("neg"),
                                      F.count(F.when(F.col("bad_loan") == 1, 1)).alias("pos"))
    table = per_bin.select("bin", F.col("rows").cast("bigint").alias("rows"),
                           F.ln((F.col("neg") + 0.5) / (F.col("pos") + 0.5)).alias("raw_woe"))
    fitted = encoders.monotonic_fit(table, "bin", "raw_woe", "rows")
    return fitted.select(F.col("bin").cast("int").alias("bin"), "rows", "raw_woe",
                         F.col("monotonic").alias("monotonic_woe"))


def category_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Frequency, alphabetical index and one-hot encodings of home ownership."""
    loans = Tables(spark, base).loan_applications
    return encoders.frequency_index_onehot(loans, "home_ownership", ["id", "home_ownership"])


def date_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, numeric time and a holiday flag for each loan's issue date."""
    t = Tables(spark, base)
    days = t.holidays.select(F.col("holiday_date").alias("d"), "region").distinct()
    national = days.where(F.col("region") == "ALL").select("d", F.lit(True).alias("__all"))
    regional = days.where(F.col("region") != "ALL").select("d", F.col("region").alias("addr_state"),
                                                           F.lit(True).alias("__own"))
    loans = t.loan_applications.select("id", "addr_state", utc_date("issue_d").alias("d"))
    j = loans.join(national, "d", "left").join(regional, ["d", "addr_state"], "left")
    return j.select("id", *encoders.calendar_parts(F.col("d")),
                    (F.coalesce("__all", F.lit(False)) | F.coalesce("__own", F.lit(False))).alias("is_holiday"))


def title_documents(spark: SparkSession, base: str) -> DataFrame:
    """Loans with a title and a key that occurs once: id, tokens (and label)."""
    loans = Tables(spark, base).loan_applications.select("id", "title", "bad_loan")
    docs = keys.accepted_rows(loans, "id").where(F.col("title").isNotNull())
    return docs.select("id", "bad_loan", encoders.word_tokens(F.col("title")).alias("tokens"))


def text_tfidf_features(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF of each loan title's words over words used in at least five titles."""
    return encoders.tfidf(title_documents(spark, base), "id", "tokens", 5)


# --- reference SQL (DuckDB) ---------------------------------------------------

TARGET_ENCODING_SQL = """
WITH l AS (SELECT id, addr_state, bad_loan, CASE WHEN bad_loan IS NOT NULL AND id IS NOT NULL
                  THEN CAST(id % 5 AS INT) END AS fold FROM loan_applications),
t AS (SELECT * FROM l WHERE fold IS NOT NULL)
SELECT l.id, l.addr_state, l.fold,
  CASE WHEN l.fold IS NOT NULL THEN
    coalesce((SELECT avg(bad_loan) FROM t WHERE t.addr_state IS NOT DISTINCT FROM l.addr_state AND t.fold <> l.fold),
             (SELECT avg(bad_loan) FROM t WHERE t.fold <> l.fold))
  ELSE coalesce((SELECT avg(bad_loan) FROM t WHERE t.addr_state IS NOT DISTINCT FROM l.addr_state),
                (SELECT avg(bad_loan) FROM t)) END AS te
FROM l
"""

WEIGHT_OF_EVIDENCE_SQL = """
WITH l AS (SELECT id, CAST(floor(int_rate / 2.5) AS INT) AS bin, bad_loan,
                  CASE WHEN bad_loan IS NOT NULL AND id IS NOT NULL THEN CAST(id % 5 AS INT) END AS fold
           FROM loan_applications),
t AS (SELECT * FROM l WHERE fold IS NOT NULL),
c AS (SELECT l.id, l.bin, l.fold,
        (SELECT count(*) FILTER (WHERE bad_loan = 0) FROM t WHERE t.bin = l.bin AND (l.fold IS NULL OR t.fold <> l.fold)) AS bn,
        (SELECT count(*) FILTER (WHERE bad_loan = 1) FROM t WHERE t.bin = l.bin AND (l.fold IS NULL OR t.fold <> l.fold)) AS bp,
        (SELECT count(*) FILTER (WHERE bad_loan = 0) FROM t WHERE l.fold IS NULL OR t.fold <> l.fold) AS an,
        (SELECT count(*) FILTER (WHERE bad_loan = 1) FROM t WHERE l.fold IS NULL OR t.fold <> l.fold) AS ap
      FROM l)
SELECT id, bin, fold, CASE WHEN bn + bp > 0 THEN ln((bn + 0.5) / (bp + 0.5)) ELSE ln((an + 0.5) / (ap + 0.5)) END AS woe
FROM c
"""

CATEGORY_ENCODINGS_SQL = """
WITH lv AS (SELECT home_ownership, count(*) AS freq,
                   CAST(row_number() OVER (ORDER BY home_ownership COLLATE "binary") - 1 AS INT) AS lexi_index
            FROM loan_applications GROUP BY home_ownership),
k AS (SELECT count(*) AS levels FROM lv)
SELECT l.id, l.home_ownership, CAST(lv.freq AS BIGINT) AS freq,
       lv.freq / (SELECT count(*) FROM loan_applications)::DOUBLE AS freq_share, lv.lexi_index,
       list_transform(range((SELECT levels FROM k)), lambda i: CASE WHEN i = lv.lexi_index THEN 1 ELSE 0 END)::INT[] AS onehot
FROM loan_applications l JOIN lv USING (home_ownership)
"""

DATE_CALENDAR_SQL = """
SELECT l.id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       CAST(isodow(d) AS INT) AS day_of_week, CAST(dayofyear(d) AS INT) AS day_of_year,
       CAST(d - DATE '1970-01-01' AS INT) AS epoch_days,
       EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = d AND (h.region = 'ALL' OR h.region = l.addr_state)) AS is_holiday
FROM (SELECT id, addr_state, CAST(timezone('UTC', issue_d) AS DATE) AS d FROM loan_applications) l
"""

TEXT_TFIDF_SQL = r"""
WITH once AS (SELECT id FROM loan_applications WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
d AS (SELECT l.id, l.title FROM loan_applications l JOIN once USING (id) WHERE l.title IS NOT NULL),
t AS (SELECT id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS token FROM d),
tf AS (SELECT id, token, count(*) AS tf FROM t GROUP BY id, token),
v AS (SELECT token, count(*) AS df FROM tf GROUP BY token HAVING count(*) >= 5)
SELECT tf.id, tf.token, CAST(tf.tf AS INT) AS tf, ln(((SELECT count(*) FROM d) + 1) / (v.df + 1)) AS idf,
       tf.tf * ln(((SELECT count(*) FROM d) + 1) / (v.df + 1)) AS tfidf
FROM tf JOIN v USING (token)
"""
