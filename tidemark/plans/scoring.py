"""Queries that score stored findings of check runs against the defects in the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_text, strip_text

from tidemark.operators import drift as dr
from tidemark.operators import rules as rl
from tidemark.operators import scoring as sc
from tidemark.operators.timeline import current_rows
from tidemark.plans.common import SPLIT_OBSERVATIONS_SQL, split_observations
from tidemark.sources.tables import table


def _split_global(spark: SparkSession, root: str) -> DataFrame:
    return split_observations(spark, root, ["ds", "y", "price", "promotion"], global_col="global_pos")


def expected_from_split(split: DataFrame) -> DataFrame:
    """The current period's true defects by rule, items as global positions."""
    return sc.rule_defects(split).unionByName(sc.outlier_defects(split))


def expected_defects(spark: SparkSession, root: str) -> DataFrame:
    """True defect set of the current period: missing values, repeated times, range, outliers."""
    return expected_from_split(_split_global(spark, root))


_GLOBAL_CTE = """,
gpos AS (SELECT *, (row_number() OVER (ORDER BY series_id, ds ASC NULLS LAST, obs_id) - 1)::VARCHAR AS item FROM split),
gcur AS (SELECT * FROM gpos WHERE period = 'current'),
glong AS (
  SELECT series_id, item, 'y' AS col, y AS value FROM gcur
  UNION ALL SELECT series_id, item, 'price', price FROM gcur
),
gq AS (SELECT series_id, col, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM glong GROUP BY ALL),
gdup AS (SELECT series_id, ds FROM gcur WHERE ds IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
expected AS (
  SELECT 'missing_y' AS problem_type, item, series_id FROM gcur WHERE y IS NULL
  UNION ALL SELECT 'missing_price', item, series_id FROM gcur WHERE price IS NULL
  UNION ALL SELECT 'price_range', item, series_id FROM gcur WHERE price < 80 OR price > 120
  UNION ALL SELECT 'duplicate_ds', gcur.item, gcur.series_id FROM gcur JOIN gdup USING (series_id, ds)
  UNION ALL SELECT 'outlier_' || l.col, l.item, l.series_id FROM glong l JOIN gq USING (series_id, col)
    WHERE l.value < gq.q1 - 1.5 * (gq.q3 - gq.q1) OR l.value > gq.q3 + 1.5 * (gq.q3 - gq.q1)
)
"""

EXPECTED_DEFECTS_SQL = SPLIT_OBSERVATIONS_SQL + _GLOBAL_CTE + "SELECT problem_type, item, series_id FROM expected"


def detected_defects(spark: SparkSession, root: str) -> DataFrame:
    """Stored findings of known runs, normalised into one distinct set per run and type."""
    return sc.detected_defects(table(spark, root, "run_findings"), table(spark, root, "check_runs"))


_DETECTED_CTE = """
detected AS (
  SELECT DISTINCT f.run_key, f.detector, f.problem_type,
         CASE WHEN f.problem_type = 'drift' THEN lower(trim(f.item)) ELSE trim(f.item) END AS item
  FROM run_findings f SEMI JOIN check_runs c ON f.run_key = c.run_key
)
"""

DETECTED_DEFECTS_SQL = "WITH " + _DETECTED_CTE + "SELECT run_key, detector, problem_type, item FROM detected"


def detection_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct findings per run and detector, one count column per defect type."""
    runs = table(spark, root, "check_runs")
    return sc.detection_matrix(sc.detected_defects(table(spark, root, "run_findings"), runs), runs)


DETECTION_MATRIX_SQL = "WITH " + _DETECTED_CTE + ", cnt AS (SELECT run_key, problem_type, count(*) AS n FROM detected GROUP BY ALL)\n" + """
SELECT c.run_key, c.dataset, c.profile AS detector,
""" + ",\n".join(
    f"  CASE WHEN c.issues = -1 THEN NULL ELSE coalesce((SELECT n FROM cnt WHERE cnt.run_key = c.run_key AND cnt.problem_type = '{t}'), 0) END::BIGINT AS {t}"
    for t in sc.ALL_TYPES
) + "\nFROM check_runs c\n"


def _matches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    split = _split_global(spark, root)
    expected = expected_from_split(split)
    runs = table(spark, root, "check_runs")
    found = sc.detected_defects(table(spark, root, "run_findings"), runs).select("run_key", "problem_type", "item").distinct()
    return sc.match_detections(expected, found, runs), split


def match_detections(spark: SparkSession, root: str) -> DataFrame:
    """Found, true and false positives of each run's findings per row defect type."""
    return _matches(spark, root)[0]


_MATCH_CTE = _GLOBAL_CTE + "," + _DETECTED_CTE + """,
types AS (SELECT unnest(['missing_y', 'missing_price', 'duplicate_ds', 'price_range', 'outlier_y', 'outlier_price']) AS problem_type),
grid AS (SELECT c.run_key, t.problem_type FROM (SELECT DISTINCT run_key FROM check_runs) c CROSS JOIN types t),
fd AS (SELECT DISTINCT run_key, problem_type, item FROM detected),
per AS (
  SELECT fd.run_key, fd.problem_type, count(*) AS found, count(e.item) AS tp
  FROM fd LEFT JOIN expected e ON fd.problem_type = e.problem_type AND fd.item = e.item GROUP BY ALL
),
en AS (SELECT problem_type, count(*) AS expected FROM expected GROUP BY ALL),
m AS (
  SELECT g.run_key, g.problem_type, coalesce(en.expected, 0)::BIGINT AS expected, coalesce(per.found, 0)::BIGINT AS found,
         coalesce(per.tp, 0)::BIGINT AS true_positives, (coalesce(per.found, 0) - coalesce(per.tp, 0))::BIGINT AS false_positives
  FROM grid g LEFT JOIN per USING (run_key, problem_type) LEFT JOIN en USING (problem_type)
)
"""

MATCH_DETECTIONS_SQL = SPLIT_OBSERVATIONS_SQL + _MATCH_CTE + "SELECT * FROM m"


def precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Recall, precision and false-alarm rate of each run's findings per defect type."""
    matches, split = _matches(spark, root)
    n_current = current_rows(split).agg(F.count(F.lit(1))).scalar()
    return sc.precision_recall(matches, n_current)


PRECISION_RECALL_SQL = SPLIT_OBSERVATIONS_SQL + _MATCH_CTE + """
SELECT run_key, problem_type,
       CASE WHEN expected > 0 THEN true_positives::DOUBLE / expected END AS recall,
       CASE WHEN found > 0 AND expected > 0 THEN true_positives::DOUBLE / found END AS precision,
       CASE WHEN expected = 0 THEN found::DOUBLE / (SELECT count(*) FROM cur) END AS false_alarm
FROM m
"""


def score_detectors(spark: SparkSession, root: str) -> DataFrame:
    """Each run's stored findings against the rule defects of the whole table."""
    split = _split_global(spark, root)
    item = F.col("global_pos").cast("string")
    simple = split.select(
        item.alias("item"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("y").isNull(), F.lit("missing_y")),
            F.when(F.col("price").isNull(), F.lit("missing_price")),
            F.when(rl.rule_between("price"), F.lit("price_range")),
        ))).alias("problem_type"),
    )
    dup = rl.repeated_keys(split.select("series_id", "ds", "global_pos"), ["series_id"], "ds").select(
        item.alias("item"), F.lit("duplicate_ds").alias("problem_type")
    )
    expected = simple.unionByName(dup)
    types = ("missing_y", "missing_price", "duplicate_ds", "price_range")
    findings = table(spark, root, "run_findings")
    found = findings.select("run_key", "problem_type", strip_text("item").alias("item")).distinct()
    m = sc.match_detections(expected, found, findings.select("run_key"), types)
    return m.select(
        "run_key", "problem_type", "expected", "found", "true_positives", "false_positives",
        sc.recall(F.col("true_positives"), F.col("expected")).alias("recall"),
        sc.precision(F.col("true_positives"), F.col("found"), F.col("expected")).alias("precision"),
    )


SCORE_DETECTORS_SQL = SPLIT_OBSERVATIONS_SQL + """,
gpos AS (SELECT *, (row_number() OVER (ORDER BY series_id, ds ASC NULLS LAST, obs_id) - 1)::VARCHAR AS item FROM split),
gdup AS (SELECT series_id, ds FROM gpos WHERE ds IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
expected AS (
  SELECT 'missing_y' AS problem_type, item FROM gpos WHERE y IS NULL
  UNION ALL SELECT 'missing_price', item FROM gpos WHERE price IS NULL
  UNION ALL SELECT 'price_range', item FROM gpos WHERE price < 80 OR price > 120
  UNION ALL SELECT 'duplicate_ds', gpos.item FROM gpos JOIN gdup USING (series_id, ds)
),
types AS (SELECT unnest(['missing_y', 'missing_price', 'duplicate_ds', 'price_range']) AS problem_type),
grid AS (SELECT r.run_key, t.problem_type FROM (SELECT DISTINCT run_key FROM run_findings) r CROSS JOIN types t),
fd AS (SELECT DISTINCT run_key, problem_type, trim(item) AS item FROM run_findings),
per AS (
  SELECT fd.run_key, fd.problem_type, count(*) AS found, count(e.item) AS tp
  FROM fd JOIN types USING (problem_type) LEFT JOIN expected e ON fd.problem_type = e.problem_type AND fd.item = e.item GROUP BY ALL
),
en AS (SELECT problem_type, count(*) AS expected FROM expected GROUP BY ALL),
m AS (
  SELECT g.run_key, g.problem_type, coalesce(en.expected, 0)::BIGINT AS expected, coalesce(per.found, 0)::BIGINT AS found,
         coalesce(per.tp, 0)::BIGINT AS true_positives, (coalesce(per.found, 0) - coalesce(per.tp, 0))::BIGINT AS false_positives
  FROM grid g LEFT JOIN per USING (run_key, problem_type) LEFT JOIN en USING (problem_type)
)
SELECT *, CASE WHEN expected > 0 THEN true_positives::DOUBLE / expected END AS recall,
       CASE WHEN found > 0 AND expected > 0 THEN true_positives::DOUBLE / found END AS precision
FROM m
"""


def _drifted_features(spark: SparkSession, root: str) -> DataFrame:
    """The features that KS testing flags over the whole table, as expected items."""
    split = split_observations(spark, root, ["ds", "y", "price", "promotion"])
    verdicts = dr.ks_drift(dr.ks_statistic(split, keys=[]), keys=[])
    return verdicts.where(F.col("drifted")).select(F.lit("drift").alias("problem_type"), F.col("feature").alias("item"))


def drift_detection_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each run's drift findings against the features KS testing flags over the whole table."""
    expected = _drifted_features(spark, root)
    findings = table(spark, root, "run_findings").where(F.col("problem_type") == "drift")
    found = findings.select("run_key", "problem_type", normalized_text("item").alias("item")).where(
        F.col("item").isin(*sc.FEATURES)
    ).distinct()
    m = sc.match_detections(expected, found, findings.select("run_key"), ["drift"])
    return m.select(
        "run_key", "expected", "found", "true_positives",
        sc.recall(F.col("true_positives"), F.col("expected")).alias("recall"),
        F.when(F.col("expected") == 0, F.col("found") / F.lit(float(len(sc.FEATURES)))).alias("false_alarm"),
    )


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset and defect type, six formatted measures per detector of its latest run."""
    split = _split_global(spark, root)
    expected = expected_from_split(split).select("problem_type", "item").unionByName(_drifted_features(spark, root))
    runs = sc.latest_per_profile(table(spark, root, "check_runs"))
    found = sc.detected_defects(table(spark, root, "run_findings"), runs).where(
        (F.col("problem_type") != "drift") | F.col("item").isin(*sc.FEATURES)
    ).select("run_key", "problem_type", "item").distinct()
    n_current = current_rows(split).agg(F.count(F.lit(1))).scalar()
    return sc.scorecard(sc.match_detections(expected, found, runs, sc.ALL_TYPES), runs, n_current)


def finding_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which findings of each run are new, remain or are gone since the run before it."""
    return sc.finding_changes(table(spark, root, "check_runs"), detected_defects(spark, root))


FINDING_CHANGES_SQL = "WITH " + _DETECTED_CTE + """,
seq AS (
  SELECT run_key, lag(run_key) OVER (PARTITION BY lower(trim(dataset)), profile ORDER BY started_at, run_key) AS prev
  FROM check_runs WHERE issues <> -1
),
d AS (SELECT DISTINCT run_key, problem_type, item FROM detected),
now AS (SELECT s.run_key, s.prev, d.problem_type, d.item FROM seq s JOIN d USING (run_key) WHERE s.prev IS NOT NULL),
old AS (SELECT s.run_key, s.prev, d.problem_type, d.item FROM seq s JOIN d ON d.run_key = s.prev)
SELECT coalesce(now.run_key, old.run_key) AS run_key, coalesce(now.prev, old.prev) AS previous_run_key,
       coalesce(now.problem_type, old.problem_type) AS problem_type,
       count(*) FILTER (old.item IS NULL) AS appeared, count(*) FILTER (now.item IS NOT NULL AND old.item IS NOT NULL) AS kept,
       count(*) FILTER (now.item IS NULL) AS resolved
FROM now FULL JOIN old ON now.run_key = old.run_key AND now.problem_type = old.problem_type AND now.item = old.item
GROUP BY 1, 2, 3
"""


def detector_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far each pair of profiles flags the same items in the same runs, per defect type."""
    return sc.detector_agreement(table(spark, root, "check_runs"), detected_defects(spark, root))


DETECTOR_AGREEMENT_SQL = "WITH " + _DETECTED_CTE + """,
r AS (SELECT run_key, profile, coalesce('v' || dataset, 'null') || ' ' || run_id AS run FROM check_runs WHERE issues <> -1),
pr AS (SELECT DISTINCT run, profile FROM r),
p AS (SELECT a.run, a.profile AS profile_a, b.profile AS profile_b FROM pr a JOIN pr b ON a.run = b.run AND a.profile < b.profile),
n AS (SELECT profile_a, profile_b, count(*) AS runs FROM p GROUP BY ALL),
i AS (SELECT DISTINCT r.run, r.profile, d.problem_type, d.item FROM detected d JOIN r USING (run_key)),
x AS (
  SELECT p.profile_a, p.profile_b, i.run, i.problem_type, i.item, bool_or(i.profile = p.profile_a) AS a, bool_or(i.profile = p.profile_b) AS b
  FROM p JOIN i ON i.run = p.run AND i.profile IN (p.profile_a, p.profile_b) GROUP BY ALL
)
SELECT x.profile_a, x.profile_b, x.problem_type, n.runs, count_if(a) AS found_a, count_if(b) AS found_b, count_if(a AND b) AS "both",
       count_if(a AND b) / count(*) AS agreement
FROM x JOIN n USING (profile_a, profile_b) GROUP BY ALL
"""
