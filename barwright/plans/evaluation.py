"""Jobs that hold stored features and predictions against what came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.series import next_value
from barwright.operators import scoring
from barwright.operators.features import PIT_HISTORY, pit_stages, stamp_and_keep_complete
from barwright.operators.labels import labels_from_returns, next_bar_returns
from barwright.operators.reproduction import reproduction_audit
from barwright.operators.resolve import bar_series
from barwright.plans.sql import LABELS_CTE, NEXT_RETURNS_CTE, PIT_FEATURES_CTE, not_blank
from barwright.schemas import DEFAULT_GENERATED_AT, PIT_FEATURES, PIT_VERSION
from barwright.sources.files import read_table


def feature_information_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each point-in-time feature ranks symbols by their next return, per
    year: the mean rank correlation over bar times.  Used to choose features."""
    def stages(w):
        one, two = pit_stages(w)
        return [dict(one, _next_close=next_value("close", w)), two]

    bars = read_table(spark, base_dir, "market_bars")
    series = (bar_series(bars, stages, back=PIT_HISTORY, forward=1)
              .where("_next_close IS NOT NULL").withColumn("next_day_return", F.col("_next_close") / F.col("close") - 1))
    rows = stamp_and_keep_complete(series, [*PIT_FEATURES, "next_day_return"], PIT_VERSION, DEFAULT_GENERATED_AT)
    return scoring.information_coefficients(rows, PIT_FEATURES, "next_day_return", most_rows=bars.count())


FEATURE_INFORMATION_COEFFICIENT_SQL = "WITH " + PIT_FEATURES_CTE + NEXT_RETURNS_CTE + """,
long AS (
    UNPIVOT (SELECT p.* EXCLUDE (snapshot_id, feature_set_version, generated_at), round(r.next_day_return, 9) AS outcome
             FROM pit_snapshot p JOIN next_returns r USING (event_ts, symbol) WHERE r.next_day_return IS NOT NULL)
    ON """ + ", ".join(PIT_FEATURES) + """ INTO NAME feature VALUE value
),
ranked AS (
    SELECT event_ts, feature,
        rank() OVER (PARTITION BY event_ts, feature ORDER BY round(value, 9))
            + count(*) OVER (PARTITION BY event_ts, feature, round(value, 9)) / 2 AS x,
        rank() OVER (PARTITION BY event_ts, feature ORDER BY outcome)
            + count(*) OVER (PARTITION BY event_ts, feature, outcome) / 2 AS y
    FROM long
),
per_time AS (
    SELECT event_ts, feature, corr(x, y) AS ic FROM ranked
    GROUP BY event_ts, feature HAVING min(x) < max(x) AND min(y) < max(y)
)
SELECT feature, year(event_ts)::INTEGER AS year, count(*) AS n_times, avg(ic) AS mean_ic, stddev_samp(ic) AS stddev_ic
FROM per_time GROUP BY feature, year(event_ts)"""


def shadow_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair of model versions on the bars that both scored: realised losses, and
    how often either was better.  Tells whether the newer one should take over."""
    labels = labels_from_returns(next_bar_returns(read_table(spark, base_dir, "market_bars")))
    return scoring.version_comparison(read_table(spark, base_dir, "model_predictions"), labels)


SHADOW_MODEL_COMPARISON_SQL = "WITH " + LABELS_CTE + """,
scored AS (
    SELECT event_ts, symbol, target, model_version, prediction,
        [split_part(model_version, '.', 1)::BIGINT, split_part(model_version, '.', 2)::BIGINT] AS number,
        CASE target WHEN 'target_next_day_abs_return' THEN abs(prediction - target_next_day_abs_return)
            ELSE (prediction - target_next_day_direction) ** 2 END AS loss
    FROM model_predictions JOIN bar_labels USING (event_ts, symbol)
    WHERE isfinite(prediction) AND regexp_full_match(model_version, '[0-9]+[.][0-9]+')
      AND target IN ('target_next_day_abs_return', 'target_next_day_direction')
    QUALIFY row_number() OVER (PARTITION BY event_ts, symbol, target, model_version
                               ORDER BY predicted_at DESC NULLS LAST, prediction_id DESC) = 1
)
SELECT o.target, o.model_version AS older_version, n.model_version AS newer_version, count(*) AS n_bars,
    avg(o.loss) AS older_loss, avg(n.loss) AS newer_loss,
    count(*) FILTER (WHERE n.loss < o.loss) AS n_newer_better, count(*) FILTER (WHERE o.loss < n.loss) AS n_older_better
FROM scored o JOIN scored n USING (event_ts, symbol, target)
WHERE o.number < n.number GROUP BY ALL"""


def feature_reproduction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored point-in-time features against the same features built again from the
    bars known at their build time, per month and feature."""
    return reproduction_audit(read_table(spark, base_dir, "feature_snapshots"), read_table(spark, base_dir, "market_bars"))


# Each build time sees its own copy of the bars, under symbols that name the build.
FEATURE_REPRODUCTION_AUDIT_SQL = """WITH stored AS (
    SELECT *, symbol || '|' || epoch_us(generated_at) AS build
    FROM feature_snapshots
    WHERE feature_set_version = 'pit_features_v1' AND event_ts IS NOT NULL AND symbol IS NOT NULL
      AND generated_at IS NOT NULL
),
known_bars AS (
    SELECT b.* REPLACE (s.build AS symbol)
    FROM market_bars b JOIN (SELECT DISTINCT symbol, generated_at, build FROM stored) s
      ON b.symbol = s.symbol AND b.ingested_at <= s.generated_at
    WHERE """ + not_blank("b.symbol") + """
),""" + PIT_FEATURES_CTE.replace("FROM market_bars", "FROM known_bars") + """,
compared AS (
""" + "\n    UNION ALL\n".join(
    f"""    SELECT s.generated_at, '{f}' AS feature, p.symbol IS NOT NULL AS rebuilt,
        CASE WHEN isfinite(s.{f}) THEN abs(s.{f} - p.{f}) END AS distance
    FROM stored s LEFT JOIN pit_snapshot p ON p.symbol = s.build AND p.event_ts = s.event_ts"""
    for f in PIT_FEATURES) + """
)
SELECT date_trunc('month', generated_at AT TIME ZONE 'UTC')::TIMESTAMP AS month, feature, count(*) AS n_stored,
    count(*) FILTER (WHERE rebuilt) AS n_rebuilt, count(*) FILTER (WHERE distance <= 0.000001) AS n_equal,
    max(distance) AS max_abs_diff
FROM compared GROUP BY ALL"""
