"""DuckDB reference queries for the expected streaming output once all input has been processed."""

from gleanery.plans.scores.sql import LABELED_SECONDS, SCORED_SECONDS

LATEST_LISTINGS = """
SELECT deal, project_id, min(datetime_update) AS first_seen, max(datetime_update) AS last_seen,
       count(DISTINCT (title, price, surface)) FILTER (is_latest) AS units,
       coalesce(list_sort(list(DISTINCT price) FILTER (is_latest AND price IS NOT NULL)), []) AS prices
FROM (SELECT *, datetime_update = max(datetime_update) OVER (PARTITION BY deal, project_id) AS is_latest
      FROM listing_snapshots)
GROUP BY deal, project_id
"""

HOURLY_QUALITY = f"""
SELECT date_trunc('hour', played_at) AS hour, count(*) AS segments,
       avg((tone = predicted)::INT) AS accuracy, avg(loss) AS log_loss
FROM ({LABELED_SECONDS}) GROUP BY 1
"""

TONE_CHANGE_EVENTS = f"""
SELECT recording_id, sec, played_at, predicted,
       lag(predicted) OVER (PARTITION BY recording_id ORDER BY sec) AS previous
FROM ({SCORED_SECONDS}) QUALIFY predicted IS DISTINCT FROM previous
"""

TONE_TIMELINES = f"""
SELECT recording_id, min(sec) AS sec, max(sec) AS last_sec, predicted,
       lag(predicted) OVER (PARTITION BY recording_id ORDER BY min(sec)) AS previous, count(*) AS segments
FROM (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY sec)
                - row_number() OVER (PARTITION BY recording_id, predicted ORDER BY sec) AS run
      FROM ({SCORED_SECONDS}))
GROUP BY recording_id, predicted, run
"""

# Omits ``late_segments``, which depends on arrival order.
TEN_SECOND_WINDOWS = f"""
SELECT recording_id, time_bucket(INTERVAL 10 SECOND, played_at) AS window_start, count(*) AS segments,
       [{", ".join(f"avg(z[{i}])" for i in range(1, 8))}] AS mean_logits,
       chr(64 + list_position(mean_logits, list_max(mean_logits))) AS predicted
FROM ({SCORED_SECONDS}) GROUP BY 1, 2
"""
