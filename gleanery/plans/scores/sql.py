"""DuckDB SQL equivalents of the score jobs."""

_TONES = "['A', 'B', 'C', 'D', 'E', 'F', 'G']"

SCORED_SECONDS = f"""
SELECT recording_id, sec, played_at, tone, logits::DOUBLE[] AS z, list_max(z) AS top,
       {_TONES}[list_position(z, top)] AS predicted
FROM (SELECT DISTINCT * FROM segment_scores)
WHERE len(logits) = 7 AND len([x FOR x IN logits IF isfinite(x)]) = 7
"""

LABELED_SECONDS = f"""
SELECT *, top - z[list_position({_TONES}, tone)] + ln(list_sum([exp(x - top) FOR x IN z])) AS loss
FROM ({SCORED_SECONDS}) WHERE tone IN {_TONES}
"""

TOP_TONES = f"""
SELECT recording_id, sec, (row_number() OVER (w ORDER BY logit DESC, name))::INT AS rank, name AS predicted,
       100 * exp(logit - top) / sum(exp(logit - top)) OVER w AS percent
FROM (SELECT recording_id, sec, top, unnest(z) AS logit, unnest({_TONES}) AS name FROM ({SCORED_SECONDS}))
WINDOW w AS (PARTITION BY recording_id, sec)
QUALIFY rank <= 5
"""

CONFUSION_TABLE = f"""
SELECT actual, guess AS predicted, count(sec) AS segments,
       count(sec) / nullif(sum(count(sec)) OVER w, 0) AS share,
       sum(count(sec) FILTER (actual <> guess)) OVER w / nullif(sum(count(sec)) OVER w, 0) AS error_rate
FROM (SELECT actual, unnest({_TONES}) AS guess FROM (SELECT unnest({_TONES}) AS actual))
LEFT JOIN ({LABELED_SECONDS}) ON tone = actual AND predicted = guess
GROUP BY actual, guess WINDOW w AS (PARTITION BY actual)
"""

CLASSIFICATION_REPORT = f"""
WITH judged AS ({LABELED_SECONDS}), labels AS (
    SELECT label, coalesce(n, 0) AS support, coalesce(p, 0) AS precision, coalesce(r, 0) AS recall,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, log_loss
    FROM (SELECT tone AS label, count(*) AS n, avg((tone = predicted)::INT) AS r, avg(loss) AS log_loss
          FROM judged GROUP BY tone)
    FULL JOIN (SELECT predicted AS label, avg((tone = predicted)::INT) AS p FROM judged GROUP BY predicted)
    USING (label)
)
SELECT *, (SELECT avg((tone = predicted)::INT) FROM judged) AS accuracy
FROM (
    SELECT * FROM labels
    UNION ALL
    SELECT 'macro', sum(support)::BIGINT, avg(precision), avg(recall), avg(f1), avg(log_loss) FROM labels
    UNION ALL
    SELECT 'weighted', sum(support)::BIGINT, weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), weighted_avg(log_loss, support) FROM labels
)
WHERE support IS NOT NULL
"""

TONE_RUNS = f"""
SELECT recording_id, min(sec) AS sec, predicted,
       lag(predicted) OVER (PARTITION BY recording_id ORDER BY min(sec)) AS previous, count(*) AS segments
FROM (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY sec)
                - row_number() OVER (PARTITION BY recording_id, predicted ORDER BY sec) AS run
      FROM ({SCORED_SECONDS}))
GROUP BY recording_id, predicted, run
"""
