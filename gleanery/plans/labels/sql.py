"""DuckDB SQL equivalents of the label jobs that involve no random sampling."""


def _remove_first_sql(text: str, substring: str) -> str:
    start = f"strpos({text}, {substring})"
    return f"if({start} = 0, {text}, left({text}, {start} - 1) || {text}[{start} + length({substring}):])"


CLIP_LABELS = rf"""
WITH names AS (
    SELECT clip_id, file_name,
           nullif(regexp_extract(file_name, 't_([A-Za-z0-9]+)_(.+)\.mp3', 1), '') AS tuning,
           regexp_extract(file_name, 't_([A-Za-z0-9]+)_(.+)\.mp3', 2) AS rest,
           regexp_replace({_remove_first_sql("rest", "tuning")}, 'music|guitar', '', 'g') AS details
    FROM audio_clips WHERE folder = 'chords' AND file_name LIKE '%guitar%'
), keys AS (
    SELECT DISTINCT {_remove_first_sql("clean", "guitar_string")} AS details, chord
    FROM chord_catalog WHERE chord IS NOT NULL AND audio_id LIKE '%guitar%'
)
SELECT clip_id, file_name, tuning, details, chord, (count(chord) OVER (PARTITION BY clip_id))::INT AS candidates
FROM names LEFT JOIN keys USING (details)
QUALIFY candidates < 2 OR contains(file_name, chord)
"""

CONSISTENT_LABELS = r"""
SELECT entry_id, chord,
       replace(replace(replace(replace(chord, '7#5', 'aug7'), '9#5', 'aug9'), '#', 's'), '\', '_') AS spelling,
       audio_id, clean
FROM chord_catalog WHERE strpos(clean, spelling) > 0
"""

RECOVERED_LABELS = f"""
WITH clips AS (
    SELECT clip_id, nullif(regexp_extract(file_name, 'guitar(.+?)(fast|slow|strum)', 1), '') AS token
    FROM audio_clips WHERE folder = 'mixed'
)
SELECT clip_id, token, chord, count(chord) AS entries, count(*) OVER (PARTITION BY clip_id) > 1 AS is_ambiguous
FROM clips LEFT JOIN ({CONSISTENT_LABELS})
  ON token = regexp_extract(audio_id, 'guitar(.+?)(fast|slow|strum)', 1)
GROUP BY clip_id, token, chord
"""

REPEATED_RECORDINGS = """
SELECT entry_id, audio_id, chord, count(*) OVER w AS listings, count(DISTINCT chord) OVER w > 1 AS is_conflict
FROM chord_catalog WINDOW w AS (PARTITION BY audio_id) QUALIFY listings > 1
"""

CODED_ENTRIES = """
SELECT entry_id, chord,
       if(chord IS NULL, 0, dense_rank() OVER (ORDER BY chord NULLS LAST))::INT - 1 AS chord_idx, tone,
       if(tone IS NULL, 0, dense_rank() OVER (ORDER BY tone NULLS LAST))::INT - 1 AS tone_idx
FROM (SELECT *, CASE WHEN left(chord, 1) BETWEEN 'A' AND 'G' THEN left(chord, 1) END AS tone
      FROM chord_catalog)
"""

CLASS_SIZE_PROFILE = f"""
WITH sizes AS (
    SELECT *, count(*) OVER (PARTITION BY n) AS alike, min(n) OVER () AS low, max(n) OVER () AS high,
           if(low = high, 5, least(9, 10 * (n - low) // nullif(high - low, 0))) AS bin
    FROM (SELECT chord, count(*) AS n FROM chord_catalog WHERE chord IS NOT NULL GROUP BY chord)
)
SELECT count(*) AS classes, avg(n) AS mean_size, quantile_cont(n, 0.25) AS p25, median(n) AS p50,
       quantile_cont(n, 0.75) AS p75, stddev_samp(n) AS std_size, min(n) AS min_size, max(n) AS max_size,
       list_sort(list(DISTINCT n) FILTER (alike = (SELECT max(alike) FROM sizes))) AS modes,
       first(chord ORDER BY n DESC, chord) AS largest_chord,
       [{", ".join(f"count(*) FILTER (bin = {index})" for index in range(10))}] AS histogram
FROM sizes HAVING count(*) > 0
"""

TAGGED_FILES = """
SELECT clip_id, file_name, chord AS tag, count(clean) AS rules, first(clean ORDER BY -length(clean), clean) AS pattern
FROM audio_clips
LEFT JOIN (SELECT DISTINCT clean, chord FROM chord_catalog WHERE clean <> '' AND chord IS NOT NULL)
  ON contains(file_name, clean)
GROUP BY ALL
"""
