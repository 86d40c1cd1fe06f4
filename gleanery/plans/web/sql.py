"""DuckDB SQL equivalents of the web jobs that need no HTML parsing."""

CHORD_PAGE_REQUESTS = r"""
SELECT *, url IN (SELECT url FROM web_pages WHERE length(html) > 0) AS stored
FROM (
    SELECT chord, tuning,
           'https://frets.example/chord/guitar/' || replace(url_encode(chord), '%2F', '/')
               || if(tuning = 'EADGBE', '', '?tuning=' || tuning) AS url,
           replace(regexp_replace(chord, '[/\\]', '_', 'g'), '#', 'sharp') AS safe_name
    FROM (SELECT chord, unnest(['EADGBE', 'DADGBE', 'DsGsCsFsAsDs', 'DGCFAD']) AS tuning
          FROM (SELECT DISTINCT chord FROM chord_catalog WHERE chord IS NOT NULL))
)
"""
