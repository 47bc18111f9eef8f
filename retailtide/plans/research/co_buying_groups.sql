-- uses: profile_similarities, list_members
WITH RECURSIVE links AS (
    SELECT DISTINCT s.ticker, s.other
    FROM profile_similarities s
    JOIN list_members a ON a.ticker = s.ticker
    JOIN list_members b ON b.ticker = s.other AND b.list_name = a.list_name
    WHERE similarity >= 0.6 AND a.list_name NOT IN ('excluded', 'large', 'selected')
), reachable AS (
    SELECT ticker, other FROM links
    UNION
    SELECT r.ticker, l.other FROM reachable r JOIN links l ON l.ticker = r.other
)
SELECT ticker, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ticker
