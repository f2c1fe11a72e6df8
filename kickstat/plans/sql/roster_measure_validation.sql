-- Unreadable numeric cells of the stored player rows.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH cells AS (
    SELECT match_id, id, 'goals' AS "column", "goals" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'own_goals' AS "column", "own_goals" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'shots' AS "column", "shots" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'xG' AS "column", "xG" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'time' AS "column", "time" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'key_passes' AS "column", "key_passes" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'assists' AS "column", "assists" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'xA' AS "column", "xA" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'xGChain' AS "column", "xGChain" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'xGBuildup' AS "column", "xGBuildup" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'yellow_card' AS "column", "yellow_card" AS value FROM match_rosters
    UNION ALL SELECT match_id, id, 'red_card' AS "column", "red_card" AS value FROM match_rosters)
SELECT match_id, id, "column", value, CASE WHEN value IS NULL THEN 'null' ELSE 'not_a_number' END AS reason,
       COUNT(*) AS occurrences
FROM cells
WHERE NOT coalesce(regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?'), false)
GROUP BY 1, 2, 3, 4
