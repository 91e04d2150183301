-- Athletes per lookup discipline, with case folded before counting; 0 without athletes.
SELECT d.row_id, d.discipline, d.season, CAST(count(a.Discipline) AS BIGINT) AS count
FROM disciplines d
LEFT JOIN athletes a ON lower(a.Discipline) = d.discipline
GROUP BY d.row_id, d.discipline, d.season
