WITH RECURSIVE links AS (
    SELECT first_id AS member, second_id AS partner FROM interferogram_pairs
    UNION SELECT second_id, first_id FROM interferogram_pairs
), reached AS (
    SELECT DISTINCT id, id AS member FROM interferometry_scenes
    UNION SELECT id, partner FROM reached JOIN links USING (member)
)
SELECT r.id, min(member) AS network_id, count(DISTINCT member) AS network_size, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime
FROM reached r JOIN interferometry_scenes s ON s.id = member GROUP BY r.id
