WITH RECURSIVE ids AS (
    SELECT hesid, count(DISTINCT dob::DATE) > 5 AS is_catch_all FROM conform_episodes GROUP BY hesid
), marks AS (
    SELECT DISTINCT hesid,
           unnest([
               if(natno_check IN ('Y', 'y'), natno::VARCHAR, NULL), lopatid || '/' || dob::DATE
           ]) AS mark
    FROM conform_episodes JOIN ids USING (hesid)
    WHERE NOT is_catch_all
), reached AS (
    SELECT hesid, hesid AS other FROM ids
    UNION
    SELECT reached.hesid, there.hesid
    FROM reached JOIN marks AS here ON here.hesid = other JOIN marks AS there USING (mark)
)
SELECT hesid, min(other) AS person_id, count(*) AS linked_ids, is_catch_all
FROM reached JOIN ids USING (hesid)
GROUP BY ALL
