WITH winners AS (
    SELECT * REPLACE (
        effective_from::TIMESTAMP AS dt_effect,
        if(effective_from < '2018-04-01', '2018-04-01', '2019-04-01')::TIMESTAMP AS dt_expire)
    FROM typed_tariffs
    WHERE origin = 'revision' AND effective_from BETWEEN '2017-04-01' AND '2019-03-31'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY hrgcode, effective_from ORDER BY published_at DESC, revision_id DESC)
), closed AS (
    SELECT * REPLACE (least(dt_expire, (
        SELECT min(w.dt_effect) FROM winners AS w
        WHERE w.hrgcode = t.hrgcode AND w.dt_effect >= t.dt_effect
            AND w.revision_id IS DISTINCT FROM t.revision_id
    )) AS dt_expire)
    FROM (SELECT * FROM winners UNION ALL SELECT * FROM typed_tariffs WHERE origin = 'written') AS t
)
SELECT hrgcode, COLUMNS('^(dt|trf|trim|ssem)_'), revision_id FROM closed WHERE dt_effect < dt_expire
