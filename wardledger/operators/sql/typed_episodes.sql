-- Every raw episode row with its typed values, which are null where they can't be read.
SELECT origin, row_id, msg_id, sent_at, msg_kind, file_id, line_no, rejected,
       v['spell']::BIGINT AS spell, v['epiorder']::SMALLINT AS epiorder,
       v['epistart']::TIMESTAMP AS epistart, v['epiend']::TIMESTAMP AS epiend,
       v['epitype']::SMALLINT AS epitype, v['sex']::SMALLINT AS sex,
       v['bedyear']::SMALLINT AS bedyear, v['epidur']::SMALLINT AS epidur,
       v['epistat']::SMALLINT AS epistat, v['spellbgin']::SMALLINT AS spellbgin,
       v['activage']::SMALLINT AS activage, v['admiage']::SMALLINT AS admiage,
       v['admincat']::SMALLINT AS admincat, v['admincatst']::SMALLINT AS admincatst,
       v['category']::SMALLINT AS category, v['dob']::TIMESTAMP AS dob,
       v['endage']::SMALLINT AS endage, v['ethnos'] AS ethnos,
       v['hesid']::BIGINT AS hesid, v['leglcat']::SMALLINT AS leglcat,
       v['lopatid']::BIGINT AS lopatid, v['natno']::BIGINT AS natno,
       v['natno_check'] AS natno_check, v['startage']::SMALLINT AS startage,
       v['admidate']::TIMESTAMP AS admidate, v['admimeth'] AS admimeth,
       v['admisorc']::SMALLINT AS admisorc, v['elecdate']::TIMESTAMP AS elecdate,
       v['elecdur']::SMALLINT AS elecdur, v['elecdur_calc']::SMALLINT AS elecdur_calc,
       v['classpat']::SMALLINT AS classpat, v['diag_01'] AS diag_01,
       v['numepisodesinspell']::SMALLINT AS numepisodesinspell, v['hrgcode'] AS hrgcode
FROM (
    SELECT origin, row_id, msg_id, sent_at, msg_kind, file_id, line_no,
           count(violation) > 0 AS rejected,
           map_from_entries(list((column_name, if(violation IS NULL, tidy, NULL)))) AS v
    FROM episode_cells
    GROUP BY ALL
)
