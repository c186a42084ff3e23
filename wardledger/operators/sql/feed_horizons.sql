-- The moments at which the feed is looked at: each reporting cut-off, and its end.
SELECT basis, if(basis = 'merged', 'infinity', basis)::TIMESTAMP AS horizon
FROM (VALUES ('merged'), ('2017-10-01'), ('2018-04-01'), ('2018-10-01'), ('2019-04-01'))
    AS t (basis)
