-- Every entry of every distinct roster document.
SELECT ingest_seq, team_abbrev, season,
       unnest(people) AS p, generate_subscripts(people, 1) AS place
FROM (SELECT DISTINCT ON (ingest_seq) *, list_concat(forwards, defensemen, goalies) AS people
      FROM roster_feed)
