WITH marked AS (
    SELECT *, row_number() OVER fetches = 1
              OR currentTeamAbbrev IS DISTINCT FROM lag(currentTeamAbbrev) OVER fetches
              OR position IS DISTINCT FROM lag(position) OVER fetches
              OR sweaterNumber IS DISTINCT FROM lag(sweaterNumber) OVER fetches AS opens
    FROM valid_profiles
    WINDOW fetches AS (PARTITION BY player_id ORDER BY ingest_seq)),
versions AS (
    SELECT player_id, version, currentTeamAbbrev AS team_abbrev, position AS position_code,
           sweaterNumber AS sweater_number, count(*) AS documents,
           arg_min(fetched_at, ingest_seq) AS valid_from
    FROM (SELECT *,
                 sum(opens::INT) OVER (PARTITION BY player_id ORDER BY ingest_seq)::INT AS version
          FROM marked)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY version) AS valid_to FROM versions
