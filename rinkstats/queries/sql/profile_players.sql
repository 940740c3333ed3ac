SELECT player_id, position AS position_code, firstName.default AS first_name,
       lastName.default AS last_name, shootsCatches AS shoots_catches,
       currentTeamAbbrev AS current_team_abbrev,
       CASE WHEN regexp_full_match(birthDate, '\d{4}-\d\d-\d\d') AND birthDate >= '0001'
            THEN try_cast(birthDate AS DATE) END AS birthdate,
       heightInInches AS height_inches, weightInPounds AS weight_lbs,
       sweaterNumber AS sweater_number, birthCountry AS birth_country, headshot AS headshot_url
FROM valid_profiles
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY ingest_seq DESC) = 1
