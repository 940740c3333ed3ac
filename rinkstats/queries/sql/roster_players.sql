SELECT p.id AS player_id, p.positionCode AS position_code, p.firstName.default AS first_name,
       p.lastName.default AS last_name, p.shootsCatches AS shoots_catches,
       team_abbrev AS current_team_abbrev,
       CASE WHEN regexp_full_match(p.birthDate, '\d{4}-\d\d-\d\d') AND p.birthDate >= '0001'
            THEN try_cast(p.birthDate AS DATE) END AS birthdate,
       p.heightInInches AS height_inches, p.weightInPounds AS weight_lbs,
       p.sweaterNumber AS sweater_number, p.birthCountry AS birth_country,
       p.headshot AS headshot_url
FROM accepted_roster_entries
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY ingest_seq DESC, place DESC) = 1
